"""Opening fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.text import fold_key


def fingerprint(title: Column, location: Column, source_site: Column) -> Column:
    """Lower-case SHA-256 hex of 'title|location|source_site', each part folded.

    Each part is taken as '' if null, lower-cased with the full Unicode
    mapping and stripped, so case and outer white space never change the
    fingerprint. '|' inside a value is not escaped; job ids play no part.
    """
    return F.sha2(F.concat_ws("|", fold_key(title), fold_key(location), fold_key(source_site)), 256)
