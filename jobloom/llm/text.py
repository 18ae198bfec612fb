"""Word and column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
SPACES = " \t\n\x0b\f\r"
# bytes.split() and bytes.lower() know just these and A-Z.
SPACE_RUN = r"[\x20\x09-\x0D]+"


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8 with A-Z in lower case; none for a null text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def words(text: Column) -> Column:
    """The words of a text as an array; empty for null, empty and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, if there are any, whose names clash with the ones about to be added (any case)."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
