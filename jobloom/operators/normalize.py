"""Normalization of enriched jobs into the fixed eight-field canonical schema."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions import json as J
from jobloom.functions.dates import parse_posting_date
from jobloom.functions.markup import html_to_text_udf
from jobloom.functions.text import collapse_ws, py_strip
from jobloom.functions.urls import site_from_url
from jobloom.rules import DEFAULT_AS_OF, FIELD_ALIASES, SOURCE_SITE_URL_KEYS

JOB_KEY = ["site_ord", "page_ord", "item_ord"]
MAPPED_FIELDS = ("job_id", "title", "location", "apply_url", "description_html", "date_raw")
# Enrichment results that lead a canonical field's alias list.
_ENRICHED_FIRST = {"description_html": "full_description", "apply_url": "application_url"}


def _field_text(v: Column) -> Column:
    """Strings stripped; any other value as compact JSON; JSON null as null."""
    text = J.as_text(v)
    return F.when(J.is_string(v), py_strip(text)).otherwise(text)


def mapped_columns(aliases: dict[str, tuple[str, ...]] = FIELD_ALIASES) -> list[Column]:
    """Canonical fields by ordered alias lists: the first alias present and not null wins.

    A non-null enrichment result (full_description, application_url) is the
    value of the first alias of its field. Strings are stripped; other
    values become compact JSON text with keys sorted.
    """
    cols = []
    for field in MAPPED_FIELDS:
        value = _field_text(J.first_non_null(F.col("raw"), aliases[field]))
        if field in _ENRICHED_FIRST:
            value = F.coalesce(py_strip(F.col(_ENRICHED_FIRST[field])), value)
        cols.append(value.alias(field))
    return cols


def map_canonical_fields(enriched: DataFrame) -> DataFrame:
    return enriched.select(*JOB_KEY, *mapped_columns())


def derive_source_site(raw: Column, keys=SOURCE_SITE_URL_KEYS) -> Column:
    """scheme://authority of the first truthy URL-ish key that has an authority, else ''."""
    sites = [F.when(J.is_truthy(J.vget(raw, k)), site_from_url(J.as_text(J.vget(raw, k)))) for k in keys]
    return F.coalesce(*sites, F.lit(""))


# One start or end tag with plain attributes; descriptions made only of such
# tags and text (no entities, comments, scripts or styles) need no HTML parser.
_SIMPLE_TAG = (
    r"</?[A-Za-z][A-Za-z0-9]*(?:\s+[^\s\"'<>/=]+(?:\s*=\s*(?:\"[^\"<>]*\"|'[^'<>]*'|[^\s\"'=<>`]+))?)*\s*/?>"
)


# An end tag within a word: whether it parts the word depends on what is open.
_TAG_IN_WORD = r"[^\s>](</[^<>]*>)+[^\s<]"


def description_text(html: Column) -> Column:
    """Plain text of a description: '' for null or '', stripped text when there is no markup.

    Texts whose markup is only simple tags are handled in the JVM: each tag
    becomes a space and white space runs collapse, which is what joining the
    stripped text nodes with one space gives. Only the rest (entities,
    comments, scripts, styles, unusual tags) reach the HTML parser, and the
    UDF input is nulled for the others so Python never sees them.
    """
    markup = html.contains("<") | html.contains(">")
    leftover = F.regexp_replace(html, _SIMPLE_TAG, "")
    simple = (
        markup & ~html.contains("&") & ~leftover.contains("<") & ~leftover.contains(">")
        & ~F.lower(html).rlike(r"<\s*/?\s*(script|style|textarea|title|iframe|noembed|noframes|xmp)") & ~html.rlike(_TAG_IN_WORD)
    )
    fast = py_strip(collapse_ws(F.regexp_replace(html, _SIMPLE_TAG, " ")))
    parsed = html_to_text_udf(F.when(markup & ~simple, html))
    return (
        F.when(html.isNull() | (html == ""), F.lit(""))
        .when(~markup, py_strip(html))
        .when(simple, fast)
        .otherwise(F.coalesce(parsed, F.lit("")))
    )


def normalize_postings(enriched: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One canonical row per enriched job, with its position.

    source_site is the listed site URL verbatim when non-empty, otherwise the
    site derived from the job's own URLs; description_text is never null.
    """
    listed = F.coalesce(F.col("site_url"), F.lit(""))
    source_site = F.when(listed != "", F.col("site_url")).otherwise(derive_source_site(F.col("raw")))
    mapped = enriched.select(*JOB_KEY, source_site.alias("source_site"), *mapped_columns())
    return mapped.select(
        *JOB_KEY,
        "source_site", "job_id", "title", "location", "apply_url", "description_html",
        description_text(F.col("description_html")).alias("description_text"),
        parse_posting_date(F.col("date_raw"), as_of).alias("date_posted"),
    )
