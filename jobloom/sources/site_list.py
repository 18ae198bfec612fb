"""The site list: one site URL per line, comments and blanks allowed.

The list arrives as a table of (line_no, line) so that file order survives
distributed reads; read_text_site_list builds that table from a text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.text import py_strip


def read_text_site_list(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) rows of a UTF-8 text file; line_no counts from 0 in file order.

    The file is read whole so line order survives; a final line break ends
    the last line rather than starting an empty one, and a '\\r' before a
    line break is dropped.
    """
    whole = spark.read.text(path, wholetext=True)
    text = F.col("value")
    lines = F.split(text, "\n", -1)
    lines = F.when(F.endswith(text, F.lit("\n")), F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    return whole.select(F.posexplode(lines).alias("line_no", "line")).select(
        F.col("line_no").cast("long"), F.regexp_replace("line", "\r$", "").alias("line")
    )


def _classified(lines: DataFrame) -> DataFrame:
    stripped = py_strip(F.col("line"))
    reason = (
        F.when(stripped == "", "blank")
        .when(F.startswith(stripped, F.lit("#")), "comment")
        .when(~(F.startswith(stripped, F.lit("http://")) | F.startswith(stripped, F.lit("https://"))), "bad_scheme")
    )
    return lines.select("line_no", "line", stripped.alias("site_url"), reason.alias("reason"))


def read_site_list(lines: DataFrame) -> DataFrame:
    """Well-formed site URLs in file order: (site_ord, site_url).

    A line is kept when, stripped, it is non-empty, does not start with '#'
    and starts with 'http://' or 'https://' exactly. The stripped line is kept
    verbatim (inline comments and trailing '/' stay), repeats included.
    """
    return (
        _classified(lines)
        .where(F.col("reason").isNull())
        .select(F.col("line_no").alias("site_ord"), "site_url")
    )


def rejected_site_lines(lines: DataFrame) -> DataFrame:
    """The lines read_site_list drops, unstripped, with 'blank', 'comment' or 'bad_scheme'."""
    return _classified(lines).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def duplicate_site_lines(sites: DataFrame) -> DataFrame:
    """Sites listed more than once, exactly or up to a trailing '/' or the case of the host.

    site_key is the URL without trailing '/' with its scheme and host
    lower-cased; one row per key listed twice or more.
    """
    trimmed = F.regexp_replace("site_url", r"/+$", "")
    head = F.regexp_extract(trimmed, r"^([^:]*://[^/]*)", 1)
    key = F.concat(F.lower(head), F.substring(trimmed, F.length(head) + 1, 1 << 30))
    return (
        sites.groupBy(key.alias("site_key"))
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.min("site_ord").alias("first_line"),
            F.array_sort(F.collect_set("site_url")).alias("variants"),
        )
        .where(F.col("listings") >= 2)
    )


# Python's white space (DuckDB's \s is ASCII-only) is spelled out in the reference SQL below.
# Reference SQL (DuckDB) of read_site_list over a table site_list(line_no, line).
READ_SITE_LIST_SQL = r"""
WITH s AS (
  SELECT line_no, regexp_replace(regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') AS u FROM site_list
)
SELECT line_no AS site_ord, u AS site_url FROM s
WHERE u <> '' AND NOT starts_with(u, '#') AND (starts_with(u, 'http://') OR starts_with(u, 'https://'))
"""

# Reference SQL (DuckDB) of rejected_site_lines.
REJECTED_SITE_LINES_SQL = r"""
WITH s AS (
  SELECT line_no, line, regexp_replace(regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') AS u FROM site_list
)
SELECT line_no, line,
  CASE WHEN u = '' THEN 'blank' WHEN starts_with(u, '#') THEN 'comment' ELSE 'bad_scheme' END AS reason
FROM s
WHERE NOT (u <> '' AND NOT starts_with(u, '#') AND (starts_with(u, 'http://') OR starts_with(u, 'https://')))
"""

# Reference SQL (DuckDB) of duplicate_site_lines.
DUPLICATE_SITE_LINES_SQL = r"""
WITH s AS (
  SELECT line_no, regexp_replace(regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') AS u FROM site_list
), sites AS (
  SELECT line_no AS site_ord, u AS site_url FROM s
  WHERE u <> '' AND NOT starts_with(u, '#') AND (starts_with(u, 'http://') OR starts_with(u, 'https://'))
), k AS (
  SELECT site_ord, site_url, regexp_replace(site_url, '/+$', '') AS t FROM sites
), k2 AS (
  SELECT site_ord, site_url, t, regexp_extract(t, '^([^:]*://[^/]*)', 1) AS head FROM k
)
SELECT lower(head) || substr(t, length(head) + 1) AS site_key, count(*) AS listings, min(site_ord) AS first_line,
  list_sort(list(DISTINCT site_url)) AS variants
FROM k2 GROUP BY 1 HAVING count(*) >= 2
"""
