"""The per-site statistics history: an append-only CSV file of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATS_COLUMNS = ("site_url", "timestamp", "status", "total_jobs_scraped", "endpoint_used", "error_message")
STATS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STATS_COLUMNS])

# ISO local date-time, 'T' separator, up to six fraction digits.
_ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?$"


def read_stats_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read history directories or files written by append_stats_csv, all columns as text.

    The header is one line of the whole history, so it is left out by its content.
    """
    rows = spark.read.schema(STATS_SCHEMA).option("multiLine", True).option("escape", '"').csv(path)
    return rows.where(~F.coalesce((F.col("site_url") == "site_url") & (F.col("timestamp") == "timestamp"), F.lit(False)))


def load_stats_history(history: DataFrame) -> DataFrame:
    """Every stored record as text, repeats included, null as ''."""
    return history.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in STATS_COLUMNS])


def stat_records(history: DataFrame) -> DataFrame:
    """Typed records: exact repeats once, time parsed as a local date-time.

    Rows whose timestamp does not parse are left out; total_jobs_scraped is
    an integer, null when the text is not one.
    """
    text = load_stats_history(history).dropDuplicates(list(STATS_COLUMNS))
    time = F.when(F.col("timestamp").rlike(_ISO_LOCAL), F.col("timestamp").try_cast("timestamp_ntz"))
    jobs = F.when(
        F.col("total_jobs_scraped").rlike(r"^\s*[+-]?[0-9]+\s*$"),
        F.trim(F.col("total_jobs_scraped")).try_cast("long"),
    )
    return text.select(
        "site_url",
        time.alias("time"),
        "status",
        jobs.alias("jobs"),
        F.col("endpoint_used"),
        F.col("error_message"),
    ).where(F.col("time").isNotNull())


# Reference SQL (DuckDB) of load_stats_history over a table stats_history.
LOAD_STATS_HISTORY_SQL = """
SELECT coalesce(site_url, '') AS site_url, coalesce(timestamp, '') AS timestamp, coalesce(status, '') AS status,
  coalesce(total_jobs_scraped, '') AS total_jobs_scraped, coalesce(endpoint_used, '') AS endpoint_used,
  coalesce(error_message, '') AS error_message
FROM stats_history
"""

# DuckDB view of the typed records (exact repeats once, parsable times only),
# the common start of the history reports' reference SQL.
STAT_RECORDS_SQL = r"""
WITH r AS (
  SELECT DISTINCT coalesce(site_url, '') AS site_url, coalesce(timestamp, '') AS ts, coalesce(status, '') AS status,
    coalesce(total_jobs_scraped, '') AS tj, coalesce(endpoint_used, '') AS ep, coalesce(error_message, '') AS em
  FROM stats_history
), t AS (
  SELECT site_url, TRY_CAST(ts AS TIMESTAMP) AS time, status,
    CASE WHEN regexp_full_match(tj, '[ \t\n\r\f\x0b]*[+-]?[0-9]+[ \t\n\r\f\x0b]*') THEN TRY_CAST(trim(tj) AS BIGINT) END AS jobs,
    ep, em
  FROM r WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?')
), rec AS (SELECT * FROM t WHERE time IS NOT NULL)
"""
