"""Per-site run statistics and analysis of the statistics history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.text import py_strip
from jobloom.rules import NO_ENDPOINT_MESSAGE
from jobloom.session import for_large_join
from jobloom.sources.stats_history import STAT_RECORDS_SQL, stat_records


def site_run_stats(sites: DataFrame, endpoints: DataFrame, pages: DataFrame, accepted: DataFrame,
                   listings: DataFrame, kept: DataFrame) -> DataFrame:
    """One statistics row per listed site.

    No endpoint: failure, 0 jobs, 'No endpoint detected'. An endpoint but no
    raw jobs: success with 0. Otherwise success with the jobs this listing
    kept after run-wide dedup; then error_message notes job items skipped
    because they were not objects.
    """
    raw = listings.groupBy("site_ord").agg(F.count(F.lit(1)).alias("_raw"))
    kept_n = kept.groupBy("site_ord").agg(F.count(F.lit(1)).alias("_kept"))
    skipped = (
        for_large_join(accepted.select("site_ord", "request_key"))
        .join(pages.select("site_ord", "request_key", "jobs", "n_jobs"), ["site_ord", "request_key"])
        .groupBy("site_ord")
        .agg(F.sum(F.coalesce(F.size("jobs"), F.lit(0)) - F.col("n_jobs")).alias("_skipped"))
    )
    joined = (
        sites.join(endpoints.select("site_ord", "endpoint"), "site_ord", "left")
        .join(raw, "site_ord", "left")
        .join(kept_n, "site_ord", "left")
        .join(skipped, "site_ord", "left")
    )
    has_ep = F.col("endpoint").isNotNull()
    raw_n = F.coalesce(F.col("_raw"), F.lit(0))
    skipped_n = F.coalesce(F.col("_skipped"), F.lit(0))
    return joined.select(
        "site_ord", "site_url",
        F.current_timestamp().alias("recorded_at"),
        F.when(has_ep, "success").otherwise("failure").alias("status"),
        F.when(has_ep & (raw_n > 0), F.coalesce(F.col("_kept"), F.lit(0))).otherwise(F.lit(0)).cast("long")
        .alias("total_jobs_scraped"),
        F.col("endpoint").alias("endpoint_used"),
        F.when(~has_ep, F.lit(NO_ENDPOINT_MESSAGE))
        .when((raw_n > 0) & (skipped_n > 0), F.format_string("skipped %d job items that are not JSON objects", skipped_n))
        .alias("error_message"),
    )


def run_summary(sites: DataFrame, accepted: DataFrame, listings: DataFrame, stats: DataFrame) -> DataFrame:
    """Per listed site: accepted pages, raw jobs, jobs kept and duplicates removed."""
    pages = accepted.groupBy("site_ord").agg(F.count(F.lit(1)).alias("_pages"))
    raw = listings.groupBy("site_ord").agg(F.count(F.lit(1)).alias("_raw"))
    joined = (
        sites.join(pages, "site_ord", "left").join(raw, "site_ord", "left")
        .join(stats.select("site_ord", "total_jobs_scraped"), "site_ord", "left")
    )
    raw_n = F.coalesce(F.col("_raw"), F.lit(0)).cast("long")
    kept_n = F.coalesce(F.col("total_jobs_scraped"), F.lit(0)).cast("long")
    return joined.select(
        "site_ord", "site_url",
        F.coalesce(F.col("_pages"), F.lit(0)).cast("long").alias("pages"),
        raw_n.alias("raw_jobs"), kept_n.alias("kept_jobs"), (raw_n - kept_n).alias("duplicates"),
    )


def stats_as_history_rows(stats: DataFrame) -> DataFrame:
    """Run statistics written the way the history file stores them: all text, null as ''."""
    return stats.select(
        "site_url",
        F.date_format("recorded_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        "status",
        F.col("total_jobs_scraped").cast("string").alias("total_jobs_scraped"),
        F.coalesce(F.col("endpoint_used"), F.lit("")).alias("endpoint_used"),
        F.coalesce(F.col("error_message"), F.lit("")).alias("error_message"),
    )


def latest_site_status(history: DataFrame) -> DataFrame:
    """The most recent record per site; on a tie in time failure wins, then the larger error text."""
    rec = stat_records(history)
    order = F.struct("time", (F.col("status") == "failure").alias("_f"), "error_message")
    best = rec.groupBy("site_url").agg(
        F.max_by(F.struct("time", "status", "jobs", "endpoint_used", "error_message"), order).alias("r")
    )
    return best.select(
        "site_url",
        F.col("r.time").alias("last_time"),
        F.when(F.col("r.status") != "", F.col("r.status")).alias("status"),
        F.col("r.jobs").alias("total_jobs_scraped"),
        F.when(F.col("r.endpoint_used") != "", F.col("r.endpoint_used")).alias("endpoint_used"),
        F.when(F.col("r.error_message") != "", F.col("r.error_message")).alias("error_message"),
    )


def site_success_history(history: DataFrame) -> DataFrame:
    rec = stat_records(history)
    ok = F.col("status") == "success"
    agg = rec.groupBy("site_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("successes"),
        F.max(F.when(ok, F.col("time"))).alias("last_success"),
        F.max(F.when(ok, F.col("jobs"))).alias("max_jobs"),
    )
    return agg.select(
        "site_url", "attempts", "successes", (F.col("attempts") - F.col("successes")).alias("failures"),
        (F.col("successes") / F.col("attempts")).alias("success_rate"), "last_success", "max_jobs",
    )


def failing_sites(history: DataFrame, min_streak: int = 3) -> DataFrame:
    """Sites whose latest records are all failures, with the streak length, its start and the last error.

    Records are ordered by time with failures last among equal times. The
    streak is every record after the last success, found with per-site
    aggregates only.
    """
    rec = stat_records(history).withColumn("_f", (F.col("status") == "failure").cast("int"))
    key = F.struct("time", "_f")
    last_ok = rec.where(F.col("status") != "failure").groupBy("site_url").agg(F.max(key).alias("_last_ok"))
    tail = (
        rec.join(last_ok, "site_url", "left")
        .where(F.col("_last_ok").isNull() | (key > F.col("_last_ok")))
    )
    agg = tail.groupBy("site_url").agg(
        F.count(F.lit(1)).cast("int").alias("streak"),
        F.max_by("error_message", F.struct("time", "_f", "error_message")).alias("_err"),
        F.min("time").alias("since"),
    )
    return agg.where(F.col("streak") >= min_streak).select(
        "site_url", "streak", F.when(F.col("_err") != "", F.col("_err")).alias("last_error"), "since"
    )


def job_count_drops(history: DataFrame, min_previous: int = 10) -> DataFrame:
    """Successful runs whose job count fell to at most half of the previous success (of at least 10)."""
    rec = stat_records(history).where(F.col("status") == "success")
    w = Window.partitionBy("site_url").orderBy("time", "jobs")
    prev = rec.withColumn("previous_jobs", F.lag("jobs").over(w))
    return prev.where(
        (F.col("previous_jobs") >= min_previous) & (F.col("jobs") * 2 <= F.col("previous_jobs"))
    ).select("site_url", "time", "previous_jobs", "jobs")


def error_message_summary(history: DataFrame) -> DataFrame:
    """Failure records grouped by the first line of their error message."""
    rec = stat_records(history).where(F.col("status") == "failure")
    line = py_strip(F.regexp_extract(F.col("error_message"), r"^([^\r\n]*)", 1))
    return rec.groupBy(line.alias("error_line")).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("site_url").alias("sites"),
        F.max("time").alias("last_time"),
    )


def site_status_changes(stats: DataFrame, latest: DataFrame) -> DataFrame:
    """Sites whose outcome in this run differs from their latest recorded one."""
    first = stats.groupBy("site_url").agg(
        F.min_by(F.struct("status", "total_jobs_scraped"), F.col("site_ord")).alias("s")
    )
    joined = first.join(
        latest.select("site_url", F.col("status").alias("previous_status"),
                      F.col("total_jobs_scraped").alias("previous_jobs")),
        "site_url",
    )
    return joined.where(~F.col("s.status").eqNullSafe(F.col("previous_status"))).select(
        "site_url", "previous_status", "previous_jobs",
        F.col("s.status").alias("status"), F.col("s.total_jobs_scraped").alias("total_jobs_scraped"),
        F.when(F.col("s.status") == "failure", "broke").otherwise("recovered").alias("change"),
    )


# Reference SQL (DuckDB) of the history reports, over a table stats_history.
SITE_SUCCESS_HISTORY_SQL = STAT_RECORDS_SQL + """
SELECT site_url, count(*) AS attempts, count(*) FILTER (WHERE status = 'success') AS successes,
  count(*) - count(*) FILTER (WHERE status = 'success') AS failures,
  (count(*) FILTER (WHERE status = 'success'))::DOUBLE / count(*) AS success_rate,
  max(time) FILTER (WHERE status = 'success') AS last_success,
  max(jobs) FILTER (WHERE status = 'success') AS max_jobs
FROM rec GROUP BY site_url
"""

LATEST_SITE_STATUS_SQL = STAT_RECORDS_SQL + """
SELECT site_url, time AS last_time, nullif(status, '') AS status, jobs AS total_jobs_scraped,
  nullif(ep, '') AS endpoint_used, nullif(em, '') AS error_message
FROM (
  SELECT *, row_number() OVER (PARTITION BY site_url ORDER BY time DESC, (status = 'failure') DESC, em DESC) AS rn
  FROM rec
) WHERE rn = 1
"""

ERROR_MESSAGE_SUMMARY_SQL = STAT_RECORDS_SQL + r"""
SELECT regexp_replace(regexp_replace(regexp_extract(em, '^([^\r\n]*)', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') AS error_line,
  count(*) AS records, count(DISTINCT site_url) AS sites, max(time) AS last_time
FROM rec WHERE status = 'failure' GROUP BY 1
"""

FAILING_SITES_SQL = STAT_RECORDS_SQL + """
, lo AS (SELECT site_url, max(time) AS lt FROM rec WHERE status <> 'failure' GROUP BY site_url)
, tail AS (
  SELECT rec.* FROM rec LEFT JOIN lo USING (site_url)
  WHERE lo.lt IS NULL OR rec.time > lo.lt OR (rec.time = lo.lt AND rec.status = 'failure')
)
SELECT site_url, count(*)::INTEGER AS streak,
  nullif(arg_max(em, (time, status = 'failure', em)), '') AS last_error, min(time) AS since
FROM tail GROUP BY site_url HAVING count(*) >= 3
"""

JOB_COUNT_DROPS_SQL = STAT_RECORDS_SQL + """
, s AS (
  SELECT site_url, time, jobs,
    lag(jobs) OVER (PARTITION BY site_url ORDER BY time, jobs NULLS FIRST) AS previous_jobs
  FROM rec WHERE status = 'success'
)
SELECT site_url, time, previous_jobs, jobs FROM s WHERE previous_jobs >= 10 AND jobs * 2 <= previous_jobs
"""
