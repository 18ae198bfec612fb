"""Whole runs with their side effects: the job feed and the statistics history.

Each function computes with CrawlRun and writes what a run leaves behind. Paths
are arguments; the functions never delete anything they did not write in the
same call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobloom.operators import stats
from jobloom.plans.crawl import CrawlRun
from jobloom.rules import CANONICAL_COLUMNS
from jobloom.session import materialize
from jobloom.sources.sinks import append_stats_csv, write_jobs
from jobloom.sources.stats_history import read_stats_csv

FEED_SCHEMA = T.StructType([
    T.StructField("source_site", T.StringType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("apply_url", T.StringType()),
    T.StructField("description_html", T.StringType()),
    T.StructField("description_text", T.StringType()),
    T.StructField("date_posted", T.DateType()),
])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed written by write_jobs (JSON Lines) with its canonical types."""
    return spark.read.schema(FEED_SCHEMA).option("dateFormat", "yyyy-MM-dd").json(path)


def run_crawl(run: CrawlRun, feed_path: str, stats_path: str) -> tuple[DataFrame, DataFrame]:
    """Compute a run, replace the feed at feed_path and append its statistics to stats_path.

    The feed is written only when it has rows, so an empty run keeps the
    previous feed. Returns (feed, site statistics); the feed is read back
    from what was written, or is the (empty) computed feed when nothing was.
    """
    feed = run.feed
    site_stats = materialize(run.site_stats)
    wrote = write_jobs(feed, feed_path)
    append_stats_csv(stats.stats_as_history_rows(site_stats), stats_path)
    spark = feed.sparkSession
    return (read_feed(spark, feed_path) if wrote else feed), site_stats


def append_history(spark: SparkSession, history: DataFrame, run: CrawlRun, history_path: str,
                   seed: bool = True) -> DataFrame:
    """Append this run's statistics to the CSV history at history_path and return the whole history.

    With seed, the given history rows are written first (a new history file
    holding the earlier records).
    """
    if seed:
        append_stats_csv(history, history_path)
    append_stats_csv(stats.stats_as_history_rows(run.site_stats), history_path)
    return read_stats_csv(spark, history_path).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in history.columns]
    )
