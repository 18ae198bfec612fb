"""Sinks: the job feed as JSON Lines and the statistics history as CSV."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.sources.stats_history import STATS_COLUMNS


def write_jobs(feed: DataFrame, path: str, fmt: str = "json") -> bool:
    """Replace the feed at path with these jobs; skipped (returns False) when there are none.

    JSON Lines keep null fields and non-ASCII text as is, with dates written
    as yyyy-MM-dd. A skipped write leaves any earlier feed in place.
    """
    if feed.isEmpty():
        return False
    writer = feed.write.mode("overwrite")
    if fmt == "json":
        writer.option("ignoreNullFields", False).option("dateFormat", "yyyy-MM-dd").json(path)
    else:
        writer.parquet(path)
    return True


def append_stats_csv(rows: DataFrame, path: str) -> None:
    """Append statistics rows (all text, null as '') to the CSV history at path.

    The first append writes the header line, in a part file of its own; later
    ones only add rows.
    """
    write_stats_csv(rows, path, header=not _exists(rows.sparkSession, path))


def write_stats_csv(rows: DataFrame, path: str, header: bool) -> None:
    """Add statistics rows as CSV, after a header line if asked. Commas, quotes and line breaks are quoted."""
    text = rows.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in STATS_COLUMNS])
    if header:
        names = rows.sparkSession.range(1).select(*[F.lit(c).alias(c) for c in STATS_COLUMNS])
        text = names.coalesce(1).unionByName(text)
    (
        text.write.mode("append")
        .option("header", False)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether something was written at path, which may be in any store that Spark reads."""
    try:
        return bool(spark.read.text(path).inputFiles())
    except AnalysisException:
        return False
