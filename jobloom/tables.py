"""Readers for the crawl's input tables stored as Parquet in one folder.

The folder holds site_list, captures, stats_history and seen_fingerprints
(one Parquet file or directory each). Columns are selected explicitly so
scans read only what the schema names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.session import configure
from jobloom.sources.captures import CAPTURE_COLUMNS
from jobloom.sources.stats_history import STATS_COLUMNS


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(_path(folder, "site_list")).select("line_no", "line")


def captures(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(_path(folder, "captures")).select(*CAPTURE_COLUMNS)


def stats_history(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(_path(folder, "stats_history")).select(*STATS_COLUMNS)


def seen_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(_path(folder, "seen_fingerprints")).select("fingerprint", "batch_id", "added_at")
