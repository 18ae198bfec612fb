"""Session settings the operators rely on, and lineage cutting for iterative plans."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library needs:
# - UTC: capture times, hour buckets and epoch dates are defined in UTC;
# - duplicate JSON keys keep their last value, as JSON readers commonly do;
# - adaptive execution with skew-join splitting, because one site may hold a
#   large share of all pages, jobs and detail requests;
# - few rows in an Arrow batch, because a page or document may be large, and
#   Python holds a batch as a whole.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}

# How many iterations of an iterative plan run before its lineage is cut.
CHECKPOINT_INTERVAL = 4


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs to the session and return it."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for tables a job writes for itself."""
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it names the shared folder for work tables")
    return f"{root.rstrip('/')}/jobloom-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute a frame once and cut its lineage, for stages that several later stages read.

    With a checkpoint folder the rows are written there as a Parquet table
    and read back: later stages scan it with column pruning, and a lost
    executor costs a re-read, not a recomputation of the whole plan. Without
    one the frame is persisted in memory and on disk.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        cached = df.persist()
        cached.count()
        return cached
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def for_large_join(df: DataFrame) -> DataFrame:
    """Mark rows that grow with the crawl, so that joins sort and shuffle them instead of sending all to the driver.

    Spark takes variants for the bulk of a table. It therefore estimates the
    other columns of a table that holds some, and rows exploded from it, at a
    small part of their size, and would broadcast millions of them.
    """
    return df.hint("merge")


def checkpoint_every(df: DataFrame, iteration: int, interval: int = CHECKPOINT_INTERVAL) -> DataFrame:
    """Cut the lineage of an iterative plan every `interval` iterations.

    The rows are written to the session's checkpoint folder (see
    materialize), so a lost executor never forces the whole iteration history
    to be recomputed and the plan stays small.
    """
    if iteration % interval != 0:
        return df
    return materialize(df)
