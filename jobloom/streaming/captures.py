"""Structured Streaming jobs over the capture table.

Captures are read as a file stream. Each job checkpoints its progress, so a
stopped query resumes where it stopped; every write a micro-batch makes is
keyed by its batch id and overwritten on replay, so a batch that ran before
a crash and runs again leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobloom.functions.urls import host
from jobloom.sources.captures import CAPTURE_COLUMNS, latest_captures

CAPTURE_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])


def capture_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Captures under path (Parquet files) as a stream; new files are picked up as they land."""
    reader = spark.readStream.schema(CAPTURE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


class VersionedTable:
    """A table kept as one Parquet snapshot per micro-batch, read at its newest version.

    Version v is written from version v-1 and batch v alone, into its own
    folder, so replaying batch v rewrites the same folder with the same rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        out = []
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version (older than `before`, if given); empty when there is none."""
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={versions[-1]}")

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/v={version}")


def stream_latest_captures(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the latest capture per request_key from a capture stream, late rows included.

    Each micro-batch is reduced to its latest row per key, then merged with
    the stored table by the same rule (later fetched_at, then larger
    capture_id), so arrival order never matters. Runs until the source has
    no new files and returns the table.
    """
    table = VersionedTable(spark, table_path, CAPTURE_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current = table.read(before=batch_id)
        merged = latest_captures(current.unionByName(batch.select(*CAPTURE_COLUMNS)))
        table.write(merged, batch_id)

    query = (
        capture_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read()


def stream_capture_counts(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Captures per (host, hour of fetch time), every row counted once however late it arrives.

    A streaming aggregation without a watermark keeps one small state row per
    (host, hour) in the checkpointed state store, so a restart resumes the
    counts instead of recounting. Each batch writes the complete counts as a
    new version of the result table.
    """
    stream = capture_stream(spark, source, files_per_trigger)
    ok = F.col("status").between(200, 299)
    counts = stream.groupBy(
        host(F.col("url")).alias("host"), F.date_trunc("hour", F.col("fetched_at")).alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(F.coalesce(ok, F.lit(False))).alias("ok"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("failed"),
    )
    schema = T.StructType([
        T.StructField("host", T.StringType()), T.StructField("window_start", T.TimestampType()),
        T.StructField("captures", T.LongType()), T.StructField("ok", T.LongType()),
        T.StructField("failed", T.LongType()),
    ])
    table = VersionedTable(spark, table_path, schema)

    def save(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(save)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read()
