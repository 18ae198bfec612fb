"""A published job table that is kept up to date by changes instead of being replaced."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.rules import CANONICAL_COLUMNS
from jobloom.session import for_large_join
from jobloom.sources.run_log import Entry, RunLog

FEED_COLUMNS = (*CANONICAL_COLUMNS, "fingerprint")
_SCHEMA = (
    "source_site string, job_id string, title string, location string, apply_url string, description_html string, "
    "description_text string, date_posted date, fingerprint string, bucket string, part string")


def feed_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns one feed into another: a row per fingerprint to insert, update or delete.

    Both feeds have the canonical columns and a unique fingerprint. changed_fields
    names the fields that an update changes. Rows carry the new values, deletions the old ones.
    """
    before, after = (
        feed.select("fingerprint", F.struct(*CANONICAL_COLUMNS).alias(side)) for feed, side in ((old, "old"), (new, "new")))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in sorted(CANONICAL_COLUMNS)]))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(F.size(changed) > 0, "update")
    return before.join(after, "fingerprint", "full").withColumn("change", change).where("change is not null").select(
        "fingerprint", "change", F.when(F.col("change") == "update", changed).alias("changed_fields"),
        F.inline(F.array(F.coalesce("new", "old"))))


class PublishedFeed:
    """A job table below a path, split by fingerprint into buckets of which a change rewrites only those it touches.

    Rewritten buckets are written beside the old ones and count once all of
    them are complete; readers see the table before a change or after it.
    """

    def __init__(self, spark: SparkSession, path: str, digits: int = 2):
        """digits: hexadecimal digits of the fingerprint that name a bucket; two make 256 buckets."""
        self.spark, self.path, self.digits = spark, path.rstrip("/"), digits
        self.log = RunLog(spark, f"{self.path}/changes")

    def _bucket(self) -> Column:
        return F.substring("fingerprint", 1, self.digits)

    def _write(self, rows: DataFrame, change_id: str, buckets: list[str]) -> None:
        entries = self.log.entries()
        part = uuid.uuid4().hex
        (rows.select(*FEED_COLUMNS, self._bucket().alias("bucket")).repartition("bucket")
         .write.partitionBy("bucket").parquet(f"{self.path}/rows/part={part}"))
        self.log.enter(Entry(entries[-1].number + 1 if entries else 1, change_id, part, tuple(buckets)))

    def publish(self, feed: DataFrame) -> None:
        """Write a whole feed, unless there is one."""
        if not self.log.entries():
            self._write(feed, "first", [f"{k:0{self.digits}x}" for k in range(16 ** self.digits)])

    def read(self) -> DataFrame:
        """The table as it is now, with the columns bucket and part of its files."""
        latest = {bucket: entry.part for entry in self.log.entries() for bucket in entry.buckets}
        buckets: dict[str, list[str]] = {}
        for bucket, part in latest.items():
            buckets.setdefault(part, []).append(bucket)
        if not buckets:
            return self.spark.createDataFrame([], _SCHEMA)
        # Both are partition columns, so files of replaced buckets aren't opened.
        current = reduce(lambda a, b: a | b, [
            (F.col("part") == part) & F.col("bucket").isin(names) for part, names in buckets.items()])
        return self.spark.read.schema(_SCHEMA).option("basePath", f"{self.path}/rows").parquet(
            *[f"{self.path}/rows/part={part}" for part in buckets]).where(current)

    def unchanged(self, changes: DataFrame, buckets: list[str]) -> DataFrame:
        """The rows of these buckets that the changes leave as they are."""
        changed = for_large_join(changes.select("fingerprint"))
        return self.read().where(F.col("bucket").isin(buckets)).join(changed, "fingerprint", "left_anti").select(*FEED_COLUMNS)

    def apply(self, changes: DataFrame, change_id: str) -> None:
        """Apply the result of feed_changes(). Applying it again changes nothing.

        A change that was applied under this name is left out.
        """
        if self.log.find(change_id) is not None:
            return
        touched = sorted(r["bucket"] for r in changes.select(self._bucket().alias("bucket")).distinct().collect())
        if touched:
            written = changes.where("change <> 'delete'").select(*FEED_COLUMNS)
            self._write(self.unchanged(changes, touched).unionByName(written), change_id, touched)
