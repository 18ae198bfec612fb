"""Crawls that build on each other: what every run leaves to the next one, in one named folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators import dedup, stats
from jobloom.plans.crawl import CrawlRun
from jobloom.rules import CANONICAL_COLUMNS
from jobloom.session import materialize
from jobloom.sources.run_log import Entry, RunLog
from jobloom.sources.sinks import write_stats_csv
from jobloom.sources.stats_history import STATS_SCHEMA, read_stats_csv

OPENING_SCHEMA = (
    "source_site string, job_id string, title string, location string, apply_url string, description_html string, "
    "description_text string, date_posted date, fingerprint string, batch_id long, added_at timestamp")


class CrawlState:
    """The seen set, the statistics history and the openings of all finished runs below a path.

    A run moves all of them forward at once, or not at all: it counts from the
    moment at which it is entered in the log. Going on after a stop anywhere
    gives what an undisturbed run would have given. Runs take turns.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log = RunLog(spark, f"{self.path}/runs")

    def start_from(self, seen: DataFrame, history: DataFrame) -> CrawlState:
        """Take over the seen set (fingerprint, batch_id, added_at) and statistics of earlier runs, unless there are runs."""
        if not self.log.entries():
            part = uuid.uuid4().hex
            empty = [F.lit(None).alias(c) for c in CANONICAL_COLUMNS]
            seen.select(*empty, "fingerprint", "batch_id", "added_at").to(
                self.spark.createDataFrame([], OPENING_SCHEMA).schema).write.parquet(f"{self.path}/openings/part={part}")
            write_stats_csv(history, f"{self.path}/history/part={part}", header=True)
            last = self._openings([part]).agg(F.max("batch_id")).first()[0]
            self.log.enter(Entry(last or 0, "start", part))
        return self

    def _openings(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], OPENING_SCHEMA)
        return self.spark.read.schema(OPENING_SCHEMA).parquet(*[f"{self.path}/openings/part={part}" for part in parts])

    def seen(self) -> DataFrame:
        """(fingerprint, batch_id, added_at) of all openings emitted since the seen set was last emptied."""
        parts: list[str] = []
        for entry in self.log.entries():
            parts = [*parts, entry.part] if entry.part else []
        return self._openings(parts).select("fingerprint", "batch_id", "added_at")

    def history(self) -> DataFrame:
        """The statistics of all runs, as text."""
        parts = [f"{self.path}/history/part={entry.part}" for entry in self.log.entries() if entry.part]
        return read_stats_csv(self.spark, parts) if parts else self.spark.createDataFrame([], STATS_SCHEMA)

    def empty_seen(self) -> None:
        """Forget which openings were emitted, so that the next run emits all that are listed. Statistics stay."""
        self.log.enter(Entry(self._next(), f"empty-{uuid.uuid4().hex}", ""))

    def _next(self) -> int:
        return max((entry.number for entry in self.log.entries()), default=0) + 1

    def advance(self, run: CrawlRun, run_id: str) -> DataFrame:
        """The openings of a run that no earlier run emitted, with fingerprint; they join the seen set.

        The run's statistics, one row per listed site, join the history. A run
        that has finished under this name isn't computed again: what it
        emitted is returned.
        """
        entry = self.log.find(run_id)
        if entry is None:
            entry = Entry(self._next(), run_id, uuid.uuid4().hex)
            new = materialize(dedup.not_seen(run.openings, self.seen()), "new-openings")
            run.postings(new).select(
                *CANONICAL_COLUMNS, "fingerprint", F.lit(entry.number).cast("long").alias("batch_id"),
                F.current_timestamp().alias("added_at")).write.parquet(f"{self.path}/openings/part={entry.part}")
            write_stats_csv(stats.stats_as_history_rows(run.site_stats), f"{self.path}/history/part={entry.part}",
                            header=not any(earlier.part for earlier in self.log.entries()))
            self.log.enter(entry)
        return self._openings([entry.part]).select(*CANONICAL_COLUMNS, "fingerprint")
