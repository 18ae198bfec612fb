"""Which runs have finished, so that tables written by several runs are read without halves.

Each run writes its rows into a folder of its own. They count from the moment
at which the run is entered here, with one small file. A run that stops before
leaves a folder that nobody reads, and starts afresh.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_SCHEMA = "number long, run_id string, part string, buckets array<string>"


@dataclass(frozen=True)
class Entry:
    """A finished run: its number and name, the folder with its rows, and the buckets it replaced, if any."""

    number: int
    run_id: str
    part: str
    buckets: tuple[str, ...] = ()


class RunLog:
    """The finished runs below a path. One run at a time may be entered."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def entries(self) -> list[Entry]:
        """All finished runs, the earliest first."""
        try:
            rows = self.spark.read.schema(_SCHEMA).parquet(self.path).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted((Entry(r["number"], r["run_id"], r["part"], tuple(r["buckets"] or ())) for r in rows),
                      key=lambda entry: entry.number)

    def find(self, run_id: str) -> Entry | None:
        return next((entry for entry in self.entries() if entry.run_id == run_id), None)

    def enter(self, entry: Entry) -> None:
        row = (entry.number, entry.run_id, entry.part, list(entry.buckets))
        self.spark.createDataFrame([row], _SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
