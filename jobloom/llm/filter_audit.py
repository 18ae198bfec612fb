"""What each filter of a corpus does, alone and in any order with the others.

Every document gets one bit for each filter that it fails. Filters on a text
alone are plain conditions. The filter for copies of earlier texts compares
whole texts in tries: first those that a task reads, so that each task passes
on every text once at most, then all texts with the same beginning. Beginnings
are as long as it takes to spread the texts evenly. The bits are then counted,
and the effects of all orders follow from the counts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.text import words
from jobloom.session import materialize

CHUNK_BYTES = 64 << 20  # of texts that a task compares before it passes them on
RANGES = 2000  # parts of the corpus; a beginning with more text than one of them is made longer
TASK_BYTES = 64 << 20
SHORTEST = 16  # characters of a beginning
NO_ID = -(1 << 63)  # a null doc_id comes before all others
ROW_TYPE = "id long, part string, fails long, copies long, text string"
ROW = pa.schema({"id": pa.int64(), "part": pa.string(), "fails": pa.int64(), "copies": pa.int64(), "text": pa.string()})


def default_filters() -> dict[str, Column | None]:
    """Filters on column text, by name: few words, few distinct words, capitals, symbols, and copies (None)."""
    text = F.coalesce("text", F.lit(""))
    return {
        "A": F.size("_words") < 200,
        "B": 100 * F.size(F.array_distinct("_words")) < 50 * F.size("_words"),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
        "E": None,
    }


class Trie:
    """Numbers texts in the order in which they first come; equal texts get the same number.

    Texts with the same beginning share it. A branch is [bytes on the way,
    what follows]: a number at the end of a text, else more branches by their
    first byte. The end of a text that goes on elsewhere is the branch b"".
    """

    def __init__(self) -> None:
        self.branches: dict[bytes, list] = {}
        self.size = 0

    def number(self, text: bytes) -> int:
        branches, at = self.branches, 0
        while True:
            branch = branches.get(text[at:at + 1])
            if branch is None:
                branches[text[at:at + 1]] = [text[at:], self.size]
                self.size += 1
                return self.size - 1
            way, below = branch
            if text.startswith(way, at):
                at += len(way)
                if isinstance(below, int):
                    if at == len(text):
                        return below
                    below = branch[1] = {b"": [b"", below]}
            else:
                same = self._shared(way, text, at)
                below = {way[same:same + 1]: [way[same:], below]}
                branch[:] = way[:same], below
                at += same
            branches = below

    @staticmethod
    def _shared(way: bytes, text: bytes, at: int) -> int:
        """How many bytes of `way` the text has from `at` on."""
        same, step = 0, len(way)
        while step:
            if text.startswith(way[same:same + step], at + same) and same + step <= len(way):
                same += step
            else:
                step //= 2
        return same


def _compare(bit: int, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: set `bit` in fails for all rows but those with a text's least id.

    Decided rows lose their text. Unless this is the last comparison, those
    with the least id keep it, and equal ones among them become one row.
    """

    def decide(held: list[pa.RecordBatch], numbers: list[int], size: int) -> Iterator[pa.RecordBatch]:
        rows, number = pa.Table.from_batches(held).cast(ROW), np.array(numbers)
        ids, least = rows["id"].to_numpy(), np.full(size, np.iinfo(np.int64).max)
        np.minimum.at(least, number, ids)
        later = ids > least[number]
        if not last:
            first = pa.table({"number": number, "part": rows["part"], "row": np.arange(len(ids)), "copies": rows["copies"]})
            first = first.filter(pa.array(~later)).group_by(["number", "part"]).aggregate([("row", "min"), ("copies", "sum")])
            yield from rows.take(first["row_min"]).set_column(3, ROW.field("copies"), first["copies_sum"]).to_batches(1000)
            rows = rows.filter(pa.array(later))
            later = later[later]
        fails = pa.array(rows["fails"].to_numpy() | np.where(later, bit, 0))
        yield from rows.set_column(2, ROW.field("fails"), fails).set_column(
            4, ROW.field("text"), pa.nulls(len(rows), pa.string())).to_batches(1000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held, numbers, size = Trie(), [], [], 0
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            numbers += [trie.number(text.as_py()) for text in texts]
            held.append(batch.set_column(4, "text", pa.nulls(len(batch), pa.string())) if last else batch)
            size += texts.nbytes
            if size > CHUNK_BYTES and not last:
                yield from decide(held, numbers, trie.size)
                trie, held, numbers, size = Trie(), [], [], 0
        if held:
            yield from decide(held, numbers, trie.size)

    return run


def _by_beginning(texts: DataFrame) -> DataFrame:
    """Put texts with the same beginning into the same task, in ranges of about TASK_BYTES.

    A beginning that more than a RANGES-th of all text shares is made eight
    times longer until it is shared by less, or is a whole text. Only hashes of
    such beginnings reach the driver, fewer than RANGES for each length.
    """
    total, longest = texts.agg(F.sum(F.octet_length("text")), F.max(F.length("text"))).first()
    limit, length, size = (total or 0) // RANGES, SHORTEST, F.lit(SHORTEST)
    while length < (longest or 0):
        start = F.xxhash64(F.substring("text", 1, length))
        common = [r["start"] for r in texts.where(F.length("text") > length).groupBy(start.alias("start")).agg(
            F.sum(F.octet_length("text")).alias("bytes")).where(F.col("bytes") > limit).select("start").collect()]
        if not common:
            break
        length *= 8
        size = F.when(start.isin(common), length).otherwise(size)
    tasks = max(1, -(-(total or 0) // TASK_BYTES))
    # Long beginnings count by their hash, so the bounds of the ranges stay small.
    return texts.repartitionByRange(tasks, F.substring("text", 1, SHORTEST), F.xxhash64(F.substr("text", F.lit(1), size)))


def failures(docs: DataFrame, filters: dict[str, Column | None], part: str = "lang") -> DataFrame:
    """(id, part, fails, copies) of docs (doc_id, text and `part`): bit k of fails is set if the k-th filter fails.

    The filter None fails for a text that a document with a smaller doc_id has; null
    texts are empty ones, and a null doc_id is the smallest. Rows that agree in
    doc_id, text and part may come as one row; copies is their number. The other
    filters are conditions that fail; they may use _words, the words of the text.
    """
    bits = [F.when(test, 1 << k).otherwise(0) for k, test in enumerate(filters.values()) if test is not None]
    rows = docs.withColumn("_words", words(F.col("text"))).select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        sum(bits, F.lit(0)).cast("long").alias("fails"), F.lit(1).cast("long").alias("copies"),
        F.coalesce("text", F.lit("")).alias("text"))
    copies = [k for k, test in enumerate(filters.values()) if test is None]
    if not copies:
        return rows.drop("text")
    bit = 1 << copies[0]
    near = materialize(rows.mapInArrow(_compare(bit, last=False), ROW_TYPE), "texts-by-task")
    rest = _by_beginning(near.where("text is not null")).mapInArrow(_compare(bit, last=True), ROW_TYPE)
    return near.where("text is null").drop("text").unionByName(rest.drop("text"))


def audit(docs: DataFrame, labels: DataFrame, filters: dict[str, Column | None] | None = None, part: str = "lang") -> DataFrame:
    """One row per value of `part`, order of the filters, and step, with the documents that the step meets.

    kept: pass all filters up to this one. removed: go here. redundant: fail
    this filter, but went before. unique_fails: fail no other filter.
    good_lost, toxic_lost: removed here though labels (doc_id, quality, toxic)
    call them good, or toxic. shapley: what the filter removes, summed over all
    orders. Null parts count as empty text. No documents give no rows.
    """
    filters = filters or default_filters()
    names = list(filters)
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    counts = failures(docs, filters, part).join(judged, "id", "left").groupBy(
        "part", "fails", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("bad", F.lit(0)).alias("bad")).agg(
        F.sum("copies").alias("n"))
    orders = list(permutations(range(len(names))))
    steps = [{"filter_order": "".join(names[k] for k in order), "step": step + 1, "bit": 1 << order[step],
              "before": sum(1 << k for k in order[:step])} for order in orders for step in range(len(order))]
    steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, bit long, before long>>")
    fails, bit, before = F.col("fails"), F.col("bit"), F.col("before")
    hit, gone = fails.bitwiseAND(bit) != 0, fails.bitwiseAND(before) != 0

    def total(test: Column, n: Column = F.col("n")) -> Column:
        return F.sum(F.when(test, n).otherwise(0)).cast("long")

    # Of the filters that a document fails, each comes first in equally many orders.
    share = F.col("n") * F.floor(F.lit(len(orders)) / F.greatest(F.bit_count(fails), F.lit(1)))
    return counts.select("*", F.inline(steps)).groupBy("part", "filter_order", "step").agg(
        total(~hit & ~gone).alias("kept"), total(hit & ~gone).alias("removed"), total(hit & gone).alias("redundant"),
        total(fails == bit).alias("unique_fails"), total(hit & ~gone & (F.col("good") == 1)).alias("good_lost"),
        total(hit & ~gone & (F.col("bad") == 1)).alias("toxic_lost"), total(hit, share).alias("shapley"))
