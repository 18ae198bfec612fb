"""Token ids on disk in the order in which a model is trained on them.

All texts are encoded, joined by end marks and cut into sequences of equal
length. A keyed Feistel network, walked until it lands inside the range, turns
a sequence's number into its slot: a random-looking permutation that needs no
table, no sorting by random keys, and can be inverted. Each shard holds a range
of slots in order, every sequence with the same number of bytes. So training
reads files from start to end, and resumes at any sequence by multiplying.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobloom.llm import bpe
from jobloom.session import materialize

LENGTH = 1024  # ids in a sequence
END = 50256  # the id after each text, free in the vocabulary, and padding of the last sequence of a partition
SHARD_ROWS = 32_768  # sequences in a shard; 64 MB
STRIDE = 2 * LENGTH + 2  # bytes of a sequence: ids of 16 bits, and a last one that is always 0
ROUNDS = 4
LEVEL = 6  # of compression between encoding and writing


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of numbers below size: a permutation of range(size) that depends on the key."""
    half = np.uint64(max(1, ((max(2, size) - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        return left << half | right

    slots = once(numbers.astype(np.uint64))
    while (outside := slots >= size).any():
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def common_ids(docs: DataFrame, ranks_file: bytes) -> bytes:
    """Ids from the beginnings of a few texts, which let sequences be compressed better; nothing else depends on them."""
    some = docs.where("text <> ''").select(F.substring("text", 1, 4000).alias("text")).limit(20).collect()
    return bpe.Vocabulary(ranks_file).encode([r["text"] for r in some])[0].astype("<u2").tobytes() if some else b""


def cut_sequences(docs: DataFrame, ranks_file: bytes, common: bytes = b"") -> DataFrame:
    """(part, place, crc32, ids): the texts of each partition as compressed sequences of 16-bit ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, part = bpe.vocabulary(ranks_file), TaskContext.get().partitionId()
        rest, place = b"", 0
        pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(common)).compress

        def rows(data: bytes) -> pa.RecordBatch:
            pieces = [data[i:i + 2 * LENGTH] for i in range(0, len(data), 2 * LENGTH)]
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part] * len(pieces), pa.int32()),
                "place": pa.array(range(place, place + len(pieces)), pa.int64()),
                "crc32": pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
                "ids": pa.array([pack(p) for p in pieces], pa.binary())})

        for batch in batches:
            for texts in bpe.chunks([t or "" for t in batch.column(0).to_pylist()]):
                ids, lengths = vocabulary.encode(texts)
                rest += np.insert(ids, np.cumsum(lengths), END).astype("<u2").tobytes()
                whole = len(rest) // (2 * LENGTH) * 2 * LENGTH
                yield rows(rest[:whole])
                rest, place = rest[whole:], place + whole // (2 * LENGTH)
        if rest:
            yield rows(rest + np.full(LENGTH - len(rest) // 2, END, "<u2").tobytes())

    return docs.select("text").mapInArrow(cut, "part int, place long, crc32 long, ids binary")


def _dictionary(common: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(common, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_shards(docs: DataFrame, ranks_file: bytes, path: str, key: int = 0) -> DataFrame:
    """Write the texts of docs as shards below path and return where each sequence is.

    Returns slot, shard, row (in the shard) and crc32 of the ids' bytes. Each
    folder shard=N holds one file; see read_sequences. A null text counts as
    empty and leaves an end mark. Without documents nothing is written.

    Sequences are encoded into a work table first, and keep their number from
    there on; so tasks that run again give every sequence the same slot.
    """
    common = common_ids(docs, ranks_file)
    cut = materialize(cut_sequences(docs, ranks_file, common), "sequences")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = cut.groupBy("part").agg(F.count("*").alias("n"))
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    size = cut.count()

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, key))

    placed = cut.join(F.broadcast(starts), "part").withColumn("slot", slot(F.col("place") + F.col("start")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / SHARD_ROWS).cast("int"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = zstandard.ZstdDecompressor(dict_data=_dictionary(common)).decompress
        for batch in batches:
            ids = pa.array([unpacked(x) for x in batch.column(2).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], ids], names=["shard", "slot", "ids"])

    shards = max(1, -(-size // SHARD_ROWS))
    # Sorted last, and by shard first: the writer would sort anything else again by shard alone, and lose the slots' order.
    ordered = placed.select("shard", "slot", "ids").repartitionByRange(shards, "shard").mapInArrow(
        unpack, "shard int, slot long, ids binary").sortWithinPartitions("shard", "slot")
    # The text writer puts any bytes on disk; its line end of two zero bytes keeps the ids aligned.
    ordered.select("shard", F.col("ids").cast("string")).write.partitionBy("shard").option("lineSep", "\0\0").text(path)
    return placed.select("slot", "shard", (F.col("slot") % SHARD_ROWS).cast("int").alias("row"), "crc32")


def read_sequences(file: str, first: int = 0) -> np.ndarray:
    """The sequences of a shard's file from row `first` on, without reading those before."""
    return np.memmap(file, "<u2", "r", first * STRIDE).reshape(-1, LENGTH + 1)[:, :LENGTH]
