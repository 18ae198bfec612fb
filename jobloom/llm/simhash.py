"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint's 64 bits are cut into segments. Two fingerprints that differ in
few bits must have a segment in which they differ in very few, so each one
looks up, segment by segment, all values in a small Hamming ball around its
own. What it finds is checked against the whole distance. No link is missed,
and with two segments of 32 bits hardly any other fingerprint is looked at,
even among billions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.components import connected_components
from jobloom.llm.text import lower_words
from jobloom.session import materialize

SEED = 42
SEGMENTS = 2


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit number: a bit is 1 if set in over half of the shingles' hashes.

    A text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = lower_words(text)
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """fingerprint() of a text column."""

    @F.pandas_udf("long")
    def column(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return column(text)


def _balls(width: int, radius: int) -> list[tuple[int, int]]:
    """All sets of at most `radius` bits to flip in a segment, each with its lowest bit."""
    return [(sum(1 << k for k in bits), 1 << bits[0] if bits else 0)
            for size in range(radius + 1) for bits in combinations(range(width), size)]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) for all pairs of distinct fingerprints (column print) that differ in at most max_bits bits.

    If two segments differ, only the one with a 0 in the lowest differing bit
    asks for the other; so each pair meets once in a segment.
    """
    width = 64 // SEGMENTS
    segments = F.array(*[
        F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned("print", s * width).bitwiseAND(
            F.lit((1 << width) - 1)).alias("value")) for s in range(SEGMENTS)])
    table = prints.select("print", F.inline(segments))
    ball = F.array(*[F.struct(F.lit(flip).cast("long").alias("flip"), F.lit(low).cast("long").alias("low"))
                     for flip, low in _balls(width, max_bits // SEGMENTS)])
    asked = F.transform(F.filter(ball, lambda m: F.col("value").bitwiseAND(m["low"]) == 0),
                        lambda m: F.col("value").bitwiseXOR(m["flip"]))
    asks = table.select(F.col("print").alias("a"), "segment", F.col("value").alias("own"), F.explode(asked).alias("value"))
    return asks.join(table.withColumnRenamed("print", "b"), ["segment", "value"]).where(
        (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        & ((F.col("own") != F.col("value")) | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, print, component_id) for every row of docs (doc_id, text).

    Documents are linked if their fingerprints differ in at most max_bits
    bits; component_id is the smallest doc_id that can be reached over links.
    Equal fingerprints are looked up once, however many documents have them.
    Null, empty and blank texts have the fingerprint 0, and are linked by it
    like any other. A null doc_id never becomes a component_id unless there is
    no other.
    """
    prints = materialize(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")), "simhash")
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("least_id")), "simhash-distinct")
    roots = connected_components(close_pairs(distinct.select("print"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents with the smallest doc_id of their group; rows that share a doc_id are one document."""
    copies = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
