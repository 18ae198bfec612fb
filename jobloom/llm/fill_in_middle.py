"""Rearrange texts for fill-in-the-middle training, and back.

A text is cut in three at two of its unit boundaries, and its middle moves to
the end, so that a model which only writes forwards learns to fill gaps. The
boundaries of a text are kept in blocks of 65,536 characters, each in the
smallest of three forms: a list, a bitmap, or runs. Every block knows how many
boundaries come before it. So the k-th boundary is found by searching the
blocks and then selecting within one, however long the text is.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.text import SPACES, without

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 1 << 16  # characters in a block
ADDED = ("n_units", "form", "prefix_chars", "middle_chars", "output")
_SPACES = np.array([ord(c) for c in SPACES], np.uint32)


class Container(Protocol):
    """Boundaries of one block; select(k) is the k-th of them, from 0."""

    def select(self, k: int) -> int: ...


@dataclass(frozen=True)
class ListContainer:
    values: np.ndarray

    def select(self, k: int) -> int:
        return int(self.values[k])


@dataclass(frozen=True)
class BitmapContainer:
    """One bit for each place, and the number of bits set up to the end of each byte."""

    bits: np.ndarray
    counts: np.ndarray

    def select(self, k: int) -> int:
        byte = int(np.searchsorted(self.counts, k, "right"))
        before = int(self.counts[byte - 1]) if byte else 0
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1]))[k - before])


@dataclass(frozen=True)
class RunContainer:
    """First places of runs of neighbours, and the number of places in all runs before each."""

    firsts: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.firsts[run]) + k - int(self.before[run])


def container(places: np.ndarray) -> Container:
    """The smallest container for ascending places below BLOCK: 2 bytes a place, 4 a run, or a bit for each of the block."""
    starts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    if 4 * len(starts) < min(2 * len(places), BLOCK // 8):
        return RunContainer(places[starts].astype(np.uint16), starts)
    if 2 * len(places) <= BLOCK // 8:
        return ListContainer(places.astype(np.uint16))
    flags = np.zeros(BLOCK, bool)
    flags[places] = True
    return BitmapContainer(np.packbits(flags), np.cumsum(flags.reshape(-1, 8).sum(1)))


class Boundaries:
    """Where the units of a text begin and end, as numbers of characters before; 0 is always one.

    unit is 'word' (a word with the white space before it; white space at the
    end of the text is a unit of its own) or 'character'.
    """

    def __init__(self, text: str, unit: str = "word"):
        self.blocks: list[tuple[int, Container]] = []
        before, self.size = [], 0
        for start in range(0, len(text) + 1, BLOCK):
            places = self._places(text, start, unit)
            if len(places):
                self.blocks.append((start, container(places)))
                before.append(self.size)
                self.size += len(places)
        self.before = np.array(before)

    @staticmethod
    def _places(text: str, start: int, unit: str) -> np.ndarray:
        size = min(BLOCK, len(text) + 1 - start)
        if unit == "character":
            return np.arange(size)
        around = text[max(0, start - 1):start + size]
        around = " " * (start == 0) + around + " " * (start + size > len(text))
        space = np.isin(np.frombuffer(around.encode("utf-32-le", "surrogatepass"), np.uint32), _SPACES)
        ends = ~space[:-1] & space[1:]
        ends[0] |= start == 0
        ends[-1] |= start + size > len(text)
        return np.flatnonzero(ends)

    def select(self, k: int) -> int:
        """The k-th boundary, from 0."""
        block = int(np.searchsorted(self.before, k, "right")) - 1
        start, places = self.blocks[block]
        return start + places.select(k - int(self.before[block]))


def cuts(text: Column, first: Column, second: Column, unit: str = "word") -> Column:
    """Struct of n_units, prefix_chars and middle_chars: the text cut at two boundaries, drawn by two large numbers."""

    @F.pandas_udf("n_units long, prefix_chars long, middle_chars long")
    def column(texts: pd.Series, firsts: pd.Series, seconds: pd.Series) -> pd.DataFrame:
        rows = []
        for body, a, b in zip(texts, firsts, seconds, strict=True):
            boundaries = Boundaries(body, unit)
            low, high = sorted((a % boundaries.size, b % boundaries.size))
            start = boundaries.select(low)
            rows.append((boundaries.size - 1, start, boundaries.select(high) - start))
        return pd.DataFrame(rows, columns=["n_units", "prefix_chars", "middle_chars"], dtype="int64")

    return column(text, first, second)


def transform(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
              unit: str = "word") -> DataFrame:
    """Rearrange `percent` of docs (doc_id, text); add n_units, form, prefix_chars, middle_chars and output.

    form is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or
    'plain' (output is the text). All draws are made from seed and doc_id, so
    a rerun, and a repeated row, gives the same; a null doc_id draws like an
    empty one. Null and empty texts, and texts that hold one of the marks,
    stay plain; there the cuts are null. Columns with the added names are
    replaced.
    """
    own = without(docs, *ADDED)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (draws[2] % 100 >= percent), "plain").when(
        draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    df = own.withColumn("_cuts", cuts(text, draws[0], draws[1], unit)).withColumn("form", form)
    start, size = F.col("_cuts.prefix_chars"), F.col("_cuts.middle_chars")
    prefix, middle = F.substring(text, F.lit(1), start), F.substring(text, start + 1, size)
    suffix = F.substring(text, start + size + 1, F.length(text))
    moved = F.col("form") != "plain"
    return df.select(
        *[F.col(f"`{c}`") for c in own.columns], F.col("_cuts.n_units").alias("n_units"), "form",
        F.when(moved, start).alias("prefix_chars"), F.when(moved, size).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text).alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text behind an output of transform(); the marks tell where its parts are."""
    second = F.when(form == "psm", SUFFIX).otherwise(PREFIX)
    at, end = F.instr(output, second), F.instr(output, MIDDLE)
    one = F.substring(output, F.lit(len(PREFIX) + 1), at - len(PREFIX) - 1)
    two = F.substring(output, at + len(PREFIX), end - at - len(PREFIX))
    middle = F.substring(output, end + len(MIDDLE), F.length(output))
    return F.when(form == "psm", F.concat(one, middle, two)).when(form == "spm", F.concat(two, middle, one)).otherwise(output)
