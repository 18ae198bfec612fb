"""Find passages of benchmark items in training texts.

The items are few and the texts many, so the items are indexed and the texts
are the queries. Every text is read in overlapping passages, each long enough
that an item which starts in its first half ends in it. BM25 scores of a
passage against all items are searched by block-max WAND: items whose best
possible score, by the highest score of each word in a block of items, stays
below the threshold are skipped without being scored. An item counts as leaked
if the passage then also holds its question and its answer, word for word for
the most part. Neither case nor symbols around a word tell words apart.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter
from unicodedata import category

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.session import materialize

K1, B = 1.2, 0.75  # the usual parameters of BM25
THRESHOLD = 0.7  # of the score that an item has for its own words
SHINGLE = 5  # words compared at a time when a passage is verified
OVERLAP = 0.8  # share of the question's and of the answer's shingles that must be found
BLOCKS = 64  # of items with common bounds, in an index
ENOUGH = 1 - 1e-5  # the threshold as a share of itself, less what rounding may take
INDEXED = 5_000  # items in an index; more items take several passes over the texts


class _Bare(dict):
    """Words without the symbols at their edges, found when first asked for; words of symbols only are themselves."""

    def __missing__(self, word: str) -> str:
        bare = word
        if not word.isalnum():
            kinds = [category(char)[0] for char in word]
            inner = [i for i, kind in enumerate(kinds) if kind in "LN"]
            if inner:
                end = inner[-1] + 1
                while end < len(word) and kinds[end] == "M":  # accents and vowel signs belong to their letter
                    end += 1
                bare = word[inner[0]:end]
        if len(self) >= 300_000:
            self.clear()
        if len(word) <= 40:
            self[word] = bare
        return bare


_BARE = _Bare()


def bare_words(text: str | None) -> list[str]:
    """The words of a text without regard to case and to symbols at their edges; none for a null text."""
    return list(map(_BARE.__getitem__, text.casefold().split())) if text else []


def _changes(part: list[str], words: list[str]) -> int:
    """The fewest words to replace, add or leave out until the part is found somewhere in the words."""
    column = list(range(len(part) + 1))
    least = len(part)
    for word in words:
        before, column = column, [0]
        for i, own in enumerate(part):
            column.append(min(before[i] + (own != word), before[i + 1] + 1, column[i] + 1))
        least = min(least, column[-1])
    return least


@dataclass(frozen=True)
class Statistics:
    """What BM25 takes from all test items: how many there are, their average and greatest length, and each word's items."""

    items: int
    average: float
    longest: int
    document_counts: dict[str, int]


class Index:
    """An inverted index of test items (id, question, answer); scores are shares of an item's threshold.

    An index of some of the items scores them as one of all would.
    """

    def __init__(self, items: list[tuple[int | None, str | None, str | None]], statistics: Statistics):
        parts = [(i, bare_words(q), bare_words(a)) for i, q, a in items]
        self.items = [(i, q, a, len(q) + len(a)) for i, q, a in parts if q or a]
        texts = [Counter(q + a) for _, q, a in parts if q or a]
        self.longest, document_counts = statistics.longest, statistics.document_counts
        self.block = max(1, math.ceil(len(self.items) / BLOCKS))
        self.words = {word: k for k, word in enumerate(dict.fromkeys(word for words in texts for word in words))}
        self.postings: list[tuple[list[int], list[float]]] = [([], []) for _ in self.words]
        self.highest = np.zeros((len(self.words), BLOCKS), np.float32)  # share that a word has in a block of items
        self.telling: set[str] = set()  # a passage without any of these words reaches no threshold
        for place, words in enumerate(texts):
            length = K1 * (1 - B + B * self.items[place][3] / statistics.average)
            scores = {w: math.log(1 + (statistics.items - document_counts[w] + 0.5) / (document_counts[w] + 0.5))
                      * n * (K1 + 1) / (n + length) for w, n in words.items()}
            least = THRESHOLD * sum(scores.values())
            reached = 0.0
            # The other words can't reach the threshold together. Any would do; long ones are rarest in texts.
            for word, score in sorted(scores.items(), key=lambda x: len(x[0])):
                share = score / least
                reached += share
                if reached >= ENOUGH:
                    self.telling.add(word)
                k = self.words[word]
                self.postings[k][0].append(place)
                self.postings[k][1].append(share)
                self.highest[k, place // self.block] = max(self.highest[k, place // self.block], share)

    def search(self, words: set[str]) -> Iterator[tuple[int, float]]:
        """(place, share) of all items whose score for the words reaches the threshold."""
        known = [self.words[w] for w in words if w in self.words]
        for block in np.flatnonzero(self.highest[known].sum(0) >= ENOUGH).tolist():
            first, end = block * self.block, (block + 1) * self.block
            lists = []  # of each word: its next item, place in the list, the list, and its bound
            for k in known:
                if self.highest[k, block]:
                    places, shares = self.postings[k]
                    at = bisect_left(places, first)
                    lists.append([places[at], at, places, shares, float(self.highest[k, block])])
            while lists:
                lists.sort(key=itemgetter(0))
                bound, pivot = 0.0, end
                for entry in lists:
                    bound += entry[4]
                    if bound >= ENOUGH:  # no item before this one can reach the threshold
                        pivot = entry[0]
                        break
                if pivot >= end:
                    break
                share = 0.0
                for entry in lists:
                    if entry[0] > pivot:
                        break
                    at = bisect_left(entry[2], pivot, entry[1])
                    if at < len(entry[2]) and entry[2][at] == pivot:
                        share += entry[3][at]
                        at += 1
                    entry[0], entry[1] = entry[2][at] if at < len(entry[2]) else end, at
                if share >= ENOUGH:
                    yield pivot, round(share, 6)  # whatever the order of the words
                lists = [entry for entry in lists if entry[0] < end]

    @staticmethod
    def _overlap(part: list[str], words: list[str]) -> float:
        """Share of the part's shingles among the words; of its words, if one changed word could hit all shingles."""
        if not part:
            return 1.0
        if len(part) < 2 * SHINGLE:
            return 1 - _changes(part, words) / len(part)
        own, found = ({tuple(x[i:i + SHINGLE]) for i in range(len(x) - SHINGLE + 1)} for x in (part, words))
        return len(own & found) / len(own)

    def leaks(self, text: str | None) -> dict[int, tuple[int, float, float, float]]:
        """By place of the item: first word of the passage, BM25 share, overlap of question and answer."""
        words, found = bare_words(text), {}
        telling = [i for i, word in enumerate(words) if word in self.telling]
        for half in sorted({h for i in telling for h in (i // self.longest - 1, i // self.longest) if h >= 0}):
            first = half * self.longest
            passage = words[first:first + 2 * self.longest]
            for place, share in self.search(set(passage)):
                _, question, answer, _ = self.items[place]
                overlap = self._overlap(question, passage), self._overlap(answer, passage)
                if min(overlap) >= OVERLAP and (place not in found or found[place][1:] < (share, *overlap)):
                    found[place] = (first, share, *overlap)
        return found


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Leaks of items (item_id, question, answer) into docs (doc_id, text), one row per document and item.

    Returns doc_id, item_id, first_word (where the passage with the item
    starts), score (BM25, as a multiple of the threshold), question_overlap
    and answer_overlap. Items without words are never found, and a question or
    answer without words needs no overlap; null texts hold nothing. The overlap
    of a question or answer of fewer than ten words is the share of its words
    that need no change.

    Repeated rows are looked at, and returned, one by one. Whole texts are
    read, in overlapping passages. An index goes to every Python process; it is
    bounded by INDEXED items, and further items are searched with further
    indexes, one after the other. How many there are changes no result.
    """
    schema = ("doc_id long, item_id long, first_word long, score double, question_overlap double, "
              "answer_overlap double")
    passes = max(1, math.ceil(items.count() / INDEXED))

    @F.pandas_udf("array<string>")
    def all_words(questions: pd.Series, answers: pd.Series) -> pd.Series:
        return pd.Series([bare_words(q) + bare_words(a) for q, a in zip(questions, answers, strict=True)], dtype=object)

    words = materialize(items.select(all_words("question", "answer").alias("words")).where(F.size("words") > 0), "item-words")
    total, average, longest = words.agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words"))).first()
    counts = materialize(words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count("*").alias("n")), "item-word-counts")
    found = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(passes)) == k).select(
            "item_id", "question", "answer").collect()
        own = {word for row in rows for part in (row["question"], row["answer"]) for word in bare_words(part)}
        known = counts.join(items.sparkSession.createDataFrame([(w,) for w in own], "word string"), "word").collect()
        index = Index([tuple(r) for r in rows],
                      Statistics(total, average or 1.0, longest or 1, {r["word"]: r["n"] for r in known}))

        def search(batches: Iterator[pd.DataFrame], index: Index = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([
                    (doc_id, index.items[place][0], *leak)
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for place, leak in index.leaks(text).items()
                ], columns=["doc_id", "item_id", "first_word", "score", "question_overlap", "answer_overlap"])

        leaks = docs.select("doc_id", "text").mapInPandas(search, schema)
        if passes > 1:
            leaks = materialize(leaks, "leaks")
        found = leaks if found is None else found.unionByName(leaks)
    return found


def split_answer(text: str = "text") -> list:
    """question and answer columns for items stored as one text: the answer is the last sentence, if there are more."""
    last = F.regexp_extract(F.col(text), r"(?s)^(.*[.!?])\s+(\S.*)$", 2)
    return [F.when(last != "", F.regexp_extract(F.col(text), r"(?s)^(.*[.!?])\s+(\S.*)$", 1)).otherwise(
        F.col(text)).alias("question"), last.alias("answer")]
