"""Probability of texts under a unigram model whose words are put together from subwords.

The vocabulary is that of a public tokenizer; how likely each of its pieces is
is learned from the corpus. A word such as "rethinking" can be put together in
many ways (re think ing, rethink ing, r e think ing ...), and its probability
is the sum over all of them, found by going forward through the lattice of
pieces in log space. Words of the corpus are pieces of their own, too, which
span the lattice from end to end; so frequent words are not underrated, and no
word is impossible.

A text's probability is the product over its words and its end. Words are as
likely as in one of the corpus's languages, and the text's probability is the
sum over the languages it may be in.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.text import lower_words
from jobloom.session import materialize

PIECES_FILE = "piece_bpe_32k.model"
START = "▁"  # stands before each word, and at the start of pieces that begin one
BASE = np.uint64(0x9E3779B97F4A7C15)  # of the polynomial that tells substrings apart
SMOOTHING = 0.1  # added to each piece's count
ROUNDS = 3  # of learning the pieces' probabilities
LANGUAGES = 8  # with word counts of their own; the rest of the corpus counts as one more
PRIOR = 100_000  # words that the whole corpus counts for in each language
FREQUENT = 100_000  # words whose scores every Python process holds; others are joined


def read_pieces(folder: str | None = None) -> list[str]:
    """The pieces of the vocabulary in the given folder or the one that TOKENIZER_DIR names, with all 256 bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not model.is_control(i) and not model.is_unknown(i)]


class Lattice:
    """Pieces with their log probabilities; scores words and learns from them."""

    def __init__(self, pieces: list[str], counts: np.ndarray | None = None):
        self.size = len(pieces)
        self.byte = np.array([pieces.index(f"<0x{b:02X}>") for b in range(256)])
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.longest = max(len(p) for p in pieces if not p.startswith("<0x"))
        self.learn(np.ones(self.size) if counts is None else counts)

    def learn(self, counts: np.ndarray) -> None:
        counts = counts + SMOOTHING
        self.log_p = np.log(counts / counts.sum())

    @staticmethod
    def _hash(piece: str) -> np.uint64:
        value = 0
        for char in piece:
            value = (value * int(BASE) + ord(char) + 1) % 2**64
        return np.uint64(value)

    def _arcs(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(from, to, words, pieces) for all pieces in words of one length; from and to in order."""
        n, length = codes.shape
        so_far = np.zeros((length + 1, n), np.uint64)
        powers = np.array([pow(int(BASE), k, 2**64) for k in range(self.longest + 1)], np.uint64)
        for j in range(length):
            so_far[j + 1] = so_far[j] * BASE + codes[:, j] + np.uint64(1)
        for j in range(1, length + 1):
            for i in range(max(0, j - self.longest), j):
                found = so_far[j] - so_far[i] * powers[j - i]
                at = np.minimum(np.searchsorted(self.hashes, found), self.size - 1)
                words = np.flatnonzero(self.hashes[at] == found)
                if len(words):
                    yield i, j, words, self.order[at[words]]

    def _by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths):
            chosen = np.flatnonzero(lengths == length)
            step = max(1, 2_000_000 // (int(length) + 1))
            for k in range(0, len(chosen), step):
                some = chosen[k:k + step]
                text = "".join(START + words[i] for i in some)
                yield some, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(
                    len(some), -1).astype(np.uint64)

    def _spelled(self, codes: np.ndarray) -> tuple[dict[int, float], dict[int, np.ndarray]]:
        """Log probability and bytes of each character, for characters that are no pieces."""
        cost, raw = {}, {}
        for code in np.unique(codes).tolist():
            raw[code] = self.byte[list(chr(code).encode("utf-8", "surrogatepass"))]
            cost[code] = float(self.log_p[raw[code]].sum())
        return cost, raw

    def _forward(self, codes: np.ndarray, arcs: list) -> tuple[np.ndarray, list]:
        """Log probability of each beginning of each word; and the arcs for characters spelled in bytes."""
        n, length = codes.shape
        total = np.full((length + 1, n), -np.inf)
        total[0] = 0
        spelled, at = [], 0
        cost = None
        for j in range(1, length + 1):
            single = np.zeros(n, bool)
            while at < len(arcs) and arcs[at][1] == j:
                i, _, words, pieces = arcs[at]
                total[j, words] = np.logaddexp(total[j, words], total[i, words] + self.log_p[pieces])
                single[words] |= i == j - 1
                at += 1
            words = np.flatnonzero(~single)
            if len(words):
                cost = cost or self._spelled(codes)[0]
                step = np.array([cost[c] for c in codes[words, j - 1].tolist()])
                total[j, words] = np.logaddexp(total[j, words], total[j - 1, words] + step)
                spelled.append((j, words, step))
        return total, spelled

    def log_probability(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability."""
        scores = np.zeros(len(words))
        for chosen, codes in self._by_length(words):
            scores[chosen] = self._forward(codes, list(self._arcs(codes)))[0][-1]
        return scores

    def expected_counts(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, over all ways to split them by their probabilities."""
        counts = np.zeros(self.size)
        for chosen, codes in self._by_length(words):
            arcs = list(self._arcs(codes))
            total, spelled = self._forward(codes, arcs)
            length = codes.shape[1]
            rest = np.full(total.shape, -np.inf)  # log probability of each word's ending
            rest[length] = 0
            raw = self._spelled(codes)[1] if spelled else {}
            weight = times[chosen]
            for j in range(length, 0, -1):
                while arcs and arcs[-1][1] == j:
                    i, _, words_, pieces = arcs.pop()
                    ahead = self.log_p[pieces] + rest[j, words_]
                    share = np.exp(total[i, words_] + ahead - total[length, words_]) * weight[words_]
                    counts += np.bincount(pieces, share, self.size)
                    rest[i, words_] = np.logaddexp(rest[i, words_], ahead)
                while spelled and spelled[-1][0] == j:
                    _, words_, step = spelled.pop()
                    ahead = step + rest[j, words_]
                    share = np.exp(total[j - 1, words_] + ahead - total[length, words_]) * weight[words_]
                    for code, s in zip(codes[words_, j - 1].tolist(), share.tolist(), strict=True):
                        counts[raw[code]] += s
                    rest[j - 1, words_] = np.logaddexp(rest[j - 1, words_], ahead)
        return counts


def _word_counts(docs: DataFrame, languages: list[str | None]) -> DataFrame:
    """(word, total, n, n0 ... nK): occurrences in all texts, in those to learn from, and there by language."""
    kinds = {lang: k for k, lang in enumerate(languages)}
    held_out = len(kinds) + 1

    def rows(counts: dict[int, Counter]) -> Iterator[pd.DataFrame]:
        for kind, found in counts.items():
            yield pd.DataFrame({"word": list(found), "kind": kind, "n": list(found.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, Counter] = {}
        for batch in batches:
            for text, lang, learn in zip(batch["text"], batch["lang"], batch["learn"], strict=True):
                kind = kinds.get(lang, len(kinds)) if learn else held_out
                counts.setdefault(kind, Counter()).update(lower_words(text))
            if sum(map(len, counts.values())) > 500_000:
                yield from rows(counts)
                counts = {}
        yield from rows(counts)

    found = docs.mapInPandas(count, "word binary, kind int, n long")
    by_kind = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(held_out)]
    return found.groupBy("word").agg(F.sum("n").alias("total"), *by_kind).withColumn(
        "n", sum((F.col(f"n{k}") for k in range(held_out)), F.lit(0)))


def _learn_pieces(words: DataFrame, pieces: list[str]) -> np.ndarray:
    """Counts of the pieces in the words of the corpus, from a few rounds of expectation and maximisation."""
    counts = np.ones(len(pieces))
    for _ in range(ROUNDS):
        def expect(batches: Iterator[pd.DataFrame], counts: np.ndarray = counts) -> Iterator[pd.DataFrame]:
            lattice, total = Lattice(pieces, counts), np.zeros(len(pieces))
            for batch in _gathered(batches):
                total += lattice.expected_counts([w.decode("utf-8", "replace") for w in batch["word"]],
                                                 batch["n"].to_numpy(float))
            used = np.flatnonzero(total)
            yield pd.DataFrame({"piece": used, "n": total[used]})

        found = words.where("n > 0").select("word", "n").mapInPandas(expect, "piece int, n double")
        counts = np.zeros(len(pieces))
        for row in found.groupBy("piece").agg(F.sum("n").alias("n")).collect():
            counts[row["piece"]] = row["n"]
    return counts


def _gathered(batches: Iterator[pd.DataFrame], rows: int = 100_000) -> Iterator[pd.DataFrame]:
    """Larger batches, since the lattice takes many words in about the time of a few."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def _hash(word: bytes) -> int:
    value = xxhash.xxh64_intdigest(word)
    return value - 2**64 if value >> 63 else value


def score_texts(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """Score docs (doc_id, text, lang, learn), learning from those where learn is true.

    Returns doc_id, learn and:
    n_tokens, the words and one end; n_known, those that occur in texts to
    learn from; train_tokens; base_score, the log10 probability by counts of
    whole words alone, 0.5 added to each; and score, that of the model. A null
    text is empty: its only token is the end. With nothing to learn from,
    pieces are equally likely.

    Counts are of all documents. The most frequent words, FREQUENT at most, go
    to every Python process with their scores; each other word of a document
    is joined to its score, and being rare, no such word is in many documents.
    """
    docs = docs.select("doc_id", "text", "lang", F.coalesce("learn", F.lit(False)).alias("learn"))
    sizes = docs.where("learn").groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang")
    top = sizes.limit(LANGUAGES).collect()
    learned = docs.where("learn").count()
    texts = [r["n"] for r in top] + [learned - sum(r["n"] for r in top)]
    kinds = range(len(texts))
    words = materialize(_word_counts(docs, [r["lang"] for r in top]), "word-counts")
    totals = words.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct"),
                       F.count_if(F.col("n") == 1).alias("once"),
                       *[F.sum(f"n{k}").alias(f"n{k}") for k in kinds]).first()
    train_tokens = (totals["n"] or 0) + learned
    unseen = ((totals["once"] or 0) + 1) / (train_tokens + 2)  # share of words never seen before
    counts = _learn_pieces(words, pieces)
    in_kind = np.array([(totals[f"n{k}"] or 0) + texts[k] for k in kinds], float)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(pieces, counts)
        for batch in _gathered(batches):
            spelled = lattice.log_probability([w.decode("utf-8", "replace") for w in batch["word"]])
            own = batch[[f"n{k}" for k in kinds]].to_numpy(float)
            with np.errstate(divide="ignore"):  # a count of 0 is -inf, which adds nothing
                counted = np.log((1 - unseen) * batch["n"].to_numpy() / max(1, train_tokens))
                # Long words are too unlikely for plain numbers.
                overall = np.logaddexp(counted, math.log(unseen) + spelled)
                scores = np.logaddexp(np.log(own), math.log(PRIOR) + overall[:, None]) - np.log(in_kind + PRIOR)
            scores /= math.log(10)
            yield pd.DataFrame({"hash": [_hash(w) for w in batch["word"]], "total": batch["total"], "n": batch["n"],
                                **{f"s{k}": scores[:, k] for k in kinds}})

    columns = ["n", *[f"s{k}" for k in kinds]]
    rated = materialize(words.mapInPandas(
        rate, "hash long, total long, n long, " + ", ".join(f"s{k} double" for k in kinds)), "word-scores")
    size_class = F.floor(8 * F.log2("total"))
    least, held = 0, 0
    for row in rated.groupBy(size_class.alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("size")).collect():
        held += row["n"]
        if held > FREQUENT:
            least = row["size"] + 1
            break
    frequent = rated.where(size_class >= least).toPandas()
    places = {h: i for i, h in enumerate(frequent["hash"])}
    table = frequent[columns].to_numpy(np.float64)
    sums = ["known", "base", *[f"s{k}" for k in kinds]]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.hstack([table[:, :1] > 0, np.log10(table[:, :1] + 0.5), table[:, 1:]])
        cache: dict[bytes, int] = {}  # a word's place in the table, or else its hash, which is far from any place
        for batch in batches:
            n_words, partial, rare, rare_times = [], [], [], []
            for text in batch["text"]:
                found = Counter(lower_words(text))
                for word in found:
                    if word not in cache:
                        code = _hash(word)
                        cache[word] = places.get(code, code)
                at = np.fromiter(map(cache.__getitem__, found), np.int64, len(found))
                times = np.fromiter(found.values(), np.int64, len(found))
                common = (at >= 0) & (at < len(known))
                partial.append(times[common] @ known[at[common]])
                rare.append(at[~common])
                rare_times.append(times[~common])
                n_words.append(int(times.sum()))
                if len(cache) > 500_000:
                    cache.clear()
            yield pd.DataFrame({"doc_id": batch["doc_id"], "learn": batch["learn"], "n_words": n_words, "rare": rare, "times": rare_times,
                                **{c: [p[i] for p in partial] for i, c in enumerate(sums)}})

    parts = materialize(docs.select("doc_id", "text", "learn").mapInPandas(
        add_up, "doc_id long, learn boolean, n_words long, rare array<long>, times array<long>, "
        + ", ".join(f"{c} double" for c in sums)).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    times = F.col("times")
    pairs = F.arrays_zip(F.col("rare").alias("hash"), F.col("times").alias("times"))
    rare = parts.select("row", F.inline(pairs)).join(rated, "hash").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("known_"),
        F.sum(times * F.log10(F.col("n") + 0.5)).alias("base_"),
        *[F.sum(times * F.col(f"s{k}")).alias(f"s{k}_") for k in kinds])
    whole = parts.join(rare, "row", "left").select("doc_id", "learn", "n_words", *[
        (F.col(c) + F.coalesce(F.col(f"{c}_"), F.lit(0.0))).alias(c) for c in sums])
    # The end of a text is as likely as there are texts among the tokens of its language.
    ends = [math.log10((n + 1) / (learned + len(texts)) * (n + 1) / (size + 2))
            for n, size in zip(texts, in_kind, strict=True)]
    by_kind = [F.col(f"s{k}") + F.lit(ends[k]) for k in kinds]
    best = F.greatest(*by_kind) if len(by_kind) > 1 else by_kind[0]
    likelihood = best + F.log10(sum((F.pow(F.lit(10.0), s - best) for s in by_kind), F.lit(0.0)))
    size = train_tokens + 0.5 * ((totals["distinct"] or 0) + (learned > 0) + 1)
    n_tokens = F.col("n_words") + 1
    return whole.select(
        "doc_id", "learn", n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + int(learned > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + math.log10(learned + 0.5) - n_tokens * math.log10(size)).alias("base_score"),
        likelihood.alias("score"))
