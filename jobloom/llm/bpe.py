"""Byte-level BPE encoding and decoding of whole texts with a public vocabulary.

Texts are first cut into words, numbers, punctuation and white space. The
rules for the cuts are those of the usual split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but no regex runs. Every code point is looked up in an array of classes, and a
small automaton tells where pieces start. What a stretch of text does to the
automaton's state is a function from state to state; there are few such
functions, they are numbered, and putting two together is a table lookup. So
all stretches are followed at the same time, and joined afterwards.

The pairs in a piece are then merged in the order of the vocabulary's ranks.
The ids of a piece are remembered, since most pieces are frequent words.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from jobloom.llm.text import without

RANKS_FILE = "byte_bpe_50k.tiktoken"
CACHED_PIECES = 200_000  # per Python process; about 50 MB. Frequent words soon come back after all are forgotten
CACHED_CHARS = 4_000_000  # of all those pieces
CHUNK_CHARS = 1_000_000  # texts are cut into pieces together up to this many characters
MARK = "\uffff"  # no character; stands between pieces that are merged together
STRETCH = 1024  # characters that the automaton follows one after another

# Symbols: letter, number, other visible character, white space; then with a look ahead: the last
# space before a visible character, other white space there, an apostrophe before one or two
# letters that make a contraction, and the end of a text.
LETTER, NUMBER, OTHER, BLANK, GLUE, BREAK, SHORT, LONG, END = range(9)
# States: what the current piece is. After DONE every symbol starts a piece.
DONE, IN_LETTERS, IN_NUMBER, IN_OTHER, IN_BLANK, AFTER_GLUE, ONE_LEFT, TWO_LEFT = range(8)


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """The automaton: next state, and whether a piece starts, by state and symbol."""
    after = np.zeros((8, 9), np.uint8)
    starts = np.ones((8, 9), bool)
    for symbol, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBER), (OTHER, IN_OTHER), (BLANK, IN_BLANK),
                          (GLUE, AFTER_GLUE), (BREAK, DONE), (SHORT, ONE_LEFT), (LONG, TWO_LEFT), (END, DONE)):
        after[:, symbol] = state
        starts[state, symbol] = symbol not in (LETTER, NUMBER, OTHER, BLANK)
    starts[AFTER_GLUE, [LETTER, NUMBER, OTHER]] = False
    for state in (IN_OTHER, AFTER_GLUE):  # here an apostrophe is punctuation like any other
        after[state, [SHORT, LONG]] = IN_OTHER
        starts[state, [SHORT, LONG]] = False
    after[TWO_LEFT, LETTER], after[ONE_LEFT, LETTER] = ONE_LEFT, DONE
    starts[[TWO_LEFT, ONE_LEFT], LETTER] = False
    return after, starts


def _compositions(after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All functions that sequences of symbols make of the state, numbered from the identity.

    Returns what each function makes of each state, and the number of the
    function that a function and one more symbol make.
    """
    functions = [tuple(range(len(after)))]
    joined: list[list[int]] = []
    for f in functions:  # grows while it is read
        joined.append([])
        for symbol in range(after.shape[1]):
            g = tuple(int(after[state, symbol]) for state in f)
            if g not in functions:
                functions.append(g)
            joined[-1].append(functions.index(g))
    return np.array(functions, np.uint8), np.array(joined, np.uint8)


AFTER, STARTS = _transitions()
FUNCTIONS, JOINED = _compositions(AFTER)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point, from its Unicode category."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": BLANK}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
    classes[[*range(0x09, 0x0E), 0x85]] = BLANK  # controls that count as white space
    return classes


def _symbols(text: str, ends: np.ndarray) -> np.ndarray:
    """The automaton's symbols for texts joined by one character each, which stands at `ends`."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _classes()[points]
    symbols[ends] = END
    blank = np.flatnonzero(symbols[:-1] == BLANK)
    last = blank[symbols[blank + 1] < BLANK]
    quotes = np.flatnonzero(points == ord("'"))
    following = np.append(points, [0, 0]).astype(np.uint32)
    one, two = following[quotes + 1], following[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    symbols[quotes[np.logical_or.reduce(pairs)]] = LONG
    symbols[last] = np.where(points[last] == ord(" "), GLUE, BREAK)
    return symbols


def piece_starts(text: str, ends: np.ndarray) -> np.ndarray:
    """Where pieces start in texts that are joined by one character each, which stands at `ends`."""
    symbols = _symbols(text, ends)
    rows = -(-len(symbols) // STRETCH)
    padded = np.full(rows * STRETCH, END, np.uint8)
    padded[:len(symbols)] = symbols
    columns = np.ascontiguousarray(padded.reshape(rows, STRETCH).T)
    # What each stretch has made of the state up to each of its characters.
    done = np.empty((STRETCH + 1, rows), np.uint8)
    done[0] = 0
    for k, column in enumerate(columns):
        done[k + 1] = JOINED[done[k], column]
    first, state = np.empty(rows, np.uint8), DONE
    for row, function in enumerate(done[-1].tolist()):
        first[row] = state
        state = FUNCTIONS[function, state]
    starts = np.empty((STRETCH, rows), bool)
    for k, column in enumerate(columns):
        starts[k] = STARTS[FUNCTIONS[done[k], first], column]
    return np.flatnonzero(starts.T.reshape(-1)[:len(symbols)])


def _hashes(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece of a text's code points, given where pieces start.

    A polynomial of the characters: differences of its running sum over the
    text, divided by the power at which each piece starts. Some long pieces
    have the same hash.
    """
    powers = _powers(1 << len(points).bit_length())
    so_far = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points + np.uint64(1)) * powers[0, :len(points)], out=so_far[1:])
    return np.diff(so_far[np.append(starts, len(points))]) * powers[1, starts]


@lru_cache(maxsize=2)
def _powers(n: int) -> np.ndarray:
    """The first n powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    return np.array([np.cumprod(np.full(n, b, np.uint64)) for b in (base, pow(base, -1, 2**64))])


class Vocabulary:
    """Encodes and decodes; remembers the ids of pieces that it has merged."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in ranks_file.splitlines() if line)}
        size = max(ranks.values()) + 1
        # The pattern leaves each piece whole, so the library only merges its pairs.
        self.library = tiktoken.Encoding(
            "pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={MARK: size})
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.places = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}  # number of each piece, by its hash
        self.ids, self.ends = np.array([], np.int32), np.array([0])  # ids of all pieces in a row
        self.points, self.stops = np.array([], np.uint32), np.array([0])  # and their code points

    def _merge(self, pieces: list[str]) -> range:
        """Remember new pieces and return their numbers. The library merges them in one call, marks between them."""
        if MARK in "".join(pieces):
            merged = [self.library.encode_ordinary(p) for p in pieces]
            ids, lengths = np.array([i for m in merged for i in m], np.int32), [len(m) for m in merged]
        else:
            ids = np.array(self.library.encode(MARK.join(pieces), allowed_special={MARK}), np.int32)
            marks = ids == self.library.max_token_value
            lengths = np.diff(np.concatenate([[-1], np.flatnonzero(marks), [len(ids)]])) - 1
            ids = ids[~marks]
        self.ids = np.append(self.ids, ids)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(lengths))
        self.points = np.append(self.points, np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32))
        self.stops = np.append(self.stops, self.stops[-1] + np.cumsum([len(p) for p in pieces]))
        return range(len(self.ends) - 1 - len(pieces), len(self.ends) - 1)

    def _mistaken(self, points: np.ndarray, starts: np.ndarray, stops: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Which pieces, from starts to stops, aren't the remembered pieces with these numbers."""
        lengths = stops - starts
        offsets = np.append(0, np.cumsum(lengths))
        steps = np.arange(offsets[-1])
        here = points[steps + np.repeat(starts - offsets[:-1], lengths)]
        there = self.points.take(steps + np.repeat(self.stops[numbers] - offsets[:-1], lengths), mode="clip")
        wrong = self.stops[numbers + 1] - self.stops[numbers] != lengths
        wrong[np.searchsorted(offsets, np.flatnonzero(here != there), "right") - 1] = True
        return np.flatnonzero(wrong)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many ids each text has."""
        joined = "\n".join(texts) + "\n"
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(joined, ends)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        hashes = _hashes(points, starts)
        # The characters between texts are pieces of their own; they go.
        cuts = np.searchsorted(starts, ends)
        stops = np.append(starts[1:], len(joined))
        distinct, first, which = np.unique(np.delete(hashes, cuts), return_index=True, return_inverse=True)
        starts, stops = np.delete(starts, cuts), np.delete(stops, cuts)
        if len(self.ends) + len(distinct) > CACHED_PIECES or len(self.points) > CACHED_CHARS:
            self._forget()
        asked = distinct.tolist()
        new = [k for k, h in enumerate(asked) if h not in self.known]
        if new:
            at = first[new]
            merged = self._merge([joined[a:b] for a, b in zip(starts[at].tolist(), stops[at].tolist(), strict=True)])
            self.known.update(zip([asked[k] for k in new], merged, strict=True))
        numbers = np.fromiter(map(self.known.__getitem__, asked), np.int64, len(asked))[which]
        mistaken = self._mistaken(points, starts, stops, numbers)
        if len(mistaken):
            pieces = [joined[a:b] for a, b in zip(starts[mistaken].tolist(), stops[mistaken].tolist(), strict=True)]
            own = dict(zip(dict.fromkeys(pieces), self._merge(list(dict.fromkeys(pieces))), strict=True))
            numbers[mistaken] = [own[p] for p in pieces]
        lengths = self.ends[numbers + 1] - self.ends[numbers]
        offsets = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(self.ends[numbers] - offsets[:-1], lengths) + np.arange(offsets[-1])]
        return ids, np.diff(offsets[np.append(0, cuts - np.arange(len(cuts)))])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the ids in a row, and where each id's bytes start and the last ones end."""
        lengths = self.lengths[ids]
        offsets = np.append(0, np.cumsum(lengths))
        shift = np.repeat(self.places[ids] - offsets[:-1], lengths)
        return self.bytes[shift + np.arange(offsets[-1])], offsets


@lru_cache(maxsize=2)
def vocabulary(ranks_file: bytes) -> Vocabulary:
    return Vocabulary(ranks_file)


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file, from the given folder or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def encode(docs: DataFrame, ranks_file: bytes, text: str = "text") -> DataFrame:
    """Add ids, the token ids of the text; a null text counts as empty and has none.

    All other columns stay, but for one named ids. Texts of any length are
    encoded whole.
    """
    own = without(docs, "ids")
    place = [c.lower() for c in own.columns].index(text.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary(ranks_file)
        for batch in batches:
            texts = [t or "" for t in batch.column(place).to_pylist()]
            found = [encoder.encode(chunk) for chunk in chunks(texts)]
            offsets = np.append(0, np.cumsum(np.concatenate([n for _, n in found]))).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([ids for ids, _ in found])))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    return own.mapInArrow(run, T.StructType([*own.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, ranks_file: bytes, offsets: bool = False) -> DataFrame:
    """Replace ids by decoded, the bytes they stand for; null ids count as none.

    With offsets, also add where the bytes of each id start and the last ones
    end, so that any run of ids can be traced to its part of the text.
    """
    own = without(encoded, "decoded", "offsets")
    place = [c.lower() for c in own.columns].index("ids")
    kept = [i for i in range(len(own.columns)) if i != place]
    added = [T.StructField("decoded", T.BinaryType())]
    if offsets:
        added.append(T.StructField("offsets", T.ArrayType(T.LongType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary(ranks_file)
        for batch in batches:
            rows = [encoder.decode(np.array([], np.int32) if ids.as_py() is None else ids.values.to_numpy())
                    for ids in batch.column(place)]
            new = [pa.array([found.tobytes() for found, _ in rows], pa.binary())]
            if offsets:
                new.append(pa.array([o for _, o in rows], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *new],
                                             names=[*(batch.schema.names[i] for i in kept), *(f.name for f in added)])

    return own.mapInArrow(run, T.StructType([*(own.schema.fields[i] for i in kept), *added]))
