"""Fill-in-the-middle against a plain version that matches units by regular expression."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobloom.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    """(units, form, prefix, middle, output) of one document."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = UNIT.findall(text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("places", "kind"), [
    (np.arange(0, 60000, 7), fim.BitmapContainer), (np.arange(0, 600, 7), fim.ListContainer),
    (np.arange(100, 60000), fim.RunContainer), (np.array([65535]), fim.ListContainer), (np.arange(65536), fim.RunContainer)])
def test_containers_select_every_place(places, kind):
    found = fim.container(places)
    assert isinstance(found, kind)
    assert [found.select(k) for k in range(len(places))] == places.tolist()


@given(st.text(alphabet=" \t\x0b\x1f ab\U0001f600", max_size=30))
def test_boundaries_are_those_of_the_units(text):
    boundaries = fim.Boundaries(text)
    assert [boundaries.select(k) for k in range(boundaries.size)] == [0] + [m.end() for m in UNIT.finditer(text)]


@pytest.mark.parametrize("text", ["ab " * 70_000, "x" * 200_000, " " * 65_536, "a" * 65_535 + " b", "a" * 65_536 + " b"])
def test_boundaries_of_long_texts(text):
    boundaries = fim.Boundaries(text)
    expected = [0] + [m.end() for m in UNIT.finditer(text)]
    assert boundaries.size == len(expected)
    assert [boundaries.select(k) for k in range(0, boundaries.size, 997)] == expected[::997]


def test_characters_as_units():
    boundaries = fim.Boundaries("x" * 100_000, "character")
    assert boundaries.size == 100_001 and boundaries.select(99_999) == 99_999


def test_documents_match_the_plain_version_and_can_be_restored(spark):
    texts = ["one two  three\n\nfour ", "", None, "  ", "a<S b <", "has <M> mark", "é \U0001f600 ü x", "w " * 40_000, "<", "a\x00b c"]
    rows = [(i, texts[i % len(texts)]) for i in range(200)] + [(3, "again"), (3, "again"), (None, "no id at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit("own"))
    found = fim.transform(docs).withColumn("restored", fim.restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_version(r["doc_id"], r["text"])
        assert r["restored"] == (r["text"] or "")


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.transform(docs).columns == ["doc_id", "text", *fim.ADDED]
    assert fim.transform(docs).collect() == []
