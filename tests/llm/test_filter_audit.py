"""The filter audit against one that applies the filters document by document."""

import re
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobloom.llm import filter_audit


def plain_version(docs, labels):
    """Rows of the audit by (part, order, step), from applying every order to every document."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)

    def fails(i, text):
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}
        return {name for name, failed in tests.items() if failed}

    found = {(lang or "", "".join(order), step): [0] * 7 for _, _, lang in docs for order in permutations("ABCDE")
             for step in range(1, 6)}
    removed = {}
    for i, text, lang in docs:
        failed, (good, toxic) = fails(i, text), labels.get(i, (0, 0))
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                row, hit = found[lang or "", "".join(order), step], name in failed
                here = hit and not gone
                removed[lang or "", name] = removed.get((lang or "", name), 0) + here
                for k, test in enumerate((not hit and not gone, here, hit and gone, failed == {name},
                                          here and good == 1, here and toxic == 1)):
                    row[k] += test
                gone |= hit
    for (lang, order, step), row in found.items():
        row[6] = removed.get((lang, order[step - 1]), 0)
    return found


def audited(spark, docs, labels):
    rows = filter_audit.audit(
        spark.createDataFrame(docs, "doc_id long, text string, lang string"),
        spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")).collect()
    found = {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_audit_matches_the_plain_version(spark):
    long = " ".join(f"w{i}" for i in range(300))
    texts = [long, long + " #1", "few words", "SHOUTED words", "a " * 250, "", None, long + " X", long, "few words #", "few"]
    docs = [(i, texts[i * i % len(texts)], ["en", "de", None, ""][i % 4]) for i in range(90)]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 90, 3)}
    assert audited(spark, docs, labels) == plain_version(docs, labels)


def test_small_chunks_and_common_beginnings_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "TASK_BYTES", 400)
    texts = ["same beginning of many texts " * 5 + str(i % 40) for i in range(150)] + ["hot"] * 200
    docs = [(999 - i, text, "en") for i, text in enumerate(texts)]
    assert audited(spark, docs, {}) == plain_version(docs, {})


def test_repeated_rows_fail_only_if_an_earlier_document_has_the_text(spark):
    docs = [(1, "same", "en"), (1, "same", "en"), (2, "same", "en"), (2, "same", "de")]
    assert audited(spark, docs, {1: (1, 0)}) == plain_version(docs, {1: (1, 0)})


def test_no_documents(spark):
    assert audited(spark, [], {}) == {}


@given(st.lists(st.text(alphabet="ab", max_size=6).map(str.encode), max_size=30))
def test_trie_numbers_texts_in_order(texts):
    trie, numbers = filter_audit.Trie(), {}
    for text in texts:
        assert trie.number(text) == numbers.setdefault(text, len(numbers))


@pytest.mark.parametrize("way", [b"abcdefg", b"a", b"abcxefg", b"abcdefgh"])
def test_shared_beginning(way):
    shared = next((i for i, (a, b) in enumerate(zip(way, b"abcdefg" + b"\0" * 9, strict=False)) if a != b), len(way))
    assert filter_audit.Trie._shared(way, b"..abcdefg", 2) == shared
