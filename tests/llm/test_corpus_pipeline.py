"""The pipeline's stages on a small made-up corpus with odd rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, ids int, removed_lines string, own int"


def sentence(rng, n=25):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0-59 are clean or, every fourth, rude; then copies, a leak, a repeated line and odd rows."""
    rng = random.Random(6)
    texts = {i: sentence(rng) + (" stinker" if i % 4 == 0 else "") for i in range(60)}
    item, line = sentence(rng), sentence(rng)
    texts |= {100: sentence(rng, 90), 102: f"{sentence(rng)} {item} {sentence(rng)}", 103: f"{sentence(rng)}\n{line}",
              104: f"{line}\n{sentence(rng)}", 105: None, 106: "", 107: sentence(rng, 3000)}
    texts[101] = texts[100].replace(".", "!")
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, None, None, len(t or ""), "x", 1, "y", 2) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(str(path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_takes_what_it_should_and_keeps_the_rest(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, types, seen = docs.columns, docs.dtypes, {r["doc_id"]: r["text"] for r in docs.collect()}
    gone = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        rows = {r["doc_id"]: r for r in docs.collect()}
        gone[name] = set(seen) - set(rows)
        if name == "line dedup":
            assert rows[103]["text"] == seen[103] and rows[104]["text"] == seen[104].split("\n")[1]
            assert rows[104]["n_chars"] == len(rows[104]["text"])
        if name != "byte-level BPE":
            assert docs.columns == columns and docs.dtypes == types
            assert {(r["toxicity"], r["ids"], r["removed_lines"], r["own"]) for r in rows.values()} == {("x", 1, "y", 2)}
            seen = {i: r["text"] for i, r in rows.items()}
    assert gone["toxicity"] == set(range(0, 60, 4)) and gone["line dedup"] == gone["byte-level BPE"] == set()
    assert gone["near duplicates"] == {101, 106} and gone["benchmark decontamination"] == {102}
    assert all(len(r["ids"]) == r["n_tokens"] for r in rows.values())


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, folder).collect() == []
