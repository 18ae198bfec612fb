"""The licence scan against one that tries every notice at every word."""

import random
import re

from pyspark.sql import functions as F

from jobloom.llm import license_scan
from jobloom.llm.license_scan import NAMES, NOTICES, Notice


def words_of(text):
    lower = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_version(text):
    words, found = words_of(text), []
    for notice in [Notice(label, name, (name,)) for name, label in NAMES.items()] + list(NOTICES):
        body = words_of(notice.text)
        phrases = [words_of(phrase) for phrase in notice.phrases]
        places = [next(k for k in range(len(body)) if body[k:k + len(p)] == p) for p in phrases]
        for start in range(-len(body), len(words)):
            if all(start + k >= 0 and words[start + k:start + k + len(p)] == p for k, p in zip(places, phrases, strict=True)):
                same = sum(0 <= start + k < len(words) and words[start + k] == word for k, word in enumerate(body))
                found.append((notice.label, max(start, 0), notice.text in NAMES, round(same / len(body), 6)))
    return len(words), sorted(found)


def test_places_match_the_plain_version(spark):
    rng = random.Random(1)
    pieces = [n.text for n in NOTICES] + list(NAMES) + [
        "The MIT License.", "mit-license", "MITİ license", "mİt license", "ccé by", "CC  BY", "apache licenses", "gnu", "license",
        "Version 2", "public", "and", "\x00", "日本語", "4.0", "software", "terms of the"]
    texts = ["".join(f"{rng.choice(pieces)}{rng.choice([' ', '. ', chr(10) + '# '])}" for _ in range(rng.randrange(12)))
             for _ in range(150)]
    # Notices with a changed word, and cut at the front or the end.
    texts += [n.text.replace("terms", "rules").replace("obtaining", "getting") for n in NOTICES]
    texts += [" ".join(words_of(n.text)[k:]) for n in NOTICES for k in (1, 2, 3)]
    texts += [" ".join(words_of(n.text)[:-k]) for n in NOTICES for k in (1, 2)]
    texts += [None, "", " ", "mit license", "mit license", "word " * 50_000 + "mit license " + "cc by " * 2000]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    for row in license_scan.find_licenses(docs).collect():
        found = sorted((x["label"], x["start"], x["is_name"], round(x["score"], 6)) for x in row["licenses"])
        assert (row["n_words"], found) == plain_version(texts[row["doc_id"]]), texts[row["doc_id"]][:200]


def test_the_rarest_word_of_the_corpus_is_looked_up(spark):
    texts = spark.createDataFrame([("mit",), ("mit license",), ("mit",), ("license by",)], "text string")
    index = license_scan.build_index(texts.withColumn("_words", license_scan.license_words(F.col("text"))),
                                     {"mit license": "mit"}, ())
    assert [(entry["word"], entry["at"]) for entry in index] == [("license", 1)]


def test_no_documents(spark):
    found = license_scan.find_licenses(spark.createDataFrame([], "doc_id long, text string"))
    assert found.columns == ["doc_id", "text", "n_words", "licenses"] and found.collect() == []
