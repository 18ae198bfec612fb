"""Find licence notices in texts by their rarest words.

For each notice there is an index entry under its rarest word: the one that the
fewest documents of the corpus hold. Wherever a text has such a word, the entry
says where the notice would begin. Its other rare words must then stand at
their places, and so must the phrases that no copy of the notice can do
without. The remaining words may differ; the share that agrees is the score.
Most texts hold none of the rare words and are done after one look.
"""

from __future__ import annotations

import json
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.text import without

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # between words, once A-Z are in lower case
RARE = 3  # rare words, besides the rarest, that must stand at their places


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its text, and the phrases in it that must be there word for word."""

    label: str
    text: str
    phrases: tuple[str, ...]


# Names of licences as phrases, and their labels.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Notices that licences ask authors to use, and short forms of them.
NOTICES = (
    Notice("gpl-2.0", "licensed under the GNU General Public License, version 2", ("gnu general public license version 2",)),
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    Notice("gpl-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
           "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
           ("terms of the gnu general public license", "either version 3 of the license")),
    Notice("apache-2.0", "licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction",
           ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
           ("redistribution and use in source and binary forms", "are permitted provided that the following conditions")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted", ("permission to use copy modify", "with or without fee is hereby granted")),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license v 2 0",)),
    Notice("cc-by-4.0", "licensed under CC BY 4.0", ("cc by 4 0",)),
    Notice("cc-by-sa-4.0", "licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    Notice("cc-by-nc-4.0", "licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    Notice("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License",
           ("creative commons attribution 4 0 international",)),
)


def license_words(text: Column) -> Column:
    """Words of a text: letters A-Z in lower case, digits, and everything beyond ASCII; none for null."""
    plain = F.octet_length(text) == F.length(text)  # then lower() changes only A-Z
    lower = F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), NOT_WORD), "")


def _split(text: str) -> list[str]:
    return [word for word in re.split(NOT_WORD, text.lower()) if word]


def _at(words: list[str], phrase: list[str]) -> int:
    return next(k for k in range(len(words)) if words[k:k + len(phrase)] == phrase)


def build_index(texts: DataFrame, names: dict[str, str], notices: tuple[Notice, ...]) -> list[dict]:
    """One entry for each name and notice, under the word that the fewest of the texts (column _words) hold.

    All texts are counted. What reaches the driver is one number for each
    word of the names and notices.
    """
    sources = [(Notice(label, name, (name,)), True) for name, label in names.items()] + [(n, False) for n in notices]
    vocabulary = sorted({word for notice, _ in sources for phrase in notice.phrases for word in _split(phrase)})
    held = F.explode(F.array_intersect("_words", F.array(*map(F.lit, vocabulary))))
    documents = {r["word"]: r["n"] for r in texts.select(held.alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    entries = []
    for notice, is_name in sources:
        words, phrases = _split(notice.text), list(map(_split, notice.phrases))
        # Rare words come from the phrases, so each copy of the notice has all of them.
        places = {at + k for phrase in phrases for at in [_at(words, phrase)] for k in range(len(phrase))}
        rarest = sorted(places, key=lambda k: (documents.get(words[k], 0), words[k], k))
        entries.append({
            "word": words[rarest[0]], "at": rarest[0], "label": notice.label, "is_name": is_name, "words": words,
            "rare": [{"at": k, "word": words[k]} for k in rarest[1:1 + RARE]],
            "phrases": [{"at": _at(words, phrase), "words": phrase} for phrase in phrases]})
    return entries


ENTRY = ("struct<word string, at int, label string, is_name boolean, words array<string>, "
         "rare array<struct<at int, word string>>, phrases array<struct<at int, words array<string>>>>")


def find_licenses(docs: DataFrame, names: dict[str, str] | None = None, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Add n_words and licenses to docs with a text column.

    licenses has a struct for every place where a name or notice stands:
    label, start (the number of its first word, from 0), is_name, and score,
    the share of its words that are there; a notice may lack words before its
    first phrase. It is empty for null and empty
    texts. Rows are looked at one by one, so repeated ones get the same.
    Columns named n_words, licenses or _words are replaced.
    """
    own = without(docs, "n_words", "licenses", "_words")
    texts = own.withColumn("_words", license_words(F.col("text")))
    entries = build_index(texts, NAMES if names is None else names, notices)
    index = F.from_json(F.lit(json.dumps(entries)), f"array<{ENTRY}>")
    rarest = sorted({entry["word"] for entry in entries})
    # -1 marks words that aren't in the index.
    found = F.array_remove(F.transform("_words", lambda word, i: F.when(word.isin(rarest), i).otherwise(-1)), -1)

    def is_at(place: Column, phrase: Column) -> Column:
        return (place >= 0) & (F.slice("_words", F.greatest(place, F.lit(0)) + 1, F.size(phrase)) == phrase)

    def stands(entry: Column, i: Column) -> Column:
        start = i - entry["at"]
        return (
            (entry["word"] == F.get("_words", i))
            & F.forall(entry["rare"], lambda rare: is_at(start + rare["at"], F.array(rare["word"])))
            & F.forall(entry["phrases"], lambda phrase: is_at(start + phrase["at"], phrase["words"])))

    def place(entry: Column, i: Column) -> Column:
        start = i - entry["at"]
        there = F.filter(entry["words"], lambda word, k: is_at(start + k, F.array(word)))
        return F.struct(entry["label"].alias("label"), F.greatest(start, F.lit(0)).alias("start"),
                        entry["is_name"].alias("is_name"), (F.size(there) / F.size(entry["words"])).alias("score"))

    places = F.flatten(F.transform(found, lambda i: F.transform(
        F.filter(index, lambda entry: stands(entry, i)), lambda entry: place(entry, i))))
    return texts.withColumn("n_words", F.size("_words").cast("long")).withColumn("licenses", places).drop("_words")
