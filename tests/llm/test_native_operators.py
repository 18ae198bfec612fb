"""Sharding, conversation rendering and quality rules against plain Python on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from jobloom.llm import conversations, quality_rules, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_hypergeometric_has_the_right_distribution():
    rng = random.Random(3)
    good, bad, drawn, n = 12, 20, 9, 20000
    got = Counter(sharding.hypergeometric(rng, good, bad, drawn) for _ in range(n))
    plain = Counter(sum(x < good for x in rng.sample(range(good + bad), drawn)) for _ in range(n))
    for k in range(10):
        assert abs(got[k] - plain[k]) < 5 * (plain[k] + 25) ** 0.5


def test_communication_matrix_has_exact_margins():
    sizes = [0, 1, 100, 37, 5000]
    matrix = sharding.communication_matrix(sizes, 7, seed=1)
    assert [sum(row) for row in matrix] == sizes
    totals = [sum(col) for col in zip(*matrix, strict=True)]
    assert max(totals) - min(totals) <= 1


def test_shards_hold_every_row_once_in_gapless_slots(spark):
    rows = [(None if i % 3 == 0 else 7, "x" * (i % 2), "taken") for i in range(1003)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    got = sharding.shuffle_into_shards(df, 24).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter((a, b) for a, b, _ in rows)
    for shard in range(24):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (41, 42)


def test_sharding_an_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long")
    assert sharding.shuffle_into_shards(df, 4).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    sharded = sharding.shuffle_into_shards(spark.range(50), 3)
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(tuple, back.select("id", "shard", "slot").collect())) == sorted(
        map(tuple, sharded.select("id", "shard", "slot").collect()))


def chats_by_hand(rows):
    turns = {}
    for conv, turn, role, text in set(rows):
        turns.setdefault(conv, []).append((turn is None, turn or 0, role is not None, role or "", text is not None, text or ""))
    lists = {c: [(r if hr else None, t if ht else None) for _, _, hr, r, ht, t in sorted(v)] for c, v in turns.items()}
    order = sorted(lists, key=lambda c: (c is not None, c or 0))
    kept = {}
    for c in order:
        longer = any(len(o) > len(lists[c]) and o[:len(lists[c])] == lists[c] for o in lists.values())
        if not longer and lists[c] not in [lists[k] for k in kept]:
            kept[c] = "".join(f"<|im_start|>{r or ''}\n{t or ''}<|im_end|>\n" for r, t in lists[c])
    return kept


def test_only_the_longest_snapshot_is_rendered(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PART_TURNS", 3)  # so that short conversations have several parts
    rng = random.Random(5)
    rows = []
    for conv in range(40):  # made-up turns, with few different texts so that conversations share beginnings
        for turn in range(rng.randint(1, 8)):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["a", "b", ""]) if turn else "hi"))
    rows += rows[:25] + [(None, 0, "user", "hi"), (None, 1, "assistant", None), (77, None, "user", "end"),
                         (77, 0, None, "start"), (77, 0, None, "also"), (78, 9, "user", "gap"), (78, 2, "user", "hi")]
    got = conversations.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    texts = {}
    for r in sorted(got.collect(), key=lambda r: r["part"]):
        texts[r["conv_id"]] = texts.get(r["conv_id"], "") + r["text"]
    assert list(texts.values()) and sorted(texts.values()) == sorted(chats_by_hand(rows).values())
    assert got.where("conv_id is not null").groupBy("conv_id", "part").count().where("count > 1").count() == 0


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.format_chats(df).collect() == []


def measured_by_hand(text):
    text = text or ""
    found = WORD.findall(text)
    windows = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
    covered = {i + k for i in range(len(found) - 4) if windows[tuple(found[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def test_measurements_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "one", "   x\x0b\x1c y", "a b c d e " * 3, "é%& ü|\n\nü|\n ü|"]
    texts += [" ".join(rng.choices(["a", "b", "c\n", "\nd", "#e"], k=rng.randint(1, 60))) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as n_words")
    for r in quality_rules.rule_ledger(df).collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == \
            measured_by_hand(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_ablation_counts_what_a_policy_keeps_without_each_rule(spark):
    df = spark.createDataFrame([(1, "few words"), (2, "a b c d e " * 9), (3, None),
                                (4, "The quick brown fox jumps over the lazy dog near a river")], "doc_id long, text string")
    ledger = quality_rules.rule_ledger(df)
    assert [r["doc_id"] for r in ledger.where(~quality_rules.fails(quality_rules.BASE)).collect()] == [4]
    got = {(r["policy"], r["rule"]): (r["kept"], r["kept_without_rule"])
           for r in quality_rules.ablation(ledger, [quality_rules.BASE]).collect()}
    assert got == {("base-1", "few_words"): (1, 3), ("base-1", "repeated_windows"): (1, 2)}


@pytest.mark.parametrize("policy", [quality_rules.BASE, quality_rules.STRICT])
def test_a_policy_fails_the_documents_that_fail_one_of_its_rules(spark, policy):
    df = spark.createDataFrame([(k, 1 << k) for k in range(len(quality_rules.RULES))], "k int, failed_rules long")
    failed = {r["k"] for r in df.where(quality_rules.fails(policy)).collect()}
    assert failed == {list(quality_rules.RULES).index(rule) for rule in policy.rules}
