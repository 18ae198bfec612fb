"""Quality rules that are evaluated once and judged many times.

Each document gets one ledger row: its measurements, and one bit for every
rule that it fails. A policy is a named, versioned set of rules. Applying one,
or asking what each of its rules costs, only looks at the bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.text import SPACES, without, words

WINDOW = 5  # words in a window when repeated passages are looked for

# A rule's place in this list is its bit, so new rules go at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "exclamations": "5 * n_exclamations > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars > 25 * n_words",
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_capitals", "n_exclamations"]


@dataclass(frozen=True)
class Policy:
    """A version of what a document must pass to be kept."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_windows"))
STRICT = Policy("strict-1", tuple(RULES))


def _repeat_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in windows of five that the text holds at least twice.

    Windows are compared by 64-bit hashes. A text whose hashes are all
    different, as in most texts, is done after one look; in others equal
    hashes are brought together by sorting.
    """
    wide = F.greatest(F.size("_words") - F.lit(WINDOW - 1), F.lit(0))
    df = df.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    windows = F.arrays_zip(*[F.slice("_hashes", k + 1, wide).alias(f"w{k}") for k in range(WINDOW)])
    df = df.withColumn("_hashes", F.transform(windows, lambda w: F.xxhash64(w)))
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
        F.array_sort(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("_sorted", lambda x, i: F.coalesce(
        (F.get("_sorted", i - 1)["h"] == x["h"]) | (F.get("_sorted", i + 1)["h"] == x["h"]),
        F.get("_sorted", i - 1)["h"] == x["h"], F.get("_sorted", i + 1)["h"] == x["h"], F.lit(False)))
    covered = F.flatten(F.transform(twice, lambda x: F.sequence(x["i"], x["i"] + WINDOW - 1)))
    return df.withColumn("n_repeat_words", F.when(F.col("_sorted").isNull(), F.lit(0)).otherwise(
        F.size(F.array_distinct(covered))).cast("long"))


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by its measurements and failed_rules, one bit per failed rule.

    A null text counts as empty, which fails few_words only. Other columns
    stay, but for those with the names of the ledger's own.
    """
    own = without(docs, "failed_rules", *MEASURES)
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    df = own.withColumn("_words", words(body)).withColumn(
        "_lines", F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""))
    df = df.select(
        *[F.col(f"`{c}`") for c in own.columns if c.lower() != text.lower()], "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _count(body, "[#*$%&|<>]").alias("n_symbols"),
        _count(body, r"\p{Lu}").alias("n_capitals"),
        _count(body, "!").alias("n_exclamations"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    df = _repeat_words(df).drop("_words", "_hashes", "_sorted")
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return df.withColumn("failed_rules", sum(bits[1:], bits[0]).cast("long"))


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def fails(policy: Policy) -> Column:
    """True where the ledger row fails at least one rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(ledger: DataFrame, policies: list[Policy]) -> DataFrame:
    """For each policy and rule: documents kept, and kept if the policy went without that rule.

    One pass of sums over the bits; documents are not evaluated again. An
    empty ledger gives zeros.
    """
    cases = [(p.name, rule, p.mask, p.mask & ~(1 << list(RULES).index(rule))) for p in policies for rule in p.rules]

    def kept(mask: int) -> Column:
        return F.count_if(F.col("failed_rules").bitwiseAND(F.lit(mask)) == 0)

    return ledger.agg(F.array(*[
        F.struct(F.lit(name).alias("policy"), F.lit(rule).alias("rule"), kept(mask).alias("kept"),
                 kept(less).alias("kept_without_rule"))
        for name, rule, mask, less in cases]).alias("case")).select(F.inline("case"))
