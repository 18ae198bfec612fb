"""Chat transcripts for training from a log that stored conversations again and again as they grew.

A chat service that logs the whole conversation after every reply leaves many
snapshots of one conversation, each the beginning of the next. Only the
longest of each line is worth training on.

Every turn gets a hash of its place, role and text, and a running sum of these
hashes stands for the conversation up to that turn. A conversation whose total
is found as a running sum inside a longer one is a snapshot of it. Sums can be
put together from parts, so a conversation of any length is handled in blocks
of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobloom.session import materialize

PART_TURNS = 256  # turns hashed together in one task, and rendered into one row


def _before(turns: DataFrame, *sums: Column) -> DataFrame:
    """Per part of a conversation, running totals over the parts before it."""
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy("conv", "part").agg(*sums)
    return totals.select("conv", "part", *[
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in totals.columns[2:]])


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Distinct turns with their place in the conversation and the hash of all turns up to them.

    Takes conv_id, turn, role and text; returns conv (a struct of conv_id, so
    that a null id is a key like any other), role, text, place (from 1) and the
    hash as high and low. Repeated rows count once. Turns are ordered by
    number, those without one last, and turns with the same number by role and
    text. Numbers may have gaps.
    """
    turns = turns.select(F.struct("conv_id").alias("conv"), "turn", "role", "text").distinct().withColumn(
        "part", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(2**62)))
    inside = Window.partitionBy("conv", "part").orderBy("turn", "role", "text")
    turns = turns.withColumn("place", F.row_number().over(inside))
    turns = turns.join(_before(turns, F.count("*").alias("n")), ["conv", "part"]).withColumn(
        "place", F.col("place") + F.col("n_before"))
    # Halves of 32 bits, so that sums of them stay within a long.
    content = F.xxhash64("place", F.struct("role", "text"), F.col("text").isNull(), F.col("role").isNull())
    turns = turns.withColumn("high", F.shiftrightunsigned(content, 32)).withColumn(
        "low", content.bitwiseAND(F.lit(0xFFFFFFFF)))
    so_far = Window.partitionBy("conv", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    sums = _before(turns, F.sum("high").alias("high"), F.sum("low").alias("low"))
    return turns.withColumn("high", F.sum("high").over(so_far)).withColumn("low", F.sum("low").over(so_far)).join(
        sums, ["conv", "part"]).select(
        "conv", "role", "text", "place",
        (F.col("high") + F.col("high_before")).alias("high"), (F.col("low") + F.col("low_before")).alias("low"))


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """(conv, n_turns, n_snapshots) of conversations that are not the beginning of a longer one.

    Of equal conversations the one with the smallest conv_id stays;
    n_snapshots counts them.
    """
    key = ["place", "high", "low"]
    last = hashed.groupBy("conv").agg(F.max(F.struct(*key)).alias("end"))
    ends = last.groupBy("end").agg(F.min("conv").alias("conv"), F.count("*").alias("n_snapshots")).select(
        "conv", "n_snapshots", "end.*")
    inner = hashed.join(last, "conv").where(F.col("place") < F.col("end.place")).select(*key).distinct()
    return ends.join(inner, key, "left_anti").select("conv", F.col("place").alias("n_turns"), "n_snapshots")


def render_turn(role: Column, text: Column) -> Column:
    """One turn in the chat markup that most chat models are trained on."""
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("")), F.lit("\n"),
                    F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation: (conv_id, part, n_turns, n_snapshots, text).

    A conversation has one row for each 256 turns, parts counted from 0, so no
    row grows without bound; its whole text is the parts' texts joined in
    order. A null role or text is rendered as empty. An empty table gives an
    empty table.
    """
    hashed = materialize(with_prefix_hashes(turns), "turn-hashes")
    kept = maximal_conversations(hashed)
    chosen = hashed.join(kept, "conv").select(
        "conv", F.floor((F.col("place") - 1) / PART_TURNS).cast("int").alias("part"), "n_turns", "n_snapshots",
        F.struct("place", render_turn(F.col("role"), F.col("text")).alias("text")).alias("t"))
    return chosen.groupBy("conv", "part", "n_turns", "n_snapshots").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("t")), lambda t: t["text"]), "").alias("text")
    ).select("conv.conv_id", "part", "n_turns", "n_snapshots", "text")
