"""Uniformly shuffled shards of exactly equal size.

Rows are dealt to shards as a card dealer would deal whole packs. First it is
drawn how many rows each input partition sends to each shard: a matrix with
the partitions' sizes as row sums and the shards' sizes as column sums, from
the multivariate hypergeometric distribution. Each partition then sends
randomly chosen rows in those numbers, and each shard puts what it got in
random order. The result is a uniformly random permutation of all rows, cut
into shards whose sizes differ by one at most.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobloom.llm.text import without
from jobloom.session import materialize

# Rows put in order by one task when a shard is permuted; larger shards take more tasks.
BLOCK_ROWS = 100_000
LIMITS = 500_000  # between the shards' shares in all parts that rows are dealt from; a few MB in every task


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many good items come with `drawn` items taken from good + bad ones, without replacement.

    Rejection from a flat top with exponential tails, which fits every
    log-concave distribution; the population may be of any size.
    """
    least, most = max(0, drawn - bad), min(good, drawn)
    if least == most:
        return least
    mode = (drawn + 1) * (good + 1) // (good + bad + 2)

    def log_weight(k: int) -> float:
        return -(math.lgamma(k + 1) + math.lgamma(good - k + 1)
                 + math.lgamma(drawn - k + 1) + math.lgamma(bad - drawn + k + 1))

    total = (math.lgamma(good + 1) + math.lgamma(bad + 1) + math.lgamma(drawn + 1)
             + math.lgamma(good + bad - drawn + 1) - math.lgamma(good + bad + 1))
    top = math.exp(min(0.0, total + log_weight(mode)))
    flat = 1 + top / 2
    while True:
        if rng.random() < flat / (1 + flat):
            distance = rng.random() * flat / top
        else:
            distance = (flat + rng.expovariate(1.0)) / top
        k = mode + rng.choice((-1, 1)) * round(distance)
        if least <= k <= most:
            height = math.log(1 - rng.random()) + min(0.0, flat - top * distance)
            if height <= log_weight(k) - log_weight(mode):
                return k


def communication_matrix(part_sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; the shards' totals differ by one at most."""
    rng = random.Random(seed)
    rows = sum(part_sizes)
    open_places = [rows // shards + (s < rows % shards) for s in range(shards)]
    matrix = []
    for size in part_sizes:
        left, places, sent = size, sum(open_places), []
        for free in open_places:
            k = hypergeometric(rng, free, places - free, left)
            sent.append(k)
            left, places = left - k, places - free
        open_places = [free - k for free, k in zip(open_places, sent, strict=True)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Give every row a shard (0 to shards - 1) and a slot in it (gapless from 0), uniformly at random.

    Rows are told apart by the random keys they draw, never by their values,
    so nulls, repeated rows and one value in most rows change nothing. The
    keys are written to a work table first: a task that runs again after a
    lost executor reads the same keys. An empty table gives an empty table.
    Columns named shard or slot are replaced.

    Which rows go where is settled on the keys alone, so the rows themselves
    move once. The driver holds one number per part and shard, LIMITS at most
    (or one part).
    """
    own = without(rows, "shard", "slot")
    keyed = materialize(own.select(
        F.struct(*[F.col(f"`{c}`") for c in own.columns]).alias("row") if own.columns else F.lit(1).alias("row"),
        (F.spark_partition_id() % max(1, LIMITS // shards)).alias("part"),
        F.struct(F.rand(seed).alias("first"), F.rand(seed + 1).alias("second")).alias("key"),
    ), "shard-keys")
    sizes = sorted((r["part"], r["n"]) for r in keyed.groupBy("part").agg(F.count("*").alias("n")).collect())
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    ends = [(part, shard, sum(sent[:shard + 1]))
            for (part, _), sent in zip(sizes, matrix, strict=True) for shard in range(shards)]
    # The last key that each part sends to each shard; none if all shards so far get nothing from it.
    places = keyed.select("part", "key", F.row_number().over(Window.partitionBy("part").orderBy("key")).alias("place"))
    last = (
        keyed.sparkSession.createDataFrame(ends, "part int, shard int, place int").join(places, ["part", "place"], "left")
        .groupBy("part").agg(F.array_sort(F.collect_list(F.struct("shard", "key"))).alias("last")))
    dealt = keyed.join(F.broadcast(last), "part").select("row", F.col("key.second").alias("second"), F.size(F.filter(
        "last", lambda x: x["key"].isNull() | (x["key"] < F.col("key")))).alias("shard"))
    blocks = max(1, math.ceil(sum(n for _, n in sizes) / shards / BLOCK_ROWS))
    dealt = dealt.withColumn("block", F.floor(F.col("second") * blocks).cast("int"))
    in_order = Window.partitionBy("shard", "block").orderBy("second")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return (
        dealt.withColumn("place", F.row_number().over(in_order)).join(starts, ["shard", "block"])
        .select("row.*", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write shuffled rows as one folder per shard, each file a run of slots in order."""
    per_file = F.floor(F.col("slot") / BLOCK_ROWS)
    (sharded.repartition("shard", per_file).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
