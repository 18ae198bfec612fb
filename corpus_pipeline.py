"""From raw documents to token ids for language-model training, in five stages.

Each stage takes all documents that the one before it kept, and its result is
written as a table that the next one reads. run() does this for the documents
of a folder; STAGES may also be called one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm import bpe, decontaminate, line_dedup, simhash, toxicity
from jobloom.session import configure, materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _with_own_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a stage to doc_id and text, and keep all columns of docs, whatever names the stage gives to its own."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in others], F.lit(0).alias("_")).alias("own"))
    return stage(packed).select(*[
        F.col(c) if c in ("doc_id", "text") else F.col(f"own.`{c}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; learns from the folder's labels."""
    model = toxicity.train(docs, _table(spark, sf_dir, "labels"))
    return _with_own_columns(docs, lambda packed: toxicity.score(packed, model).where("toxicity < 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document holds; a document of nothing else stays with an empty text."""
    configure(spark)

    def cut(packed: DataFrame) -> DataFrame:
        left = line_dedup.drop_repeated_lines(packed)
        if "n_chars" not in docs.columns:
            return left
        chars = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("own.n_chars"))
        return left.withColumn("own", F.col("own").withField("n_chars", chars.cast(docs.schema["n_chars"].dataType)))

    return _with_own_columns(docs, cut)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    configure(spark)
    return simhash.keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark."""
    items = _table(spark, sf_dir, "benchmark").select("item_id", *decontaminate.split_answer())
    leaks = decontaminate.find_leaks(docs, items).select(F.col("doc_id").alias("leaky_id")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leaky_id"]), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, which bpe.decode turns back into it."""
    configure(spark)
    return bpe.encode(docs.select("doc_id", "text"), bpe.read_ranks()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
