"""The corpus operators over whole tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm import (
    bpe,
    conversations,
    decontaminate,
    fill_in_middle,
    filter_audit,
    license_scan,
    line_dedup,
    lm_score,
    quality_rules,
    sharding,
    simhash,
    token_shards,
)
from jobloom.session import configure, work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 24 shards whose row counts differ by one at most (the law 'rows').

    A null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    sharded = sharding.shuffle_into_shards(_table(spark, folder, "documents").select("doc_id", "text"), shards=24)
    return sharded.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document against all quality rules and keep those that pass the strict policy."""
    ledger = quality_rules.rule_ledger(_table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails(quality_rules.BASE).alias("base_failed"),
        (~quality_rules.fails(quality_rules.STRICT)).alias("kept"), "failed_rules")


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render each logged conversation once, in its longest form."""
    return conversations.format_chats(_table(spark, folder, "conversations"))


def _fold(doc_id: str = "doc_id") -> Column:
    """One of five parts of the documents, by the id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5, F.lit(0))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary, decode it again, and return digests of both."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return bpe.decode(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delete runs of lines that an earlier document holds, and return all documents with what is left of them."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name the group of near-copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a subword model; the documents of part 1 are held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", (_fold() != 1).alias("learn"))
    return lm_score.score_texts(docs, lm_score.read_pieces()).withColumn("held_out", ~F.col("learn")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it was found."""
    items = _table(spark, folder, "benchmark").select("item_id", *decontaminate.split_answer())
    return decontaminate.find_leaks(_table(spark, folder, "documents").select("doc_id", "text"), items)


def write_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids in training order, and return the place of every sequence."""
    docs = _table(spark, folder, "documents")
    return token_shards.write_shards(docs, bpe.read_ranks(), work_path(spark, "token-shards"))


def rearrange_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange half of the documents for fill-in-the-middle training, restore them, and return digests of both."""
    moved = fill_in_middle.transform(_table(spark, folder, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order in which they can be applied."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return filter_audit.audit(docs, _table(spark, folder, "labels"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Names of licences and licence notices in every document: how many names, where, and all labels."""
    found = license_scan.find_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.filter("licenses", lambda x: x["is_name"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
        F.array_min(names["start"]).cast("long").alias("first_word"),
        F.array_max(names["start"]).cast("long").alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.col("licenses")["score"]), F.lit(0.0)).alias("score"))
