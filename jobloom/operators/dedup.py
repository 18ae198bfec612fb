"""Opening fingerprints and deduplication, in batches and across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.hashing import fingerprint
from jobloom.session import for_large_join

JOB_KEY = ["site_ord", "page_ord", "item_ord"]


def opening_fingerprints(normalized: DataFrame) -> DataFrame:
    """Adds fingerprint = SHA-256 of folded 'title|location|source_site'."""
    return normalized.withColumn(
        "fingerprint", fingerprint(F.col("title"), F.col("location"), F.col("source_site"))
    )


def deduplicate_openings(fingerprinted: DataFrame) -> DataFrame:
    """The first row per fingerprint in listing order (least site_ord, page_ord, item_ord).

    row_number() == 1 over the fingerprint partition is planned with a
    per-partition group limit before the shuffle, so a fingerprint shared by
    a large share of rows sends at most one row per input partition across
    the network. The result does not depend on partitioning, and applying it
    twice changes nothing.
    """
    order = Window.partitionBy("fingerprint").orderBy(*[F.col(c).asc() for c in JOB_KEY])
    return (
        fingerprinted.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def duplicate_rate_by_site(sites: DataFrame, normalized: DataFrame, kept: DataFrame) -> DataFrame:
    """Per site with jobs: raw jobs, jobs kept by run-wide dedup, duplicates and their share."""
    raw = normalized.groupBy("site_ord").agg(F.count(F.lit(1)).alias("raw_jobs"))
    k = kept.groupBy("site_ord").agg(F.count(F.lit(1)).alias("kept"))
    joined = raw.join(k, "site_ord", "left").join(sites, "site_ord")
    kept_n = F.coalesce(F.col("kept"), F.lit(0))
    return joined.select(
        "site_ord", "site_url", "raw_jobs", kept_n.alias("kept"),
        (F.col("raw_jobs") - kept_n).alias("duplicates"),
        ((F.col("raw_jobs") - kept_n) / F.col("raw_jobs")).alias("duplicate_share"),
    )


def seen_overlap_by_site(kept: DataFrame, seen: DataFrame) -> DataFrame:
    """Per source site: openings, how many were seen in earlier runs, and the earliest such run."""
    first_batch = seen.groupBy("fingerprint").agg(F.min("batch_id").alias("_batch"))
    joined = kept.select("source_site", "fingerprint").join(first_batch, "fingerprint", "left")
    agg = joined.groupBy("source_site").agg(
        F.count(F.lit(1)).alias("openings"),
        F.count("_batch").alias("seen_before"),
        F.min("_batch").alias("first_seen_batch"),
    )
    return agg.select(
        "source_site", "openings", "seen_before",
        (F.col("openings") - F.col("seen_before")).alias("new_openings"), "first_seen_batch",
    )


def not_seen(fingerprinted: DataFrame, seen: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Rows whose fingerprint is not in the seen set (exact hex match).

    Rows the seen set stores under batch_id itself are ignored, so a batch
    re-run after its own rows were written gives the same answer.
    """
    prior = seen if batch_id is None else seen.where(F.col("batch_id") != batch_id)
    return fingerprinted.join(for_large_join(prior.select("fingerprint")), "fingerprint", "left_anti")


def cross_site_repeat_openings(feed: DataFrame) -> DataFrame:
    """(title_key, location_key) found under two or more source sites, with sites and openings."""
    from jobloom.functions.text import fold_key

    return (
        feed.groupBy(fold_key(F.col("title")).alias("title_key"), fold_key(F.col("location")).alias("location_key"))
        .agg(F.countDistinct("source_site").alias("sites"), F.count(F.lit(1)).alias("openings"))
        .where(F.col("sites") >= 2)
    )
