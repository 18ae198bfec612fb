"""Reports on a crawl run that help to schedule the next one: what to fetch again, what shrank, what changed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions import json as J
from jobloom.functions.urls import host
from jobloom.rules import DEFAULT_AS_OF, FIELD_ALIASES
from jobloom.session import for_large_join
from jobloom.sources.stats_history import stat_records


def refetch_plan(captures: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, max_age_days: int = 14) -> DataFrame:
    """Requests whose latest capture failed or is older than max_age_days, ranked per host.

    Failures come first, then older captures. A host's requests are numbered
    hour by hour of fetching, and the hours' counts are added up, so that a
    large host is not sorted by one task. Bodies are never read.
    """
    facts = F.struct("stage", "method", "url", "params", "status", "fetched_at")
    latest = captures.groupBy("request_key").agg(
        F.max_by(facts, F.struct("fetched_at", "capture_id")).alias("c")).select("request_key", "c.*")
    failed = F.col("status").isNull() | ~F.col("status").between(200, 299)
    oldest = F.lit(_dt.datetime.combine(as_of, _dt.time()).isoformat() + "Z").cast("timestamp") - F.expr(
        f"INTERVAL {int(max_age_days) * 24} HOURS")
    due = latest.withColumn("reason", F.when(failed, "failed").when(F.col("fetched_at") < oldest, "stale")).where(
        F.col("reason").isNotNull()).withColumn("host", host(F.col("url"))).withColumn(
        "hour", F.date_trunc("hour", "fetched_at"))
    group = ["host", "reason", "hour"]  # "failed" sorts before "stale"
    before = Window.partitionBy("host").orderBy("reason", "hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = due.groupBy(*group).agg(F.count("*").alias("n")).select(
        *group, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("fetched_at", "request_key"))
    return due.withColumn("place", place).join(starts, group).select(
        "host", (F.col("start") + F.col("place")).cast("int").alias("rank"), "reason", "request_key", "stage", "method",
        "url", "params", "fetched_at")


def _first_listings(sites: DataFrame) -> DataFrame:
    return sites.groupBy("site_url").agg(F.min("site_ord").alias("site_ord"))


def site_listing_growth(sites: DataFrame, summary: DataFrame, stop_reasons: DataFrame, history: DataFrame) -> DataFrame:
    """Per distinct site: this run's jobs against its latest success in the history, and why its listing stopped."""
    record = F.struct("time", "jobs")
    previous = stat_records(history).where("status = 'success'").groupBy("site_url").agg(F.max(record).alias("p"))
    joined = (
        _first_listings(sites).join(summary.select("site_ord", "raw_jobs", "kept_jobs"), "site_ord")
        .join(previous, "site_url", "left").join(stop_reasons.select("site_ord", "stop_reason"), "site_ord", "left")
    )
    return joined.select(
        "site_url", "raw_jobs", "kept_jobs", F.col("p.time").alias("previous_time"), F.col("p.jobs").alias("previous_jobs"),
        (F.col("kept_jobs") - F.col("p.jobs")).alias("change"), "stop_reason")


def endpoint_changes(sites: DataFrame, endpoints: DataFrame, summary: DataFrame, history: DataFrame) -> DataFrame:
    """Sites whose endpoint is missing or not the one of their latest success with an endpoint."""
    record = F.struct("time", "endpoint_used", "jobs")
    previous = stat_records(history).where("status = 'success' AND endpoint_used <> ''").groupBy("site_url").agg(
        F.max(record).alias("p"))
    joined = (
        _first_listings(sites).join(previous, "site_url").join(endpoints.select("site_ord", "endpoint"), "site_ord", "left")
        .join(summary.select("site_ord", "raw_jobs"), "site_ord")
    )
    return joined.where(~F.col("endpoint").eqNullSafe(F.col("p.endpoint_used"))).select(
        "site_url", F.col("p.time").alias("previous_time"), F.col("p.endpoint_used").alias("previous_endpoint"),
        F.col("p.jobs").alias("previous_jobs"), "endpoint", "raw_jobs")


def detail_winner_ranks(sites: DataFrame, candidates: DataFrame, winners: DataFrame, captures: DataFrame) -> DataFrame:
    """Per site and rank of detail candidates: jobs with such a candidate, those tried, and those it won."""
    tried = captures.select("request_key").distinct().withColumn("seen", F.lit(1))
    counts = candidates.select("site_ord", "rank", "request_key").join(tried, "request_key", "left").groupBy(
        "site_ord", "rank").agg(F.count("*").alias("candidates"), F.count("seen").alias("tried"))
    wins = winners.groupBy("site_ord", "rank").agg(F.count("*").alias("wins"))
    all_wins = wins.groupBy("site_ord").agg(F.sum("wins").alias("all_wins"))
    n = F.coalesce("wins", F.lit(0))
    return counts.join(for_large_join(wins), ["site_ord", "rank"], "left").join(all_wins, "site_ord", "left").join(sites, "site_ord").select(
        "site_ord", "site_url", "rank", "candidates", "tried", n.alias("wins"), (n / F.col("all_wins")).alias("win_share"))


def _probing(plan: DataFrame, endpoints: DataFrame, tried: DataFrame, prefix: str) -> DataFrame:
    """Per site: the endpoint found, probes up to the winning one (all, if none wins), and those never captured."""
    winner = plan.join(endpoints.select("site_ord", "method", F.col("endpoint").alias("url")), ["site_ord", "method", "url"])
    last = winner.select("site_ord", F.col("rank").alias("last"), F.col("url").alias("found"))
    return plan.join(last, "site_ord", "left").where("last IS NULL OR rank <= last").join(
        tried, "request_key", "left").groupBy("site_ord").agg(
        F.first("found").alias(f"{prefix}endpoint"), F.count("*").cast("int").alias(f"{prefix}probes"),
        F.count_if(F.col("seen").isNull()).cast("int").alias(f"{prefix}untried"))


def script_inspection_effect(sites: DataFrame, captures: DataFrame, hinted: tuple[DataFrame, DataFrame],
                             plain: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Per site, what probing finds and costs with hints from scripts and without; each as (probe plan, endpoints)."""
    tried = captures.select("request_key").distinct().withColumn("seen", F.lit(1))
    both = sites.join(_probing(*hinted, tried, ""), "site_ord").join(_probing(*plain, tried, "plain_"), "site_ord")
    return both.select("site_ord", "site_url", "endpoint", "plain_endpoint", "probes", "plain_probes", "untried",
                       "plain_untried")


# JSON types other than numbers, by the beginning of a variant's schema.
_JSON_TYPES = {"ARRAY": "array", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "STRING": "string"}


def item_key_usage(listings: DataFrame, aliases: dict[str, tuple[str, ...]] = FIELD_ALIASES) -> DataFrame:
    """For every key of the listed items: who uses it, how, and the canonical field that reads it.

    filled leaves out null, '', [] and {}. supplied counts the items in which
    the key gives its field's value, as the first of the field's aliases that
    is there and not null. Keys without a field are ones that no schema names.
    """
    first = [F.coalesce(*[F.when(J.is_non_null(J.vget(F.col("raw"), name)), name) for name in names])
             for names in aliases.values()]
    items = listings.select("site_url", "raw", F.array_compact(F.array(*first)).alias("first"))
    entries = items.lateralJoin(listings.sparkSession.tvf.variant_explode(F.col("raw").outer()))
    schema, value = F.schema_of_variant("value"), F.to_json("value")
    other = [F.when(schema.startswith(start), name) for start, name in _JSON_TYPES.items()]
    kind = F.coalesce(F.when(J.is_number(F.col("value")), "number"), *other)
    field = F.coalesce(*[F.when(F.col("key").isin(*names), name) for name, names in aliases.items()])
    return entries.where("key is not null").groupBy("key").agg(
        F.count("*").alias("jobs"),
        F.count_if(~value.isin("null", '""', "[]", "{}")).alias("filled"),
        F.count_distinct("site_url").alias("sites"),
        F.array_sort(F.collect_set(kind)).alias("types"),
        F.count_if(F.array_contains("first", F.col("key"))).alias("supplied"),
    ).select("key", "jobs", "filled", "sites", "types", field.alias("canonical_field"), "supplied")
