"""Captured HTTP responses: deduplication, classification and validation.

A crawler stores one row per response it received. Requests are identified
by request_key (see functions.urls.request_key); the same request may be
captured several times, and only the latest capture counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.json import parse_json_strict
from jobloom.functions.urls import host, request_key
from jobloom.rules import METHODS, STAGES
from jobloom.session import for_large_join

# A JSON text whose top-level value is falsy: {}, [], null, false, "" or zero.
FALSY_JSON = r'^[ \t\r\n]*(\{[ \t\r\n]*\}|\[[ \t\r\n]*\]|null|false|""|-?0(\.0+)?([eE][+-]?[0-9]+)?)[ \t\r\n]*$'

CAPTURE_COLUMNS = (
    "capture_id", "request_key", "stage", "method", "url", "params", "status",
    "content_type", "body", "fetched_at", "arrived_at",
)


def latest_captures(captures: DataFrame) -> DataFrame:
    """One capture per request_key: the latest fetched_at, then the larger capture_id.

    Recency alone decides, so a later timeout replaces an earlier success.
    A single aggregation keyed by request_key: partial aggregation collapses
    re-fetches before the shuffle, and the output is hash-partitioned by
    request_key, which later joins on request_key reuse.
    """
    cols = [F.col(c) for c in CAPTURE_COLUMNS]
    latest = captures.groupBy("request_key").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "capture_id")).alias("c")
    )
    return latest.select(*[F.col("c")[c].alias(c) for c in CAPTURE_COLUMNS])


def _is_json_type(content_type):
    return F.coalesce(F.lower(content_type).contains("application/json"), F.lit(False))


def with_kind(latest: DataFrame) -> DataFrame:
    """Adds kind ('json', 'html' or 'none') and doc (the parsed JSON body, if any).

    ok is status 200-299. landing: html if ok. probe: json if ok, typed
    application/json and valid JSON. list and detail_api: json if ok and valid,
    whatever the type. detail: json if ok, typed and valid, else html if ok.
    Numbers of listing pages stay as written, since ids and items are read from them.
    """
    ok = F.coalesce(F.col("status").between(200, 299), F.lit(False)) & F.col("body").isNotNull()
    stage = F.col("stage")
    wants_json = (
        (stage.isin("list", "detail_api"))
        | (stage.isin("probe", "detail") & _is_json_type(F.col("content_type")))
    )
    doc = F.col("doc")
    kind = (
        F.when(~ok, "none")
        .when(stage == "landing", "html")
        .when(stage.isin("probe", "list", "detail_api"), F.when(doc.isNotNull(), "json").otherwise("none"))
        .when(stage == "detail", F.when(doc.isNotNull(), "json").otherwise("html"))
        .otherwise("none")
    )
    return (
        latest.withColumn("doc", F.when(ok & wants_json, parse_json_strict(F.col("body"), as_written=stage == "list")))
        .withColumn("kind", kind)
        .withColumn("is_object", F.col("doc").isNotNull() & F.col("body").rlike(r"^[ \t\r\n]*\{"))
        .withColumn("usable", (F.col("kind") == "html")
                    | ((F.col("kind") == "json") & ~F.col("body").rlike(FALSY_JSON)))
    )


# Stages whose bodies later stages read for almost every request. Detail
# bodies are read only for each job's winning page.
BODY_STAGES = ("landing", "probe", "list")


def parsed_captures(captures: DataFrame) -> DataFrame:
    """Every capture with its kind, for the stages of a run.

    kind, doc and usable depend on the capture alone, so they are computed
    per capture before deduplication, where no shuffle is involved. Detail
    bodies are then left out, as they hold most of the bytes. Winning detail
    pages are read back by capture_id (detail_bodies).
    """
    classified = with_kind(captures)
    keep = F.col("stage").isin(*BODY_STAGES)
    return classified.select(
        *[c for c in CAPTURE_COLUMNS if c != "body"],
        F.when(keep, F.col("body")).alias("body"),
        F.when(keep, F.col("doc")).alias("doc"),
        "kind", "is_object", "usable",
    )


def latest_responses(parsed: DataFrame) -> DataFrame:
    """The latest of the parsed captures per request; only narrow rows are shuffled for the detail stages."""
    cols = [c for c in parsed.columns if c != "request_key"]
    latest = parsed.groupBy("request_key").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "capture_id")).alias("c")
    )
    return latest.select("request_key", *[F.col("c")[c].alias(c) for c in cols])


def detail_bodies(captures: DataFrame, capture_ids: DataFrame) -> DataFrame:
    """(capture_id, body, doc, is_object) of the given detail captures, parsed again."""
    bodies = captures.where(~F.col("stage").isin(*BODY_STAGES)).select("capture_id", "body")
    picked = bodies.join(for_large_join(capture_ids.select("capture_id").distinct()), "capture_id", "left_semi")
    doc = parse_json_strict(F.col("body"))
    return picked.select(
        "capture_id", "body", doc.alias("doc"),
    ).withColumn("is_object", F.col("doc").isNotNull() & F.col("body").rlike(r"^[ \t\r\n]*\{"))


def classify_responses(captures: DataFrame) -> DataFrame:
    """Per request, whether its latest capture is usable JSON, usable HTML or nothing."""
    return with_kind(latest_captures(captures)).select(
        "request_key", "stage", "method", "url", "params", "kind"
    )


def validate_captures(captures: DataFrame) -> DataFrame:
    """(capture_id, valid, problems) with problem codes in a fixed order.

    stage: not a known stage; method: not GET or POST; status: outside
    100-599; key: request_key differs from the key of (stage, method, url,
    params); time: arrived before fetched; body: a body without a status.
    """
    checks = [
        ("stage", ~F.coalesce(F.col("stage").isin(*STAGES), F.lit(False))),
        ("method", ~F.coalesce(F.col("method").isin(*METHODS), F.lit(False))),
        ("status", F.col("status").isNotNull() & ~F.col("status").between(100, 599)),
        ("key", ~F.coalesce(
            F.col("request_key") == request_key(F.col("stage"), F.col("method"), F.col("url"), F.col("params")),
            F.lit(False))),
        ("time", F.coalesce(F.col("arrived_at") < F.col("fetched_at"), F.lit(False))),
        ("body", F.col("status").isNull() & F.col("body").isNotNull()),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda x: x.isNotNull()
    )
    return captures.select(
        "capture_id", (F.size(problems) == 0).alias("valid"), problems.alias("problems")
    )


def split_valid_captures(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean captures, quarantined captures with their problems)."""
    checked = captures.join(validate_captures(captures), "capture_id")
    clean = checked.where("valid").select(*CAPTURE_COLUMNS)
    quarantine = checked.where(~F.col("valid")).select(*CAPTURE_COLUMNS, "problems")
    return clean, quarantine


def capture_status_summary(captures: DataFrame) -> DataFrame:
    """Crawl health per (host, stage) over every capture row, re-fetches included."""
    per_key = captures.groupBy(host(F.col("url")).alias("host"), "stage", "request_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status").between(200, 299)).alias("ok"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.count_if(F.col("status").isNull()).alias("timeouts"),
    )
    return per_key.groupBy("host", "stage").agg(
        F.sum("n").alias("captures"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("ok").alias("ok"),
        F.sum("client_errors").alias("client_errors"),
        F.sum("server_errors").alias("server_errors"),
        F.sum("timeouts").alias("timeouts"),
        F.count_if(F.col("n") > 1).alias("refetched"),
    )


def late_arrivals(captures: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Captures that reached the table more than max_delay_seconds after being fetched."""
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("fetched_at")
    return captures.where(delay_us > max_delay_seconds * 1_000_000).select(
        "capture_id",
        host(F.col("url")).alias("host"),
        "stage",
        "fetched_at",
        "arrived_at",
        F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds"),
    )


# Reference SQL (DuckDB) of latest_captures over a table captures.
LATEST_CAPTURES_SQL = """
SELECT capture_id, request_key, stage, method, url, params, status, content_type, body, fetched_at, arrived_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, capture_id DESC) AS rn
  FROM captures
) WHERE rn = 1
"""

# Reference SQL (DuckDB) of capture_status_summary.
CAPTURE_STATUS_SUMMARY_SQL = """
WITH k AS (
  SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, stage, request_key, count(*) AS n,
    count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok,
    count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (WHERE status IS NULL) AS timeouts
  FROM captures GROUP BY 1, 2, 3
)
SELECT host, stage, sum(n)::BIGINT AS captures, count(*)::BIGINT AS requests, sum(ok)::BIGINT AS ok,
  sum(client_errors)::BIGINT AS client_errors, sum(server_errors)::BIGINT AS server_errors,
  sum(timeouts)::BIGINT AS timeouts, (count(*) FILTER (WHERE n > 1))::BIGINT AS refetched
FROM k GROUP BY host, stage
"""

# Reference SQL (DuckDB) of late_arrivals.
LATE_ARRIVALS_SQL = """
SELECT capture_id, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, stage, fetched_at, arrived_at,
  ((epoch_us(arrived_at) - epoch_us(fetched_at)) // 1000000)::BIGINT AS delay_seconds
FROM captures WHERE epoch_us(arrived_at) - epoch_us(fetched_at) > 3600000000
"""
