"""Streams equal their batch counterparts, survive restarts, and runs can be repeated safely."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from builders import Captures, request_key, site_lines
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobloom import jobs, tables
from jobloom.operators import dedup
from jobloom.plans.crawl import CrawlRun
from jobloom.plans.run import run_crawl
from jobloom.sources.captures import CAPTURE_COLUMNS, latest_captures
from jobloom.sources.stats_history import read_stats_csv
from jobloom.streaming.captures import CAPTURE_SCHEMA, stream_capture_counts, stream_latest_captures
from jobloom.streaming.postings import stream_new_postings


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture()
def split_captures(spark, sf0001):
    """The capture table cut into arrival-ordered files, so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    caps = tables.captures(spark, sf0001)
    ordered = caps.withColumn("_part", F.ntile(4).over(Window.orderBy("arrived_at")))
    for part in range(1, 5):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"p{part}"))
    glob = os.path.join(folder, "p*", "*.parquet")
    return caps, glob


def test_stream_latest_equals_batch_and_survives_restart(spark, split_captures):
    caps, glob = split_captures
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = ["request_key", "capture_id"]
    first = stream_latest_captures(spark, glob, f"{work}/t", f"{work}/ck", files_per_trigger=2)
    assert first.count() > 0
    again = stream_latest_captures(spark, glob, f"{work}/t", f"{work}/ck", files_per_trigger=1)
    assert _rows(again, cols) == _rows(latest_captures(caps), cols)


def test_stream_counts_equal_batch_counts(spark, split_captures):
    caps, glob = split_captures
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = stream_capture_counts(spark, glob, f"{work}/t", f"{work}/ck", files_per_trigger=1)
    again = stream_capture_counts(spark, glob, f"{work}/t", f"{work}/ck", files_per_trigger=1)
    from jobloom.functions.urls import host

    ok = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    want = caps.groupBy(host(F.col("url")).alias("host"), F.date_trunc("hour", "fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("captures"), F.count_if(ok).alias("ok"), F.count_if(~ok).alias("failed"))
    cols = ["host", "window_start", "captures", "ok", "failed"]
    assert _rows(got, cols) == _rows(want, cols) == _rows(again, cols)


def test_stream_new_postings_emit_each_new_fingerprint_once(spark, split_captures, sf0001):
    caps, glob = split_captures
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = tables.site_lines(spark, sf0001)
    seen = tables.seen_fingerprints(spark, sf0001)
    got = stream_new_postings(spark, lines, seen, glob, f"{work}/state", f"{work}/ck", files_per_trigger=1)
    again = stream_new_postings(spark, lines, seen, glob, f"{work}/state", f"{work}/ck", files_per_trigger=1)
    emitted = spark.read.parquet(f"{work}/state/emitted")
    assert emitted.count() == emitted.select("fingerprint").distinct().count()
    run = CrawlRun(lines, caps)
    want = dedup.not_seen(dedup.opening_fingerprints(run.feed), seen).select("fingerprint")
    assert _rows(got, ["fingerprint"]) == _rows(want, ["fingerprint"]) == _rows(again, ["fingerprint"])


def test_run_writes_feed_and_appends_stats(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = CrawlRun(tables.site_lines(spark, sf0001), tables.captures(spark, sf0001))
    run_crawl(run, f"{work}/feed", f"{work}/stats")
    feed, stats = run_crawl(run, f"{work}/feed", f"{work}/stats")
    cols = list(feed.columns)
    assert _rows(feed, cols) == _rows(run.feed, cols)
    history = read_stats_csv(spark, f"{work}/stats")
    assert history.count() == 2 * stats.count()


def test_history_round_trip_keeps_quotes_commas_and_line_breaks(spark, sf001):
    history = tables.stats_history(spark, sf001)
    out = jobs.append_run_stats(spark, sf001)
    cols = list(history.columns)
    got = _rows(out, cols)
    kept = _rows(history.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols]), cols)
    for row in kept:
        assert row in got
    assert len(got) == len(kept) + jobs.read_site_list(spark, sf001).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_captures_matches_row_by_row_checks(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.capture_id: list(r.problems) for r in jobs.validate_captures(spark, path).collect()}
    want = {}
    for c in pq.read_table(os.path.join(path, "captures.parquet")).to_pylist():
        codes = []
        if c["stage"] not in ("landing", "probe", "list", "detail", "detail_api"):
            codes.append("stage")
        if c["method"] not in ("GET", "POST"):
            codes.append("method")
        if c["status"] is not None and not 100 <= c["status"] <= 599:
            codes.append("status")
        if c["request_key"] != request_key(c["stage"], c["method"], c["url"], dict(c["params"] or [])):
            codes.append("key")
        if c["arrived_at"] < c["fetched_at"]:
            codes.append("time")
        if c["status"] is None and c["body"] is not None:
            codes.append("body")
        want[c["capture_id"]] = codes
    assert got == want


def test_capture_columns_are_kept(spark, sf0001):
    assert tuple(jobs.latest_captures(spark, sf0001).columns) == CAPTURE_COLUMNS


def _land(spark, folder, name, captures, start=0):
    """Write the captures added since `start` as one file of the stream."""
    rows = captures.rows[start:]
    spark.createDataFrame(rows, CAPTURE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))
    return len(captures.rows)


def _list_page(captures, site, titles):
    jobs_on_page = [{"id": i, "title": title, "location": "Oslo"} for i, title in enumerate(titles)]
    captures.add("list", "GET", site + "/api/jobs", {"page": 1, "pageSize": 50}, body={"jobs": jobs_on_page, "hasMore": False})


@pytest.mark.parametrize("details", [False, True])
def test_a_batch_derives_only_the_sites_it_has_captures_of(spark, details):
    folder, work = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sites = ["https://one.example", "https://two.example", "https://none.example"]
    lines, seen = site_lines(spark, [*sites, sites[0] + "/careers"]), spark.createDataFrame([], "fingerprint string")
    caps = Captures()
    for site in sites[:2]:
        caps.add("landing", "GET", site, {}, content_type="text/html", body="<p>jobs</p>")
        caps.probe(site, "/api/jobs", {"jobs": [{"id": 1, "title": "Baker"}], "page": 1}, method="GET")
        _list_page(caps, site, ["Baker", "Cook"])

    def run():
        got = stream_new_postings(spark, lines, seen, os.path.join(folder, "*", "*.parquet"), f"{work}/state",
                                  f"{work}/ck", enrich_details=details)
        return _rows(got, ["source_site", "title"])

    landed = _land(spark, folder, "first", caps)
    first_site = [(site, title) for site in (sites[0], sites[0] + "/careers") for title in ("Baker", "Cook")]
    assert run() == [*first_site, (sites[1], "Baker"), (sites[1], "Cook")]

    _list_page(caps, sites[1], ["Cook", "Driver"])
    landed = _land(spark, folder, "second", caps, landed)
    assert run() == [*first_site, (sites[1], "Cook"), (sites[1], "Driver")]
    listed = spark.read.parquet(f"{work}/state/listed")
    assert {r.origin for r in listed.where("epoch = 1").collect()} == {sites[1]}
    emitted = spark.read.parquet(f"{work}/state/emitted")
    assert _rows(emitted.where("epoch = 1"), ["source_site", "title"]) == [(sites[1], "Driver")]

    caps.add("list", "GET", sites[1] + "/api/jobs", {"page": 1, "pageSize": 50}, status=500)
    _land(spark, folder, "third", caps, landed)
    assert run() == first_site
