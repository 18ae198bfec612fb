"""Reports for scheduling the next run, on made-up captures with hand-worked results."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from builders import Captures, site_lines

from jobloom.operators import run_reports
from jobloom.plans.crawl import CrawlRun
from jobloom.sources.sinks import append_stats_csv
from jobloom.sources.stats_history import STATS_SCHEMA, read_stats_csv

SITE, OTHER = "https://s1.example", "https://s2.example"


def history(spark, *rows):
    return spark.createDataFrame([(*r, "") for r in rows], STATS_SCHEMA)


def small_run(spark, **kw):
    items = [{"id": i, "title": f"T{i}", "location": "L"} for i in (1, 2, 2)]
    caps = Captures().probe(SITE, "/services/JobSearch", {"jobs": [{"id": 1}], "totalPages": 2})
    caps.add("list", "POST", SITE + "/services/JobSearch", {"page": 1, "pageSize": 50}, body={"jobs": items, "hasMore": False})
    return CrawlRun(site_lines(spark, [SITE, OTHER, SITE]), caps.frame(spark), **kw)


def test_refetch_plan_ranks_failures_before_stale_requests(spark):
    caps = Captures()  # captures are fetched on 2026-09-01, a minute apart for each step
    caps.add("list", "GET", "https://A.example/1", minutes=5).add("list", "GET", "https://a.example/2", status=None, minutes=200)
    caps.add("list", "GET", "https://a.example/3", status=404, minutes=9).add("list", "GET", "https://a.example/4", minutes=130)
    caps.add("list", "GET", "https://a.example/3x", status=500).add("list", "GET", "https://a.example/3x", minutes=300)
    caps.add("list", "GET", "https://b.example/")

    def plan(as_of, days):
        rows = run_reports.refetch_plan(caps.frame(spark), as_of, days).collect()
        return sorted((r["host"], r["rank"], r["reason"], r["url"][-2:]) for r in rows)

    failed = [("a.example", 1, "failed", "/3"), ("a.example", 2, "failed", "/2")]
    assert plan(dt.date(2026, 9, 2), 14) == failed
    assert plan(dt.date(2026, 9, 20), 14) == [
        *failed, ("a.example", 3, "stale", "/1"), ("a.example", 4, "stale", "/4"), ("a.example", 5, "stale", "3x"),
        ("b.example", 1, "stale", "e/")]


def test_growth_compares_with_the_latest_success(spark):
    run = small_run(spark, enrich_details=False)
    past = history(spark, (SITE, "2026-06-01T00:00:00", "success", "9", "x"), (SITE, "2026-07-01T00:00:00", "success", "5", ""),
                   (SITE, "2026-07-01T00:00:00", "success", "4", ""), (SITE, "2026-08-01T00:00:00", "failure", "0", ""))
    rows = run_reports.site_listing_growth(run.sites, run.summary, run.listing_stop_reasons(), past).collect()
    assert sorted(tuple(r) for r in rows) == [
        (SITE, 3, 2, dt.datetime(2026, 7, 1), 5, -3, "end"), (OTHER, 0, 0, None, None, None, None)]


def test_changed_and_lost_endpoints(spark):
    run = small_run(spark, enrich_details=False)
    past = history(spark, (SITE, "2026-06-01T00:00:00", "success", "9", "https://old"),
                   (SITE, "2026-07-01T00:00:00", "success", "5", ""), (OTHER, "2026-07-01T00:00:00", "success", "1", "https://gone"))
    got = run_reports.endpoint_changes(run.sites, run.endpoints, run.summary, past).collect()
    assert sorted((r["site_url"], r["previous_endpoint"], r["endpoint"], r["raw_jobs"]) for r in got) == [
        (SITE, "https://old", SITE + "/services/JobSearch", 3), (OTHER, "https://gone", None, 0)]
    same = history(spark, (SITE, "2026-06-01T00:00:00", "success", "9", SITE + "/services/JobSearch"))
    assert run_reports.endpoint_changes(run.sites, run.endpoints, run.summary, same).count() == 0


def test_winner_ranks_count_candidates_tries_and_wins(spark):
    sites = spark.createDataFrame([(0, SITE)], "site_ord long, site_url string")
    key = "site_ord long, page_ord int, item_ord int, rank int, request_key string"
    candidates = spark.createDataFrame([(0, 1, 0, 0, "a"), (0, 1, 0, 1, "b"), (0, 1, 1, 1, "b"), (0, 1, 1, 2, "c")], key)
    winners = spark.createDataFrame([(0, 1, 0, 1, "b"), (0, 1, 1, 1, "b")], key)
    captures = spark.createDataFrame([("b",), ("b",), ("c",)], "request_key string")
    got = run_reports.detail_winner_ranks(sites, candidates, winners, captures).orderBy("rank").collect()
    assert [tuple(r)[2:] for r in got] == [(0, 1, 0, 0, 0.0), (1, 2, 2, 2, 1.0), (2, 1, 1, 0, 0.0)]


def test_scripts_move_the_winning_probe_to_the_front(spark):
    caps = Captures().add("landing", "GET", SITE, content_type="text/html",
                          body='<script>apiEndpoint = "/services/JobSearch"</script>')
    caps.probe(SITE, "/services/JobSearch", {"jobs": [{"id": 1}]})
    lines = site_lines(spark, [SITE, OTHER])
    runs = [CrawlRun(lines, caps.frame(spark), inspect_scripts=on) for on in (True, False)]
    effect = run_reports.script_inspection_effect(runs[0].sites, runs[0].captures, *[(r.probe_plan, r.endpoints) for r in runs])
    first, second = effect.orderBy("site_ord").collect()
    place = runs[1].probe_plan.where("url LIKE '%/services/JobSearch' AND method = 'POST' AND site_ord = 0").first()["rank"]
    assert first["endpoint"] == first["plain_endpoint"] == SITE + "/services/JobSearch"
    assert (first["probes"], first["untried"], first["plain_probes"], first["plain_untried"]) == (1, 0, place, place - 1)
    assert tuple(second)[2:] == (None, None, 6, 6, 6, 6)


def test_the_statistics_file_has_one_header(spark, tmp_path):
    path = str(tmp_path / "history")
    for day in ("01", "02"):
        append_stats_csv(history(spark, (SITE, f"2026-06-{day}T00:00:00", "success", "9", "x")).repartition(3), path)
    lines = [line for f in Path(path).glob("*.csv") for line in f.read_text().splitlines()]
    assert len(lines) == 3 and sum(line.startswith("site_url,timestamp") for line in lines) == 1
    assert read_stats_csv(spark, path).count() == 2
