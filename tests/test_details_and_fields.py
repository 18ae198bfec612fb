"""Descriptions in nested and later detail pages, and the use of field names, on made-up pages and items."""

from __future__ import annotations

import json
import re

from builders import Captures, request_key, site_lines
from pyspark.sql import functions as F

from jobloom.functions import json as J
from jobloom.operators.enrich import (
    description_from_json, detail_coverage_by_site, detail_fields, detail_lookup_keys, winning_detail_captures,
)
from jobloom.operators.listings import collect_site_listings
from jobloom.operators.run_reports import detail_winner_ranks, item_key_usage
from jobloom.plans.crawl import CrawlRun

SITE = "https://s1.example"


def nested(levels, document):
    for _ in range(levels):
        document = {"data": document}
    return document


def test_descriptions_are_found_however_deep(spark):
    cases = [(nested(n, {"text": f"at {n}"}), f"at {n}") for n in (0, 1, 5, 50)] + [
        (nested(3, [{"text": "in a list"}]), None), ({"description": "", "data": {"body": {"a": 1}}}, '{"a":1}'),
        ({"content": "top", "data": {"description": "below"}}, "top"), ({"data": {"data": "no object"}}, None), ({"data": None}, None)]
    documents = spark.createDataFrame([(i, json.dumps(d)) for i, (d, _) in enumerate(cases)], "i int, body string")
    found = documents.select("i", description_from_json(J.parse_json_strict(F.col("body"))).alias("d")).orderBy("i").collect()
    assert [r["d"] for r in found] == [expected for _, expected in cases]


def test_descriptions_behind_blank_winners(spark):
    """Job 1's third page has a description, job 2's first has, job 3 has none anywhere, job 4 has no page."""
    caps = Captures().probe(SITE, "/services/JobSearch", {"jobs": [{"id": 1}], "totalPages": 2})
    caps.add("list", "POST", SITE + "/services/JobSearch", {"page": 1, "pageSize": 50},
             body={"jobs": [{"id": i, "title": "T"} for i in (1, 2, 3, 4)], "hasMore": False})
    for path, body in (("job/1", {"a": 1}), ("careers/1", {"a": 2}), ("position/1", nested(6, {"text": "found"})),
                       ("requisition/1", {"text": "too late"}), ("job/2", {"text": "here"}), ("jobs/2", {"text": "also"}),
                       ("jobs/3", {"a": 1}), ("careers/3", {})):
        caps.add("detail", "GET", f"{SITE}/{path}", body=body)
    rows = CrawlRun(site_lines(spark, [SITE]), caps.frame(spark)).masked_details().collect()
    assert [tuple(r) for r in rows] == [
        (0, 1, 0, 1, 4, request_key("detail", "GET", f"{SITE}/position/1", {}), "found")]


def test_rows_of_details_are_not_broadcast(spark, capsys):
    """Listed jobs and detail responses are estimated as tiny beside their variants, however many there are."""
    caps = Captures().probe(SITE, "/services/JobSearch", {"jobs": [{"id": 1}], "totalPages": 2})
    caps.add("list", "POST", SITE + "/services/JobSearch", {"page": 1, "pageSize": 50}, body={"jobs": [{"id": 1}], "hasMore": False})
    caps.add("detail", "GET", f"{SITE}/job/1", body={"text": "here", "applyUrl": "/a"})
    run = CrawlRun(site_lines(spark, [SITE]), caps.frame(spark))
    winners = winning_detail_captures(run.candidates, run.responses)
    assert [r["rank"] for r in winners.collect()] == [1]
    capsys.readouterr()
    winners.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_winning_pages_are_not_broadcast(spark, capsys):
    """A crawl may have a page for each of millions of jobs, so neither their ids nor the jobs go through the driver."""
    caps = Captures().probe(SITE, "/services/JobSearch", {"jobs": [{"id": 1}], "totalPages": 2})
    caps.add("list", "POST", SITE + "/services/JobSearch", {"page": 1, "pageSize": 50}, body={"jobs": [{"id": 1}], "hasMore": False})
    caps.add("detail", "GET", f"{SITE}/job/1", body={"text": "here", "applyUrl": "/a"})
    run = CrawlRun(site_lines(spark, [SITE]), caps.frame(spark))
    both = detail_fields(run.winners, run.responses, run.listings, run.captures)
    assert [r["description"] for r in both.collect()] == ["here"]
    for details in (both, run.json_details, run.html_details):
        capsys.readouterr()
        details.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_listing_pages_are_not_broadcast(spark, capsys):
    """Pages and winners per site are estimated as tiny too. Only tables with one row for each site may be broadcast."""
    caps = Captures().probe(SITE, "/services/JobSearch", {"jobs": [{"id": 1}], "totalPages": 2})
    caps.add("list", "POST", SITE + "/services/JobSearch", {"page": 1, "pageSize": 50}, body={"jobs": [{"id": 1}]})
    caps.add("detail", "GET", f"{SITE}/job/1", body={"text": "here"})
    run = CrawlRun(site_lines(spark, [SITE]), caps.frame(spark))
    ranks = detail_winner_ranks(run.sites, run.candidates, run.winners, run.captures)
    assert [(r["rank"], r["wins"]) for r in ranks.where("wins > 0").collect()] == [(1, 1)]
    assert [r["params"]["page"] for r in run.next_listing_requests().collect()] == ["2"]
    for rows in (ranks, run.next_listing_requests(), collect_site_listings(run.sites, run.pages, run.accepted)):
        capsys.readouterr()
        rows.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and not re.search(r"BroadcastHashJoin \[[^],]+,", plan)


def _broadcast_by(rows, capsys):
    """The keys of all joins that send one side to every executor."""
    capsys.readouterr()
    rows.explain()
    keys = re.findall(r"BroadcastHashJoin \[(.*?)\], \[", capsys.readouterr().out)
    return {re.sub(r"#\w+", "", key) for key in keys}


def _one_job(spark):
    caps = Captures().probe(SITE, "/services/JobSearch", {"jobs": [{"id": 1}], "totalPages": 1})
    caps.add("list", "POST", SITE + "/services/JobSearch", {"page": 1, "pageSize": 50}, body={"jobs": [{"id": 1}, {"id": 2}]})
    caps.add("detail", "GET", f"{SITE}/job/1", body={"text": "here"})
    return CrawlRun(site_lines(spark, [SITE]), caps.frame(spark))


def test_kept_openings_are_not_broadcast(spark, capsys):
    run = _one_job(spark)
    postings = run.postings(run.openings)
    assert postings.count() == 1
    assert "site_ord, page_ord, item_ord" not in _broadcast_by(postings, capsys)


def test_winners_are_not_broadcast_for_coverage(spark, capsys):
    run = _one_job(spark)
    coverage = detail_coverage_by_site(run.listings, run.winners, run.enriched)
    assert [(r["jobs"], r["with_winner"]) for r in coverage.collect()] == [(2, 1)]
    assert "site_ord, page_ord, item_ord" not in _broadcast_by(coverage, capsys)


def test_tried_requests_and_winners_are_not_broadcast(spark, capsys):
    run = _one_job(spark)
    for rows in (run.pending_requests(), run.progress()):
        assert not _broadcast_by(rows, capsys) & {"site_ord, page_ord, item_ord", "request_key"}


def test_accepted_pages_are_not_broadcast_for_statistics(spark, capsys):
    run = _one_job(spark)
    assert [r["total_jobs_scraped"] for r in run.site_stats.collect()] == [1]
    assert "site_ord, request_key" not in _broadcast_by(run.site_stats, capsys)


def test_use_of_field_names(spark):
    items = [("s1", {"id": 1, "title": "T", "Title": [], "perks": {"a": 1}}), ("s1", {"id": None, "jobId": "7", "name": ""}),
             ("s2", {"title": None, "name": "N", "perks": 1.5, "remote": True}), ("s2", {})]
    listings = spark.createDataFrame([(s, json.dumps(x)) for s, x in items], "site_url string, item string").withColumn(
        "raw", F.parse_json("item"))
    got = {r["key"]: tuple(r)[1:] for r in item_key_usage(listings).collect()}
    assert got == {
        "id": (2, 1, 1, ["null", "number"], "job_id", 1), "jobId": (1, 1, 1, ["string"], "job_id", 1),
        "title": (2, 1, 2, ["null", "string"], "title", 1), "name": (2, 1, 2, ["string"], "title", 2),
        "Title": (1, 0, 1, ["array"], None, 0), "perks": (2, 2, 2, ["number", "object"], None, 0),
        "remote": (1, 1, 1, ["boolean"], None, 0)}


def test_numbers_of_listing_pages_stay_as_written(spark):
    item = '{"id":1.0,"n":[1e5,-0,1.50,7,-3],"name":"a, 1.0, \\"2.0, ","o":{"big":123456789012345678901234567890123456789012345,"x":2E-3}}'
    page = '{"totalPages": 1.0, "hasMore": 0.0, "jobs": [' + item.replace(",", " , ", 1) + ', {"id": 0.0, "jobId": 2.50, "url": 3.0}]}'
    caps = Captures().probe(SITE, "/services/JobSearch", {"jobs": [{"id": 1}], "totalPages": 2})
    caps.add("list", "POST", SITE + "/services/JobSearch", {"page": 1, "pageSize": 50}, body=page)
    caps.add("list", "POST", SITE + "/services/JobSearch", {"page": 2, "pageSize": 50}, body=page)
    run = CrawlRun(site_lines(spark, [SITE]), caps.frame(spark))
    rows = run.listings.orderBy("page_ord", "item_ord").select("item").collect()
    assert [r["item"] for r in rows] == [item, '{"id":0.0,"jobId":2.50,"url":3.0}']
    keys = detail_lookup_keys(run.listings).orderBy("item_ord").collect()
    assert [(r["detail_id"], r["detail_url"]) for r in keys] == [("1.0", None), ("2.50", None)]
    types = {r["key"]: r["types"] for r in item_key_usage(run.listings).collect()}
    assert types == {"id": ["number"], "n": ["array"], "name": ["string"], "o": ["object"], "jobId": ["number"], "url": ["number"]}


def test_marking_numbers_makes_no_invalid_document_valid(spark):
    texts = ["[01.5]", "{1.0: 2}", "[1.]", "[1.5 2.5]", "[.5]", "[-]", "[1.5x]", '["a"1.5]', "1.5 2", '{"a" 1.5}', "[--1.5]"]
    documents = spark.createDataFrame([(t,) for t in [*texts, " [1.5 ,2e0] "]], "body string")
    valid = documents.where(J.parse_json_strict(F.col("body"), F.lit(True)).isNotNull()).collect()
    assert [r["body"] for r in valid] == [" [1.5 ,2e0] "]
