"""The Spark run agrees with a brute-force walk of the same captures."""

from __future__ import annotations

import os

import pytest
import json as _json

from brute_force_crawl import BruteForceCrawl

from jobloom import tables
from jobloom.plans.crawl import CrawlRun

FIELDS = ["source_site", "job_id", "title", "location", "apply_url", "description_html", "description_text",
          "date_posted"]


def _key(r):
    return tuple(r[f] for f in FIELDS)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("enrich", [True, False])
def test_feed_matches_brute_force(spark, data_root, folder, enrich):
    path = os.path.join(data_root, folder)
    run = CrawlRun(tables.site_lines(spark, path), tables.captures(spark, path), enrich_details=enrich)
    got = sorted((_key(r.asDict()) for r in run.feed.collect()), key=repr)
    want = sorted((_key(r) for r in BruteForceCrawl(path, enrich=enrich).feed()), key=repr)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalized_rows_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    run = CrawlRun(tables.site_lines(spark, path), tables.captures(spark, path))
    got = {(r.site_ord, r.page_ord, r.item_ord): _key(r.asDict()) for r in run.normalized.collect()}
    want = {(r["site_ord"], r["page_ord"], r["item_ord"]): _key(r) for r in BruteForceCrawl(path).normalized()}
    assert set(got) == set(want)
    diffs = [(k, got[k], want[k]) for k in sorted(got) if got[k] != want[k]]
    assert diffs == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_site_stats_and_stop_reasons_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    run = CrawlRun(tables.site_lines(spark, path), tables.captures(spark, path))
    ref = BruteForceCrawl(path)
    kept = {}
    for r in ref.feed():
        kept[r["site_ord"]] = kept.get(r["site_ord"], 0) + 1
    want_stats, want_stop = {}, {}
    for site_ord, site in ref.sites:
        ep = ref.endpoint(site)
        if ep is None:
            want_stats[site_ord] = ("failure", 0, None)
            continue
        pages, _, why = ref.chain(ep)
        raw = sum(len(p) for p in pages)
        want_stats[site_ord] = ("success", kept.get(site_ord, 0) if raw else 0, ep["endpoint"])
        want_stop[site_ord] = (len(pages), why)
    got_stats = {r.site_ord: (r.status, r.total_jobs_scraped, r.endpoint_used) for r in run.site_stats.collect()}
    assert got_stats == want_stats
    got_stop = {r.site_ord: (r.pages, r.stop_reason) for r in run.listing_stop_reasons().collect()}
    assert got_stop == want_stop


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pending_requests_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    run = CrawlRun(tables.site_lines(spark, path), tables.captures(spark, path))
    want, per_site = BruteForceCrawl(path).pending()
    got = {r.request_key: (r.stage, r.method, r.url, r.params) for r in run.pending_requests().collect()}
    assert got == {k: (v[0], v[1], v[2], v[3]) for k, v in want.items()}
    progress = {r.site_ord: r.pending for r in run.progress().collect()}
    assert progress == per_site


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_detail_candidates_and_winners_match_brute_force(spark, data_root, folder):
    from brute_force_crawl import rkey

    path = os.path.join(data_root, folder)
    run = CrawlRun(tables.site_lines(spark, path), tables.captures(spark, path))
    ref = BruteForceCrawl(path)
    items = {(r.site_ord, r.page_ord, r.item_ord): (r.site_url, r.item) for r in run.listings.collect()}
    want_c, want_w = set(), {}
    for key, (site, item) in items.items():
        cands = ref.candidates(_json.loads(item), site)
        for rank, stage, url in cands:
            want_c.add((*key, rank, stage, url, rkey(stage, "GET", url, {})))
        for rank, stage, url in cands:
            if ref.usable(stage, url):
                want_w[key] = (rank, rkey(stage, "GET", url, {}), ref.get(stage, "GET", url, {})["kind"])
                break
    got_c = {(r.site_ord, r.page_ord, r.item_ord, r.rank, r.stage, r.url, r.request_key) for r in run.candidates.collect()}
    assert got_c == want_c
    got_w = {(r.site_ord, r.page_ord, r.item_ord): (r.rank, r.request_key, r.kind) for r in run.winners.collect()}
    assert got_w == want_w


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_items_are_canonical_json(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    run = CrawlRun(tables.site_lines(spark, path), tables.captures(spark, path))
    for r in run.listings.select("item").collect():
        obj = _json.loads(r.item)
        assert isinstance(obj, dict)
        assert r.item == _json.dumps(obj, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
