"""Endpoint detection, listing envelopes and pagination chains on made-up captures."""

from __future__ import annotations

from builders import Captures, site_lines

from jobloom.plans.crawl import CrawlRun

SITE = "https://s1.example"
EP = SITE + "/services/JobSearch"


def jobs(n, start=0):
    return [{"id": start + i, "title": f"T{start + i}", "location": "L"} for i in range(n)]


def run_for(spark, caps, sites=(SITE,)):
    return CrawlRun(site_lines(spark, list(sites)), caps.frame(spark))


def accepted(run):
    return sorted((r.site_ord, r.page_ord) for r in run.accepted.collect())


def page_site(pages: dict[int, dict], status: dict[int, int] | None = None):
    caps = Captures().probe(SITE, "/services/JobSearch", {"jobs": [{"id": 1}], "totalPages": 2})
    for n, body in pages.items():
        caps.add("list", "POST", EP, {"page": n, "pageSize": 50}, (status or {}).get(n, 200), body=body)
    return caps


def test_page_chain_stops_after_has_more_false(spark):
    caps = page_site({1: {"jobs": jobs(2)}, 2: {"jobs": jobs(2, 2), "hasMore": False}, 3: {"jobs": jobs(2, 4)}})
    run = run_for(spark, caps)
    assert run.endpoints.first()["pagination_type"] == "page_based"
    assert accepted(run) == [(0, 1), (0, 2)]


def test_page_chain_stops_before_a_failed_page(spark):
    caps = page_site({1: {"jobs": jobs(2)}, 2: {"jobs": jobs(2, 2)}, 3: {"jobs": jobs(2, 4)}}, status={2: 500})
    assert accepted(run_for(spark, caps)) == [(0, 1)]


def test_null_has_more_decides_before_total_pages(spark):
    caps = page_site({1: {"jobs": jobs(2), "hasMore": None, "totalPages": 9}, 2: {"jobs": jobs(2, 2)}})
    assert accepted(run_for(spark, caps)) == [(0, 1)]


def test_next_page_zero_means_more(spark):
    caps = page_site({1: {"jobs": jobs(2), "nextPage": 0}, 2: {"jobs": jobs(2, 2), "totalPages": 2}})
    assert accepted(run_for(spark, caps)) == [(0, 1), (0, 2)]


def test_page_chain_stops_at_gap_and_empty_page(spark):
    caps = page_site({1: {"jobs": jobs(1)}, 3: {"jobs": jobs(1, 3)}})
    assert accepted(run_for(spark, caps)) == [(0, 1)]
    caps = page_site({1: {"jobs": jobs(1)}, 2: {"jobs": []}, 3: {"jobs": jobs(1, 3)}})
    run = run_for(spark, caps)
    assert accepted(run) == [(0, 1)]
    assert run.listing_stop_reasons().first()["stop_reason"] == "empty"


def test_offset_chain_stops_after_short_page(spark):
    caps = Captures().probe(SITE, "/services/JobSearch", {"results": [{"id": 1}], "offset": 0})
    for k, n in enumerate([50, 49, 50]):
        caps.add("list", "POST", EP, {"offset": 50 * k, "limit": 50}, body={"results": jobs(n, 100 * k)})
    run = run_for(spark, caps)
    assert run.endpoints.first()["pagination_type"] == "offset_based"
    assert accepted(run) == [(0, 1), (0, 2)]
    assert run.listings.count() == 99
    assert run.listing_stop_reasons().first()["stop_reason"] == "end"


def cursor_site(links: dict[str | None, str | None], orphans=()):
    caps = Captures().probe(SITE, "/services/JobSearch", {"items": [{"id": 1}], "nextCursor": "c1"})
    for i, (cur, nxt) in enumerate(list(links.items()) + [(o, None) for o in orphans]):
        params = {"pageSize": 50} if cur is None else {"pageSize": 50, "cursor": cur}
        body = {"items": jobs(1, i)}
        if nxt is not None:
            body["nextCursor"] = nxt
        caps.add("list", "POST", EP, params, body=body)
    return caps


def test_cursor_chain_follows_links_and_ignores_orphans(spark):
    run = run_for(spark, cursor_site({None: "a", "a": "b", "b": None}, orphans=["z"]))
    assert run.endpoints.first()["pagination_type"] == "cursor_based"
    pages = sorted((r.page_ord, r.cursor) for r in run.accepted.collect())
    assert pages == [(1, None), (2, "a"), (3, "b")]
    assert run.listing_stop_reasons().first()["stop_reason"] == "end"


def test_cursor_chain_stops_at_repeated_cursor(spark):
    run = run_for(spark, cursor_site({None: "a", "a": "a"}))
    assert sorted((r.page_ord, r.cursor) for r in run.accepted.collect()) == [(1, None), (2, "a")]
    assert run.listing_stop_reasons().first()["stop_reason"] == "cycle"


def test_long_cursor_chain_with_loop_back(spark):
    links = {None: "c0"}
    for i in range(40):
        links[f"c{i}"] = f"c{i + 1}"
    links["c40"] = "c7"
    run = run_for(spark, cursor_site(links))
    got = sorted((r.page_ord, r.cursor) for r in run.accepted.collect())
    assert got == [(1, None)] + [(i + 2, f"c{i}") for i in range(41)]


def test_missing_next_page_is_requested(spark):
    caps = page_site({1: {"jobs": jobs(2)}})
    run = run_for(spark, caps)
    nxt = run.next_listing_requests().collect()
    assert [(r.method, r.url, r.params) for r in nxt] == [("POST", EP, {"page": "2", "pageSize": "50"})]
    assert run.listing_stop_reasons().first()["stop_reason"] == "missing"


ENVELOPES = [
    ({"jobs": [{"id": 1}], "totalPages": 2}, ["id", "jobs"], "page_based", 1),
    ({"results": [{"id": 1}], "offset": 0}, ["id", "results"], "offset_based", 1),
    ({"items": [{"id": 1}], "nextCursor": "c1"}, ["id", "items"], "cursor_based", 1),
    ({"items": [{"id": 1}], "nextCursor": "c1", "pageSize": 50}, ["id", "items"], "page_based", 1),
    ({"jobs": [{"title": "Unlimited leave"}]}, ["jobs", "title"], "offset_based", 1),
    ({"openings": [{"title": "A"}]}, ["title"], "unknown", 1),
    ({"jobs": [], "results": [{"id": 1}]}, ["id", "jobs", "results"], "unknown", 0),
    ({"data": {"jobs": [{"id": 1}]}}, ["data", "id", "jobs"], "unknown", 0),
    ({"valid": False}, ["valid"], "unknown", 0),
]


def test_response_envelopes(spark):
    sites = [f"https://e{i}.example" for i in range(len(ENVELOPES))]
    caps = Captures()
    for site, (body, _, _, _) in zip(sites, ENVELOPES):
        caps.probe(site, "/services/JobSearch", body)
        caps.add("list", "POST", site + "/services/JobSearch", {}, body=body)
    run = run_for(spark, caps, sites)
    eps = {r.site_ord: r for r in run.endpoints.collect()}
    counts = {}
    for r in run.listings.collect():
        counts[r.site_ord] = counts.get(r.site_ord, 0) + 1
    for i, (_, fields, ptype, n_jobs) in enumerate(ENVELOPES):
        assert eps[i].job_fields_found == fields
        assert eps[i].pagination_type == ptype
        if ptype == "unknown":
            assert counts.get(i, 0) == n_jobs


def test_rejected_probe_bodies(spark):
    sites = ["https://r0.example", "https://r1.example", "https://r2.example"]
    caps = Captures()
    for site, body in zip(sites, [{"error": "x"}, {}, [{"id": 1}]]):
        caps.probe(site, "/services/JobSearch", body)
    assert run_for(spark, caps, sites).endpoints.count() == 0


def test_probe_needs_json_content_type(spark):
    caps = Captures().probe(SITE, "/services/JobSearch", {"jobs": [{"id": 1}]}, content_type="text/plain")
    caps.probe(SITE, "/careers/SearchJobs", {"jobs": [{"id": 1}]}, content_type="Application/JSON; charset=utf-8")
    ep = run_for(spark, caps).endpoints.collect()
    assert [r.endpoint for r in ep] == [SITE + "/careers/SearchJobs"]


def test_a_long_listing_is_not_cut_but_one_that_ignores_the_page_number_is(spark):
    long = page_site({n: {"jobs": jobs(1, n)} for n in range(1, 8)})
    same = page_site({n: {"jobs": jobs(1)} for n in range(1, 8)})
    for caps, pages in ((long, 7), (same, 3)):
        run = CrawlRun(site_lines(spark, [SITE]), caps.frame(spark), max_pages=3)
        assert accepted(run) == [(0, n) for n in range(1, pages + 1)]
        assert run.listing_stop_reasons().first()["stop_reason"] == "missing"
        assert run.next_listing_requests().count() == 0


def test_a_long_listing_that_starts_over_keeps_all_its_pages(spark):
    for last in ({}, {"hasMore": False}):
        pages = {n: {"jobs": jobs(1, n)} for n in range(1, 7)} | {6: {"jobs": jobs(1, 6)} | last}
        caps = page_site(pages | {7: {"jobs": jobs(1, 1)}, 8: {"jobs": jobs(1, 2)}})
        run = CrawlRun(site_lines(spark, [SITE]), caps.frame(spark), max_pages=3)
        assert accepted(run) == [(0, n) for n in range(1, 7)]
        assert run.next_listing_requests().count() == 0


def test_long_listings_tell_why_they_stopped(spark):
    for body, status, reason in (({"jobs": []}, 200, "empty"), (None, 500, "failed"), (None, None, "missing")):
        caps = page_site({n: {"jobs": jobs(1, n)} for n in range(1, 5)})
        if status:
            caps.add("list", "POST", SITE + "/services/JobSearch", {"page": 5, "pageSize": 50}, status=status, body=body)
        run = CrawlRun(site_lines(spark, [SITE]), caps.frame(spark), max_pages=3)
        assert run.listing_stop_reasons().first()["stop_reason"] == reason


def test_a_site_without_jobs_has_no_error_message(spark):
    caps = page_site({1: {"jobs": [{"id": 1}]}}, status={1: 500})
    stats = run_for(spark, caps).site_stats.first()
    assert (stats["status"], stats["total_jobs_scraped"], stats["error_message"]) == ("success", 0, None)


def test_a_detail_page_shared_by_two_jobs_is_pending_once(spark):
    shared = [{"id": 1, "title": "A", "url": "/jobs/x"}, {"id": 1, "title": "B", "url": "/jobs/x"}]
    caps = page_site({1: {"jobs": shared, "hasMore": False}}).add("landing", "GET", SITE, content_type="text/html", body="<p>hi</p>")
    run = run_for(spark, caps)
    assert run.progress().first()["pending"] == run.pending_requests().count() == 1
