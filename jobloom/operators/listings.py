"""Listing pages: job arrays, continuation signals and paginated chains.

A site's listing is a chain of captured requests to its endpoint. Which
captured pages belong to the listing is decided the way a crawler walking the
chain would decide it, but without walking: page- and offset-numbered chains
are prefixes found with joins and aggregates, and cursor chains are reached by
pointer doubling. Only narrow page rows (keys, counts and signals) take part
in chain assembly; the job arrays are exploded once, for accepted pages only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions import json as J
from jobloom.functions.urls import request_key
from jobloom.rules import (
    CURSOR_KEYS, DEFAULT_MAX_PAGES, HAS_MORE_KEYS, JOB_ARRAY_KEYS, LIST_PAGE_SIZE, NEXT_PAGE_KEY,
    TOTAL_PAGES_KEYS,
)
from jobloom.session import checkpoint_every, for_large_join, materialize

_STEP = str(LIST_PAGE_SIZE)


def job_array(doc: Column, schema_keys: Column, array_keys=JOB_ARRAY_KEYS) -> Column:
    """The listing's job array as array<variant>, or null.

    The first of the usual array keys that holds an array, even an empty
    one; failing that, the first of the probe's top-level keys whose value is
    a non-empty array with an object first. Nested objects are not searched.
    """
    known = F.coalesce(*[J.as_array(J.vget(doc, k)) for k in array_keys])
    as_map = J.as_map(doc)
    fallback = F.try_element_at(
        F.filter(
            F.transform(F.coalesce(schema_keys, F.array().cast("array<string>")),
                        lambda k: J.as_array(F.try_element_at(as_map, k))),
            lambda a: (F.size(a) > 0) & J.is_object(F.try_element_at(a, F.lit(1))),
        ),
        F.lit(1),
    )
    return F.coalesce(known, fallback)


def has_more(doc: Column, params: Column) -> Column:
    """Whether more pages follow a page-numbered page, by the first signal present.

    Null for requests without a 'page' parameter. hasMore and has_more decide
    by truthiness, nextPage by being non-null, totalPages and total_pages by
    page < total (only numeric totals count). With no signal, true.
    """
    n = params["page"].try_cast("long")
    hm = [J.vget(doc, k) for k in HAS_MORE_KEYS]
    nxt = J.vget(doc, NEXT_PAGE_KEY)
    totals = [J.vget(doc, k) for k in TOTAL_PAGES_KEYS]
    decision = F.when(hm[0].isNotNull(), J.is_truthy(hm[0]))
    decision = decision.when(hm[1].isNotNull(), J.is_truthy(hm[1]))
    decision = decision.when(nxt.isNotNull(), ~F.is_variant_null(nxt))
    for t in totals:
        decision = decision.when(t.isNotNull() & J.is_number(t), n.cast("double") < J.as_text(t).try_cast("double"))
    decision = decision.otherwise(F.lit(True))
    return F.when(params["page"].isNotNull(), decision)


def next_cursor(doc: Column) -> Column:
    """First truthy of the cursor keys, as text."""
    return J.as_text(J.first_truthy(doc, CURSOR_KEYS))


def listing_page_signals(responses: DataFrame) -> DataFrame:
    pages = responses.where((F.col("stage") == "list") & (F.col("kind") == "json") & F.col("is_object"))
    return pages.select(
        "request_key",
        has_more(F.col("doc"), F.col("params")).alias("has_more"),
        next_cursor(F.col("doc")).alias("next_cursor"),
    )


def site_pages(endpoints: DataFrame, responses: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Every captured list request to a site's endpoint with its page facts.

    (site_ord, request_key, params, kind, jobs, n_jobs, has_more, next_cursor,
    jobs_digest). The digest tells whether a site ignores page numbers; only
    the first page and those beyond max_pages have one.
    The join is on (url, method): all pages of one site share that key, so a
    very large site is one skewed key; adaptive execution splits it, and the
    endpoint side holds one row per site.
    """
    lists = responses.where(F.col("stage") == "list").select(
        "request_key", "url", "method", "params", "kind", "doc", "is_object"
    )
    ep = endpoints.select("site_ord", F.col("endpoint").alias("url"), "method", "detected_schema_keys")
    joined = lists.join(ep, ["url", "method"])
    usable = (F.col("kind") == "json") & F.col("is_object")
    jobs = F.when(usable, job_array(F.col("doc"), F.col("detected_schema_keys")))
    page = F.col("params")["page"].try_cast("long")
    return joined.select(
        "site_ord", "request_key", "params", "kind",
        jobs.alias("jobs"),
        F.when((page == 1) | (page > max_pages), F.xxhash64(F.to_json(jobs))).alias("jobs_digest"),
        F.coalesce(F.size(F.filter(jobs, J.is_object)), F.lit(0)).cast("int").alias("n_jobs"),
        F.when(usable, has_more(F.col("doc"), F.col("params"))).alias("has_more"),
        F.when(usable, next_cursor(F.col("doc"))).alias("next_cursor"),
    )


def listing_page_jobs(pages: DataFrame) -> DataFrame:
    """(site_ord, request_key, item_ord, item, raw): object elements of each page's job array.

    item is the element as canonical JSON text (keys sorted, compact, numbers as written); raw is
    the same value as a variant for later field lookups.
    """
    exploded = pages.where(F.col("jobs").isNotNull()).select(
        "site_ord", "request_key", F.posexplode("jobs").alias("item_ord", "raw")
    )
    return exploded.where(J.is_object(F.col("raw"))).select(
        "site_ord", "request_key", F.col("item_ord").cast("int"), J.json_text(F.col("raw")).alias("item"), "raw"
    )


def _exact_params(params: Column, keys: tuple[str, ...]) -> Column:
    return F.coalesce(F.array_sort(F.map_keys(params)) == F.array(*[F.lit(k) for k in sorted(keys)]), F.lit(False))


def _numbered(pages: DataFrame, endpoints: DataFrame, ptype: str) -> DataFrame:
    """Pages of one numbered pagination type with their position n (1, 2, ...)."""
    sites = endpoints.where(F.col("pagination_type") == ptype).select("site_ord")
    p = F.col("params")
    if ptype == "page_based":
        well_formed = _exact_params(p, ("page", "pageSize")) & (p["pageSize"] == _STEP) & p["page"].rlike(r"^[1-9][0-9]*$")
        n = p["page"].try_cast("long")
    else:
        well_formed = (_exact_params(p, ("offset", "limit")) & (p["limit"] == _STEP)
                       & p["offset"].rlike(r"^(0|[1-9][0-9]*)$"))
        off = p["offset"].try_cast("long")
        well_formed = well_formed & (off % LIST_PAGE_SIZE == 0)
        n = off / LIST_PAGE_SIZE + 1
    return (
        pages.join(sites, "site_ord", "left_semi")
        .where(well_formed)
        .select("site_ord", n.cast("long").alias("n"), "request_key", "kind", "n_jobs", "has_more", "jobs_digest")
    )


def _prefix_chain(numbered: DataFrame, sites: DataFrame, ends_after: Column) -> DataFrame:
    """Accepted pages of numbered chains: the unbroken prefix 1..k of good pages, up to the first end.

    The first gap (missing or unusable page) is the least n in {1} and
    {good n + 1} that is not a good page: an anti-join and a minimum per
    site, so no site's pages are ever gathered into one task.
    """
    good = numbered.where((F.col("kind") == "json") & (F.col("n_jobs") > 0))
    starts = sites.select("site_ord", F.lit(1).cast("long").alias("n"))
    after = good.select("site_ord", (F.col("n") + 1).alias("n"))
    gaps = (
        starts.unionByName(after)
        .join(good.select("site_ord", "n"), ["site_ord", "n"], "left_anti")
        .groupBy("site_ord").agg(F.min("n").alias("first_gap"))
    )
    ends = good.where(ends_after).groupBy("site_ord").agg(F.min("n").alias("first_end"))
    accepted = (
        good.join(gaps, "site_ord", "left")
        .join(ends, "site_ord", "left")
        .where(F.col("first_gap").isNull() | (F.col("n") < F.col("first_gap")))
        .where(F.col("first_end").isNull() | (F.col("n") <= F.col("first_end")))
    )
    return accepted.select("site_ord", F.col("n").cast("int").alias("page_ord"), "request_key", "n_jobs")


def page_chains(endpoints: DataFrame, pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Accepted pages of page-numbered listings: 1, 2, ... through the first 'no more'.

    A site that ignores the page number never says 'no more'. Beyond max_pages
    a listing therefore ends before the first page that holds the jobs of page
    1 again; others go on as long as they have pages.
    """
    numbered = _numbered(pages, endpoints, "page_based")
    sites = endpoints.where(F.col("pagination_type") == "page_based").select("site_ord")
    accepted = _prefix_chain(numbered, sites, F.col("has_more") == F.lit(False))
    first = numbered.where(F.col("n") == 1).select("site_ord", "jobs_digest")
    repeats = numbered.where(F.col("n") > max_pages).join(first, ["site_ord", "jobs_digest"]).groupBy("site_ord").agg(
        F.min("n").alias("_repeat"))
    return accepted.join(repeats, "site_ord", "left").where(
        F.col("_repeat").isNull() | (F.col("page_ord") < F.col("_repeat"))).drop("_repeat")


def offset_chains(endpoints: DataFrame, pages: DataFrame) -> DataFrame:
    """Accepted pages of offset listings: steps of 50 through the first short page."""
    numbered = _numbered(pages, endpoints, "offset_based")
    sites = endpoints.where(F.col("pagination_type") == "offset_based").select("site_ord")
    return _prefix_chain(numbered, sites, F.col("n_jobs") < LIST_PAGE_SIZE)


def _cursor_nodes(endpoints: DataFrame, pages: DataFrame) -> DataFrame:
    """Usable cursor pages as graph nodes: 'S' is the first page, 'C<cursor>' the others."""
    sites = endpoints.where(F.col("pagination_type") == "cursor_based").select("site_ord")
    p = F.col("params")
    first = _exact_params(p, ("pageSize",)) & (p["pageSize"] == _STEP)
    later = _exact_params(p, ("pageSize", "cursor")) & (p["pageSize"] == _STEP)
    node = F.when(first, F.lit("S")).when(later, F.concat(F.lit("C"), p["cursor"]))
    return (
        pages.join(sites, "site_ord", "left_semi")
        .select("site_ord", node.alias("node"), F.when(later, p["cursor"]).alias("cursor"),
                "request_key", "kind", "n_jobs", "next_cursor")
        .where(F.col("node").isNotNull())
    )


def cursor_chains(endpoints: DataFrame, pages: DataFrame) -> DataFrame:
    """Accepted pages of cursor listings, found by pointer doubling.

    Usable pages form a graph in which each page points at the page its next
    cursor names. Following links from the first page and stopping at a
    repeated cursor accepts exactly the pages reachable from it, in order of
    first visit. Jump tables next^(2^i) are built with log2(chain length)
    self-joins, then positions 0..2^K-1 are expanded from the first page;
    keeping the least position per page bounds every step by the number of
    pages. Each step is an equi-join on (site_ord, node): no site is gathered
    into one task however long its chain.
    """
    nodes = materialize(_cursor_nodes(endpoints, pages).where((F.col("kind") == "json") & (F.col("n_jobs") > 0)),
                        "cursor-nodes")
    good_keys = nodes.select("site_ord", F.col("node").alias("target"))
    jump0 = (
        nodes.select("site_ord", "node", F.concat(F.lit("C"), F.col("next_cursor")).alias("target"))
        .join(good_keys, ["site_ord", "target"], "left_semi")
        .select("site_ord", "node", F.col("target").alias("to"))
    )
    longest = nodes.groupBy("site_ord").count().agg(F.max("count")).collect()[0][0] or 0
    if longest == 0:
        return nodes.select("site_ord", F.lit(1).alias("page_ord"), "request_key", "cursor", "n_jobs").where(F.lit(False))
    levels = max(1, math.ceil(math.log2(longest + 1)))
    jumps = [materialize(jump0, "cursor-jumps")]
    for i in range(1, levels):
        prev = jumps[-1]
        nxt = (
            prev.alias("a")
            .join(prev.alias("b"), (F.col("a.site_ord") == F.col("b.site_ord")) & (F.col("a.to") == F.col("b.node")))
            .select(F.col("a.site_ord").alias("site_ord"), F.col("a.node").alias("node"), F.col("b.to").alias("to"))
        )
        jumps.append(materialize(nxt, "cursor-jumps"))
    frontier = nodes.where(F.col("node") == "S").select("site_ord", "node", F.lit(0).cast("long").alias("pos"))
    for i in range(levels - 1, -1, -1):
        step = (
            frontier.join(jumps[i], ["site_ord", "node"])
            .select("site_ord", F.col("to").alias("node"), (F.col("pos") + (1 << i)).alias("pos"))
        )
        frontier = frontier.unionByName(step).groupBy("site_ord", "node").agg(F.min("pos").alias("pos"))
        frontier = checkpoint_every(frontier, levels - i, interval=4)
    return (
        frontier.join(nodes.select("site_ord", "node", "request_key", "cursor", "n_jobs"), ["site_ord", "node"])
        .select("site_ord", (F.col("pos") + 1).cast("int").alias("page_ord"), "request_key", "cursor", "n_jobs")
    )


def unknown_pages(endpoints: DataFrame, pages: DataFrame) -> DataFrame:
    """The single parameterless page of a site of unknown pagination, if it is JSON."""
    sites = endpoints.where(F.col("pagination_type") == "unknown").select("site_ord")
    return (
        pages.join(sites, "site_ord", "left_semi")
        .where((F.size(F.map_keys("params")) == 0) & (F.col("kind") == "json"))
        .select("site_ord", F.lit(1).alias("page_ord"), "request_key", "n_jobs")
    )


def accepted_pages(endpoints: DataFrame, pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """(site_ord, page_ord, request_key, cursor, n_jobs) of every site's accepted listing pages."""
    cols = ["site_ord", "page_ord", "request_key", "cursor", "n_jobs"]
    no_cursor = F.lit(None).cast("string").alias("cursor")
    return (
        page_chains(endpoints, pages, max_pages).select("*", no_cursor).select(*cols)
        .unionByName(offset_chains(endpoints, pages).select("*", no_cursor).select(*cols))
        .unionByName(cursor_chains(endpoints, pages).select(*cols))
        .unionByName(unknown_pages(endpoints, pages).select("*", no_cursor).select(*cols))
    )


def collect_site_listings(sites: DataFrame, pages: DataFrame, accepted: DataFrame) -> DataFrame:
    """Raw jobs of every site's accepted pages: (site_ord, site_url, page_ord, item_ord, item, raw).

    Accepted pages are joined back to the page table on (site_ord,
    request_key), which is unique per page, and only then exploded.
    """
    acc = for_large_join(accepted.select("site_ord", "request_key", "page_ord"))
    docs = pages.select("site_ord", "request_key", "jobs").join(acc, ["site_ord", "request_key"])
    items = listing_page_jobs(docs)
    return (
        items.join(acc, ["site_ord", "request_key"])
        .join(sites, "site_ord")
        .select("site_ord", "site_url", "page_ord", "item_ord", "item", "raw")
    )


def _next_request(endpoints: DataFrame, pages: DataFrame, acc: DataFrame, max_pages: int) -> DataFrame:
    """For each site with an endpoint, the request after its last accepted page and how the chain ended."""
    last = acc.groupBy("site_ord").agg(
        F.max_by(F.struct("page_ord", "request_key", "n_jobs"), F.col("page_ord")).alias("last"),
        F.count(F.lit(1)).alias("pages"),
    ).select(
        "site_ord", "pages", F.col("last.page_ord").alias("last_page"), F.col("last.request_key").alias("last_key"),
        F.col("last.n_jobs").alias("last_n"),
    )
    facts = pages.select("site_ord", F.col("request_key").alias("last_key"), "has_more", "next_cursor")
    last = last.join(for_large_join(facts), ["site_ord", "last_key"], "left")
    used = acc.where(F.col("cursor").isNotNull()).select(
        "site_ord", F.col("cursor").alias("next_cursor"), F.lit(True).alias("_used")
    )
    base = endpoints.select("site_ord", "site_url", "method", "endpoint", "pagination_type").join(last, "site_ord", "left")
    ptype = F.col("pagination_type")
    lp = F.col("last_page")
    nc = F.col("next_cursor")
    page_num = F.coalesce(lp, F.lit(0)) + 1
    params = (
        F.when(ptype == "page_based", F.create_map(F.lit("page"), page_num.cast("string"), F.lit("pageSize"), F.lit(_STEP)))
        .when(ptype == "offset_based", F.create_map(F.lit("offset"), (F.coalesce(lp, F.lit(0)) * LIST_PAGE_SIZE).cast("string"),
                                                   F.lit("limit"), F.lit(_STEP)))
        .when((ptype == "cursor_based") & lp.isNull(), F.create_map(F.lit("pageSize"), F.lit(_STEP)))
        .when(ptype == "cursor_based", F.create_map(F.lit("pageSize"), F.lit(_STEP), F.lit("cursor"), nc))
        .otherwise(F.create_map().cast("map<string,string>"))
    )
    ended = (
        F.when(ptype == "page_based", lp.isNotNull() & (F.col("has_more") == F.lit(False)))
        .when(ptype == "offset_based", lp.isNotNull() & (F.col("last_n") < LIST_PAGE_SIZE))
        .when(ptype == "cursor_based", lp.isNotNull() & nc.isNull())
        .otherwise(lp.isNotNull())
    )
    beyond = (ptype == "page_based") & (page_num > max_pages)
    with_next = base.join(for_large_join(used), ["site_ord", "next_cursor"], "left").select(
        "site_ord", "site_url", "method", "endpoint", "pagination_type",
        F.coalesce(F.col("pages"), F.lit(0)).cast("int").alias("pages"),
        params.alias("params"),
        ended.alias("ended"), beyond.alias("beyond"),
        F.coalesce(F.col("_used"), F.lit(False)).alias("cycle"),
    ).withColumn("request_key", request_key(F.lit("list"), F.col("method"), F.col("endpoint"), F.col("params")))
    captured = pages.select("site_ord", "request_key", F.col("kind").alias("_kind"), F.col("n_jobs").alias("_jobs"),
                            F.lit(True).alias("_seen"))
    looked = with_next.join(for_large_join(captured), ["site_ord", "request_key"], "left")
    reason = (
        F.when(F.col("ended"), "end")
        .when((ptype == "cursor_based") & F.col("cycle"), "cycle")
        .when(F.col("_seen").isNull(), "missing")
        .when(F.col("_kind") == "none", "failed")
        .when(F.col("beyond") & (F.col("_jobs") > 0), "missing")
        .otherwise("empty")
    )
    return looked.select(
        "site_ord", "site_url", "pagination_type", "pages", "method", F.col("endpoint").alias("url"), "params",
        "request_key", reason.alias("stop_reason"), "beyond",
    )


def listing_stop_reasons(endpoints: DataFrame, pages: DataFrame, accepted: DataFrame,
                         max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Why each site's listing chain stopped: end, cycle, missing, failed or empty.

    A page-numbered chain that was cut at max_pages, because the site repeats its first page, counts as missing its next page.
    """
    return _next_request(endpoints, pages, accepted, max_pages).select(
        "site_ord", "site_url", "pagination_type", "pages", "stop_reason"
    )


def next_listing_requests(endpoints: DataFrame, pages: DataFrame, accepted: DataFrame,
                          max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """The next listing request of every unfinished site whose next request was never captured."""
    return (
        _next_request(endpoints, pages, accepted, max_pages)
        .where((F.col("stop_reason") == "missing") & ~F.col("beyond"))
        .select("site_ord", "method", "url", "params", "request_key")
    )
