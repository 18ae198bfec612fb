"""A whole crawl run as one lazy DataFrame plan.

CrawlRun wires the operators together: site list and captures in, the
deduplicated canonical job feed and per-site statistics out. Every attribute
is a DataFrame built on first use, so a caller that needs only the endpoints
runs only the discovery stages.
"""

from __future__ import annotations

import copy
import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.urls import request_key, strip_trailing_slashes
from jobloom.operators import dedup, discovery, enrich, listings, normalize, stats
from jobloom.rules import CANONICAL_COLUMNS, DEFAULT_AS_OF, DEFAULT_MAX_PAGES, DEFAULT_VENDOR
from jobloom.session import for_large_join, materialize
from jobloom.sources.captures import BODY_STAGES, latest_captures, latest_responses, parsed_captures
from jobloom.sources.site_list import read_site_list

JOB_KEY = ["site_ord", "page_ord", "item_ord"]


class CrawlRun:
    """Lazily built stages of one run over a site list and a capture table.

    site_lines: (line_no, line) rows of the site list.
    captures:   the capture table (one row per stored response).
    enrich_details: read detail pages (True) or use listing items only.
    inspect_scripts: let hints in landing-page scripts order the probes (True).

    Reading an attribute may start Spark jobs: stages that several others read
    are computed once and written as work tables.
    """

    def __init__(self, site_lines: DataFrame, captures: DataFrame, *, as_of: _dt.date = DEFAULT_AS_OF,
                 vendor: str = DEFAULT_VENDOR, enrich_details: bool = True, inspect_scripts: bool = True,
                 max_pages: int = DEFAULT_MAX_PAGES):
        self.site_lines = site_lines
        self.captures = captures
        self.as_of = as_of
        self.vendor = vendor
        self.enrich_details = enrich_details
        self.inspect_scripts = inspect_scripts
        self.max_pages = max_pages
        self.parsed = None

    def at(self, *ends: _dt.datetime | None) -> list[CrawlRun]:
        """The runs over the captures that arrived before each end, or over all for None; each capture is parsed once for all runs."""
        parsed = materialize(parsed_captures(self._read()), "parsed")
        runs = []
        for end in ends:
            run = copy.copy(self)
            arrived = F.lit(True) if end is None else F.col("arrived_at") < F.lit(end.isoformat()).cast("timestamp")
            run.captures, run.parsed = self.captures.where(arrived), parsed.where(arrived)
            runs.append(run)
        return runs

    def _read(self) -> DataFrame:
        """The captures that responses come from. Without details, detail pages aren't read at all; they are most of the table."""
        return self.captures if self.enrich_details else self.captures.where(F.col("stage").isin(*BODY_STAGES))

    # Sources -------------------------------------------------------------
    @cached_property
    def sites(self) -> DataFrame:
        return read_site_list(self.site_lines)

    @cached_property
    def latest(self) -> DataFrame:
        return latest_captures(self.captures)

    @cached_property
    def responses(self) -> DataFrame:
        """Latest capture per request with kind and parsed body; read by every later stage."""
        parsed = parsed_captures(self._read()) if self.parsed is None else self.parsed
        return materialize(latest_responses(parsed), "responses")

    # Discovery -----------------------------------------------------------
    @cached_property
    def scripts(self) -> DataFrame:
        return discovery.landing_scripts(self.responses)

    @cached_property
    def hints(self) -> DataFrame:
        hints = discovery.site_config_hints(self.scripts, self.vendor)
        return materialize(hints, "hints") if self.inspect_scripts else hints.where(F.lit(False))

    @cached_property
    def probe_plan(self) -> DataFrame:
        return discovery.ranked_probe_plan(self.sites, self.hints)

    @cached_property
    def endpoints(self) -> DataFrame:
        return materialize(discovery.detect_site_endpoints(self.sites, self.probe_plan, self.responses), "endpoints")

    # Listings ------------------------------------------------------------
    @cached_property
    def pages(self) -> DataFrame:
        return materialize(listings.site_pages(self.endpoints, self.responses, self.max_pages), "pages")

    @cached_property
    def accepted(self) -> DataFrame:
        return materialize(listings.accepted_pages(self.endpoints, self.pages, self.max_pages), "accepted")

    @cached_property
    def listings(self) -> DataFrame:
        return materialize(listings.collect_site_listings(self.sites, self.pages, self.accepted), "listings")

    # Enrichment ----------------------------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        return enrich.detail_request_candidates(self.listings)

    @cached_property
    def winners(self) -> DataFrame:
        return materialize(enrich.winning_detail_captures(self.candidates, self.responses), "winners")

    def _details(self, rows: DataFrame, winners: DataFrame) -> DataFrame:
        return enrich.detail_fields(winners, self.responses, rows, self.captures)

    @cached_property
    def json_details(self) -> DataFrame:
        return enrich.json_detail_fields(self.winners, self.responses, self.listings, self.captures)

    @cached_property
    def html_details(self) -> DataFrame:
        return enrich.html_detail_fields(self.winners, self.responses, self.listings, self.captures)

    def masked_details(self) -> DataFrame:
        """Jobs whose winning page holds no description though a later candidate's does, with the first such one.

        Candidates are read rank by rank, each only for the jobs that still have no description.
        """
        without = self._details(self.listings, self.winners).where("description is null").select(*JOB_KEY)
        ranks = self.winners.select(*JOB_KEY, F.col("rank").alias("winner_rank"))
        later = (
            self.candidates.join(for_large_join(without), JOB_KEY, "left_semi")
            .join(for_large_join(ranks), JOB_KEY).where("rank > winner_rank")
            .join(enrich.usable_details(self.responses), "request_key"))
        waiting = materialize(later.select(*JOB_KEY, "winner_rank", "rank", "request_key", "kind"), "later-details")
        found = waiting.where(F.lit(False)).withColumn("description", F.lit(None).cast("string"))
        while not waiting.isEmpty():
            first = F.min_by(F.struct("winner_rank", "rank", "request_key", "kind"), "rank").alias("first")
            nearest = waiting.groupBy(*JOB_KEY).agg(first).select(*JOB_KEY, "first.*")
            read = materialize(
                self._details(self.listings, nearest).where("description is not null").select(*JOB_KEY, "description"),
                "later-descriptions")
            found = found.unionByName(for_large_join(nearest).join(read, JOB_KEY))
            looked_at = for_large_join(nearest.select(*JOB_KEY, "rank"))
            waiting = materialize(waiting.join(looked_at, [*JOB_KEY, "rank"], "left_anti")
                                  .join(for_large_join(read.select(*JOB_KEY)), JOB_KEY, "left_anti"), "later-details")
        return found.select(*JOB_KEY, "winner_rank", F.col("rank").alias("better_rank"),
                            F.col("request_key").alias("better_request_key"), "description")

    @cached_property
    def enriched(self) -> DataFrame:
        if not self.enrich_details:
            return enrich.enrich_postings(self.listings, None)
        return enrich.enrich_postings(self.listings, self._details(self.listings, self.winners))

    # Normalization and dedup ---------------------------------------------
    @cached_property
    def normalized(self) -> DataFrame:
        return normalize.normalize_postings(self.enriched, self.as_of)

    @cached_property
    def fingerprinted(self) -> DataFrame:
        return dedup.opening_fingerprints(self.normalized)

    @cached_property
    def listed_openings(self) -> DataFrame:
        """(job position, fingerprint) of every listed job; detail pages have no part in fingerprints."""
        listed = normalize.normalize_postings(enrich.enrich_postings(self.listings, None), self.as_of)
        return dedup.opening_fingerprints(listed).select(*JOB_KEY, "fingerprint")

    @cached_property
    def openings(self) -> DataFrame:
        """(job position, fingerprint) of the jobs kept by dedup."""
        return materialize(dedup.deduplicate_openings(self.listed_openings), "openings")

    def postings(self, openings: DataFrame) -> DataFrame:
        """The normalized, fingerprinted postings of these openings; details are read for no other jobs."""
        rows = self.listings.join(for_large_join(openings.select(*JOB_KEY)), JOB_KEY, "left_semi")
        details = None
        if self.enrich_details:
            winners = enrich.winning_detail_captures(enrich.detail_request_candidates(rows), self.responses)
            details = self._details(rows, materialize(winners, "winners"))
        return dedup.opening_fingerprints(normalize.normalize_postings(enrich.enrich_postings(rows, details), self.as_of))

    @cached_property
    def kept(self) -> DataFrame:
        return materialize(self.postings(self.openings), "kept")

    @cached_property
    def feed(self) -> DataFrame:
        """The deduplicated canonical job feed: the eight canonical columns."""
        return self.kept.select(*CANONICAL_COLUMNS)

    # Statistics ----------------------------------------------------------
    @cached_property
    def site_stats(self) -> DataFrame:
        return stats.site_run_stats(self.sites, self.endpoints, self.pages, self.accepted, self.listings, self.openings)

    @cached_property
    def summary(self) -> DataFrame:
        return stats.run_summary(self.sites, self.accepted, self.listings, self.site_stats)

    # Planning ------------------------------------------------------------
    def next_listing_requests(self) -> DataFrame:
        return listings.next_listing_requests(self.endpoints, self.pages, self.accepted, self.max_pages)

    def listing_stop_reasons(self) -> DataFrame:
        return listings.listing_stop_reasons(self.endpoints, self.pages, self.accepted, self.max_pages)

    def pending_by_site(self) -> DataFrame:
        """(site_ord, stage, method, url, params, request_key) of every request still to fetch.

        A request counts as tried when it has any capture. A site whose
        landing page is untried wants only that page; otherwise a site with no
        endpoint wants its first untried probe, a site with an endpoint its
        next listing page, and each job without a winning detail capture its
        best-ranked untried candidate.
        """
        tried = for_large_join(self.captures.select("request_key").distinct())
        empty = F.create_map().cast("map<string,string>")
        landing_url = strip_trailing_slashes(F.col("site_url"))
        landing = self.sites.select(
            "site_ord", F.lit("landing").alias("stage"), F.lit("GET").alias("method"),
            landing_url.alias("url"), empty.alias("params"),
        ).withColumn("request_key", request_key(F.col("stage"), F.col("method"), F.col("url"), F.col("params")))
        landing_untried = landing.join(tried, "request_key", "left_anti")
        blocked = landing_untried.select("site_ord")
        probes = (
            self.probe_plan.join(tried, "request_key", "left_anti")
            .join(self.endpoints.select("site_ord"), "site_ord", "left_anti")
            .groupBy("site_ord")
            .agg(F.min_by(F.struct("method", "url", "params", "request_key"), F.col("rank")).alias("p"))
            .select("site_ord", F.lit("probe").alias("stage"), "p.method", "p.url", "p.params", "p.request_key")
        )
        nxt = self.next_listing_requests().select(
            "site_ord", F.lit("list").alias("stage"), "method", "url", "params", "request_key"
        )
        cands = self.candidates.join(for_large_join(self.winners.select(*JOB_KEY)), JOB_KEY, "left_anti")
        details = (
            cands.join(tried, "request_key", "left_anti")
            .groupBy(*JOB_KEY)
            .agg(F.min_by(F.struct("stage", "url", "request_key"), F.col("rank")).alias("d"))
            .select("site_ord", "d.stage", F.lit("GET").alias("method"), "d.url", empty.alias("params"),
                    "d.request_key")
        )
        cols = ["site_ord", "stage", "method", "url", "params", "request_key"]
        others = (
            probes.select(*cols).unionByName(nxt.select(*cols)).unionByName(details.select(*cols))
            .join(blocked, "site_ord", "left_anti")
        )
        return landing_untried.select(*cols).unionByName(others)

    def pending_requests(self) -> DataFrame:
        """Distinct requests the crawler must still fetch."""
        pend = self.pending_by_site()
        return pend.groupBy("request_key").agg(
            F.first("stage").alias("stage"), F.first("method").alias("method"),
            F.first("url").alias("url"), F.first("params").alias("params"),
        ).select("stage", "method", "url", "params", "request_key")

    def progress(self) -> DataFrame:
        """Per listed site, how far the crawl got."""
        landing_key = request_key(F.lit("landing"), F.lit("GET"), strip_trailing_slashes(F.col("site_url")),
                                  F.create_map().cast("map<string,string>"))
        html_landings = self.responses.where((F.col("stage") == "landing") & (F.col("kind") == "html")).select(
            F.col("request_key").alias("_lk"), F.lit(True).alias("landing_ok")
        )
        tried = for_large_join(self.captures.select("request_key").distinct())
        probes = (
            self.probe_plan.join(tried, "request_key", "left_semi")
            .groupBy("site_ord").agg(F.count(F.lit(1)).cast("int").alias("probes_tried"))
        )
        enriched = (
            self.listings.select(*JOB_KEY).join(for_large_join(self.winners.select(*JOB_KEY)), JOB_KEY, "left_semi")
            .groupBy("site_ord").agg(F.count(F.lit(1)).alias("enriched_jobs"))
        )
        pending = self.pending_by_site().groupBy("site_ord").agg(F.count_distinct("request_key").alias("pending"))
        pages = self.accepted.groupBy("site_ord").agg(F.count(F.lit(1)).alias("pages"))
        raw = self.listings.groupBy("site_ord").agg(F.count(F.lit(1)).alias("raw_jobs"))
        base = self.sites.withColumn("_lk", landing_key)
        out = (
            base.join(html_landings, "_lk", "left")
            .join(probes, "site_ord", "left")
            .join(self.endpoints.select("site_ord", "endpoint"), "site_ord", "left")
            .join(pages, "site_ord", "left")
            .join(raw, "site_ord", "left")
            .join(enriched, "site_ord", "left")
            .join(pending, "site_ord", "left")
        )
        return out.select(
            "site_ord", "site_url",
            F.coalesce(F.col("landing_ok"), F.lit(False)).alias("landing_ok"),
            F.coalesce(F.col("probes_tried"), F.lit(0)).cast("int").alias("probes_tried"),
            "endpoint",
            F.coalesce(F.col("pages"), F.lit(0)).cast("long").alias("pages"),
            F.coalesce(F.col("raw_jobs"), F.lit(0)).cast("long").alias("raw_jobs"),
            F.coalesce(F.col("enriched_jobs"), F.lit(0)).cast("long").alias("enriched_jobs"),
            F.coalesce(F.col("pending"), F.lit(0)).cast("long").alias("pending"),
        )
