"""Ready-to-run jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds site_list, captures, stats_history and seen_fingerprints as
Parquet. Every job returns a DataFrame; jobs that maintain tables (the feed,
the statistics history, the seen set, streaming state) write them under the
session's checkpoint folder (spark.checkpoint.dir) and return what they wrote.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom import tables
from jobloom.operators import dedup, discovery, enrich, listings, normalize, reports, run_reports, stats
from jobloom.plans.crawl import JOB_KEY, CrawlRun
from jobloom.plans.publish import PublishedFeed, feed_changes
from jobloom.plans.state import CrawlState
from jobloom.rules import DEFAULT_AS_OF, DEFAULT_PUBLISHED_AT, DEFAULT_RUN_ENDS
from jobloom.sources import captures as cap
from jobloom.sources import site_list as sl
from jobloom.session import configure, materialize, work_path
from jobloom.sources.stats_history import load_stats_history as _load_history


def _run(spark: SparkSession, folder: str, **kw) -> CrawlRun:
    return CrawlRun(tables.site_lines(spark, folder), tables.captures(spark, folder), **kw)


def _listed(spark: SparkSession, folder: str) -> CrawlRun:
    """A run without detail pages, for all that depends on titles, places, dates, sites and counts alone."""
    return _run(spark, folder, enrich_details=False)


# Site list ---------------------------------------------------------------

def read_site_list(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed site URLs in file order."""
    return sl.read_site_list(tables.site_lines(spark, folder))


def rejected_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Site-list lines the reader drops, with the reason, written to a quarantine table."""
    path = work_path(spark, "rejected-site-lines")
    sl.rejected_site_lines(tables.site_lines(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def duplicate_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sites listed more than once, up to a trailing '/' or the case of the host."""
    return sl.duplicate_site_lines(read_site_list(spark, folder))


# Captures ----------------------------------------------------------------

def latest_captures(spark: SparkSession, folder: str) -> DataFrame:
    return cap.latest_captures(tables.captures(spark, folder))


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    return cap.classify_responses(tables.captures(spark, folder))


def validate_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Capture validation; valid rows go to a clean table, the others with their problems to quarantine."""
    captured = tables.captures(spark, folder)
    clean, quarantine = cap.split_valid_captures(captured)
    root = work_path(spark, "captures")
    clean.write.parquet(f"{root}/clean")
    quarantine.write.parquet(f"{root}/quarantine")
    return cap.validate_captures(captured)


def capture_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cap.capture_status_summary(tables.captures(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return cap.late_arrivals(tables.captures(spark, folder))


# Discovery ---------------------------------------------------------------

def landing_scripts(spark: SparkSession, folder: str) -> DataFrame:
    return _listed(spark, folder).scripts


def config_assignment_hints(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.config_assignment_hints(_listed(spark, folder).scripts)


def script_pattern_hints(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.script_pattern_hints(_listed(spark, folder).scripts)


def site_config_hints(spark: SparkSession, folder: str) -> DataFrame:
    return _listed(spark, folder).hints


def ranked_probe_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _listed(spark, folder).probe_plan.select(
        "site_ord", "rank", "template", "method", "url", "params", "request_key"
    )


def probe_job_fields(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.probe_job_fields(_listed(spark, folder).responses)


def probe_pagination_type(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.probe_pagination_type(_listed(spark, folder).responses)


def detect_site_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return _listed(spark, folder).endpoints


def endpoint_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    run = _listed(spark, folder)
    return discovery.endpoint_usage_report(run.sites, run.endpoints)


# Listings ----------------------------------------------------------------

def listing_page_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listing_page_jobs(_listed(spark, folder).pages).select("site_ord", "request_key", "item_ord", "item")


def listing_page_signals(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listing_page_signals(_listed(spark, folder).responses)


def page_chains(spark: SparkSession, folder: str) -> DataFrame:
    run = _listed(spark, folder)
    return listings.page_chains(run.endpoints, run.pages, run.max_pages)


def offset_chains(spark: SparkSession, folder: str) -> DataFrame:
    run = _listed(spark, folder)
    return listings.offset_chains(run.endpoints, run.pages)


def cursor_chains(spark: SparkSession, folder: str) -> DataFrame:
    run = _listed(spark, folder)
    return listings.cursor_chains(run.endpoints, run.pages)


def collect_site_listings(spark: SparkSession, folder: str) -> DataFrame:
    return _listed(spark, folder).listings.drop("raw")


def next_listing_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _listed(spark, folder).next_listing_requests()


def listing_stop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return _listed(spark, folder).listing_stop_reasons()


# Enrichment --------------------------------------------------------------

def detail_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.detail_lookup_keys(_listed(spark, folder).listings).drop("site_url")


def detail_request_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return _listed(spark, folder).candidates


def winning_detail_captures(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).winners


def json_detail_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).json_details


def html_detail_description(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).html_details.select(*JOB_KEY, "description")


def html_detail_apply_url(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).html_details.select(*JOB_KEY, "apply_url")


def enrich_postings(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).enriched.select(
        *JOB_KEY, "item", "full_description", "application_url", "description_is_html"
    )


def detail_coverage_by_site(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return enrich.detail_coverage_by_site(run.listings, run.winners, run.enriched)


# Normalization -------------------------------------------------------------

def map_canonical_fields(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.map_canonical_fields(_run(spark, folder).enriched)


def derive_source_sites(spark: SparkSession, folder: str) -> DataFrame:
    items = _listed(spark, folder).listings
    return items.select(*JOB_KEY, normalize.derive_source_site(F.col("raw")).alias("source_site"))


def html_to_text(spark: SparkSession, folder: str) -> DataFrame:
    mapped = normalize.map_canonical_fields(_run(spark, folder).enriched)
    return mapped.select(*JOB_KEY, normalize.description_text(F.col("description_html")).alias("description_text"))


def parse_posting_dates(spark: SparkSession, folder: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    from jobloom.functions.dates import parse_posting_date

    mapped = normalize.map_canonical_fields(_run(spark, folder).enriched)
    return mapped.select(*JOB_KEY, parse_posting_date(F.col("date_raw"), as_of).alias("date_posted"))


def normalize_postings(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).normalized


# Dedup -------------------------------------------------------------------

def opening_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return _listed(spark, folder).fingerprinted.select(*JOB_KEY, "fingerprint")


def deduplicate_openings(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).kept


def duplicate_rate_by_site(spark: SparkSession, folder: str) -> DataFrame:
    run = _listed(spark, folder)
    return dedup.duplicate_rate_by_site(run.sites, run.normalized, run.kept)


def seen_overlap_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.seen_overlap_by_site(_listed(spark, folder).kept, tables.seen_fingerprints(spark, folder))


def cross_site_repeat_openings(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.cross_site_repeat_openings(_listed(spark, folder).feed)


def approx_distinct_openings_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_openings_by_site(_listed(spark, folder).fingerprinted)


# Feed reports -------------------------------------------------------------

def openings_per_site(spark: SparkSession, folder: str) -> DataFrame:
    return reports.openings_per_site(_listed(spark, folder).feed)


def postings_by_posted_week(spark: SparkSession, folder: str) -> DataFrame:
    return reports.postings_by_posted_week(_listed(spark, folder).feed)


def postings_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.postings_by_location(_listed(spark, folder).feed)


def top_titles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_titles(_listed(spark, folder).feed)


def stale_postings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stale_postings(_run(spark, folder).feed)


def apply_url_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.apply_url_coverage(_run(spark, folder).feed)


def absolute_apply_urls(spark: SparkSession, folder: str) -> DataFrame:
    return reports.absolute_apply_urls(_run(spark, folder).feed)


def posting_age_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.posting_age_percentiles(_listed(spark, folder).feed)


# Statistics --------------------------------------------------------------

def site_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """This run's statistics, also appended to a statistics history file."""
    from jobloom.sources.sinks import append_stats_csv

    rows = materialize(_listed(spark, folder).site_stats)
    append_stats_csv(stats.stats_as_history_rows(rows), work_path(spark, "stats-history"))
    return rows


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _listed(spark, folder).summary


def load_stats_history(spark: SparkSession, folder: str) -> DataFrame:
    return _load_history(tables.stats_history(spark, folder))


def latest_site_status(spark: SparkSession, folder: str) -> DataFrame:
    return stats.latest_site_status(tables.stats_history(spark, folder))


def site_success_history(spark: SparkSession, folder: str) -> DataFrame:
    return stats.site_success_history(tables.stats_history(spark, folder))


def failing_sites(spark: SparkSession, folder: str) -> DataFrame:
    return stats.failing_sites(tables.stats_history(spark, folder))


def job_count_drops(spark: SparkSession, folder: str) -> DataFrame:
    return stats.job_count_drops(tables.stats_history(spark, folder))


def error_message_summary(spark: SparkSession, folder: str) -> DataFrame:
    return stats.error_message_summary(tables.stats_history(spark, folder))


def site_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    run = _listed(spark, folder)
    return stats.site_status_changes(run.site_stats, stats.latest_site_status(tables.stats_history(spark, folder)))


# Planning ----------------------------------------------------------------

def plan_pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).pending_requests()


def crawl_progress_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).progress()


# Whole runs ----------------------------------------------------------------

def crawl_to_job_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run: the feed is written as JSON Lines and the statistics appended to a history."""
    from jobloom.plans.run import run_crawl

    root = work_path(spark, "run")
    feed, _ = run_crawl(_run(spark, folder), f"{root}/feed", f"{root}/stats")
    return feed


def crawl_to_job_feed_without_details(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run from listing items only, with its feed and statistics written."""
    from jobloom.plans.run import run_crawl

    root = work_path(spark, "run")
    feed, _ = run_crawl(_run(spark, folder, enrich_details=False), f"{root}/feed", f"{root}/stats")
    return feed


def _state(spark: SparkSession, folder: str, state: str | None) -> CrawlState:
    """The state at a path, or a new one; a state without runs starts from the folder's seen set and history."""
    return CrawlState(spark, state or work_path(spark, "crawl-state")).start_from(
        tables.seen_fingerprints(spark, folder), tables.stats_history(spark, folder))


def incremental_crawl_run(spark: SparkSession, folder: str, run_id: str = "run", state: str | None = None) -> DataFrame:
    """New openings of this run, which join the seen set; its statistics join the history.

    state names the folder that the runs of a schedule share. A run that is
    started again under its run_id gives the same, and is stored once.
    """
    return _state(spark, folder, state).advance(_run(spark, folder), run_id)


def successive_crawl_runs(spark: SparkSession, folder: str, state: str | None = None,
                          run_ends: tuple[_dt.datetime, ...] = DEFAULT_RUN_ENDS) -> DataFrame:
    """What a schedule of runs emits: each sees the captures that arrived before its end, the last one all.

    With a state folder that a stopped call has used, goes on where that one was.
    """
    kept, found, ends = _state(spark, folder, state), [], [*run_ends, None]
    for number, (end, run) in enumerate(zip(ends, _run(spark, folder).at(*ends), strict=True), 1):
        emitted = kept.advance(run, f"until {end or 'now'}")
        found.append(emitted.select(F.lit(number).alias("run"), "*"))
    return reduce(DataFrame.unionByName, found)


def publish_feed_changes(spark: SparkSession, folder: str, published: str | None = None,
                         published_at: _dt.datetime = DEFAULT_PUBLISHED_AT) -> DataFrame:
    """Bring a published job table up to date, and return the openings to insert, update and delete.

    published names the table's folder. If there is none yet, the feed as of
    published_at is published first.
    """
    table = PublishedFeed(spark, published or work_path(spark, "published-feed"))
    captures, lines = tables.captures(spark, folder), tables.site_lines(spark, folder)
    if not table.log.entries():
        before = captures.where(F.col("arrived_at") < F.lit(published_at.isoformat()).cast("timestamp"))
        table.publish(CrawlRun(lines, before).kept)
    changes = materialize(feed_changes(table.read(), CrawlRun(lines, captures).kept), "feed-changes")
    table.apply(changes, f"change-{len(table.log.entries())}")
    return changes


def append_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics history with this run's rows appended, read back from the CSV file."""
    from jobloom.plans.run import append_history

    history = tables.stats_history(spark, folder)
    return append_history(spark, history, _listed(spark, folder), work_path(spark, "stats-history"))


# Scheduling the next run ---------------------------------------------------

def refetch_plan(spark: SparkSession, folder: str, as_of: _dt.date = DEFAULT_AS_OF, max_age_days: int = 14) -> DataFrame:
    """Requests to fetch again, because they failed or are too old, ranked per host."""
    return run_reports.refetch_plan(tables.captures(spark, folder), as_of, max_age_days)


def site_listing_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's jobs against its latest successful run, to spot listings that shrank."""
    run = _listed(spark, folder)
    return run_reports.site_listing_growth(run.sites, run.summary, run.listing_stop_reasons(),
                                           tables.stats_history(spark, folder))


def endpoint_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Sites whose endpoint is no longer the one that last worked."""
    run = _listed(spark, folder)
    return run_reports.endpoint_changes(run.sites, run.endpoints, run.summary, tables.stats_history(spark, folder))


def detail_winner_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """How often each kind of detail candidate wins, per site."""
    run = _run(spark, folder)
    return run_reports.detail_winner_ranks(run.sites, run.candidates, run.winners, run.captures)


def masked_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions that are lost because a better-ranked detail page without one wins."""
    return _run(spark, folder).masked_details()


def item_key_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Every field name in the listed jobs, with its use, to find names that no alias list covers."""
    return run_reports.item_key_usage(_listed(spark, folder).listings)


def script_inspection_effect(spark: SparkSession, folder: str) -> DataFrame:
    """What switching script inspection off would change, per site."""
    run = _run(spark, folder)
    plain = _run(spark, folder, inspect_scripts=False)
    plain.responses = run.responses  # read the captures once
    return run_reports.script_inspection_effect(run.sites, run.captures, (run.probe_plan, run.endpoints),
                                                (plain.probe_plan, plain.endpoints))


# Streams -------------------------------------------------------------------

def _captures_path(folder: str) -> str:
    # A file stream source reads a folder or a glob; the one-character class
    # makes the single captures file a glob that matches only itself.
    return f"{folder.rstrip('/')}/captures.parque[t]"


def stream_latest_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Latest capture per request maintained from the capture stream by upserts."""
    from jobloom.streaming.captures import stream_latest_captures as run_stream

    configure(spark)
    root = work_path(spark, "stream-latest")
    return run_stream(spark, _captures_path(folder), f"{root}/table", f"{root}/checkpoint")


def stream_capture_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Captures per host and fetch hour, counted from the capture stream."""
    from jobloom.streaming.captures import stream_capture_counts as run_stream

    configure(spark)
    root = work_path(spark, "stream-counts")
    return run_stream(spark, _captures_path(folder), f"{root}/table", f"{root}/checkpoint")


def stream_new_postings(spark: SparkSession, folder: str) -> DataFrame:
    """New openings emitted once each from the capture stream, deduplicated against the seen set."""
    from jobloom.streaming.postings import stream_new_postings as run_stream

    root = work_path(spark, "stream-postings")
    return run_stream(spark, tables.site_lines(spark, folder), tables.seen_fingerprints(spark, folder),
                      _captures_path(folder), f"{root}/state", f"{root}/checkpoint")
