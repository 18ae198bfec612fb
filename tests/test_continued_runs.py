"""Runs that go on from a stored state, and a published feed kept up to date, on made-up captures."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from builders import Captures, site_lines
from pyspark.sql import functions as F

from jobloom import jobs
from jobloom.functions.hashing import fingerprint
from jobloom.plans.crawl import CrawlRun
from jobloom.plans.publish import FEED_COLUMNS, PublishedFeed, feed_changes
from jobloom.plans.state import CrawlState
from jobloom.session import materialize
from jobloom.sources.run_log import RunLog
from jobloom.sources.stats_history import STATS_SCHEMA

SITE = "https://s1.example"
DAY = 24 * 60  # captures start on 2026-09-01, and arrive a minute after they are fetched


def listed(caps, titles, day=0):
    """The site lists jobs with these titles from a day on."""
    items = [{"id": title, "title": title, "location": "L"} for title in titles]
    return caps.add("list", "POST", SITE + "/services/JobSearch", {"page": 1, "pageSize": 50}, minutes=day * DAY,
                    body={"jobs": items, "hasMore": False})


def captured(*days):
    caps = Captures().probe(SITE, "/services/JobSearch", {"jobs": [{"id": 1}], "totalPages": 2})
    for day, titles in days:
        listed(caps, titles, day)
    return caps


def crawl(spark, *days):
    return CrawlRun(site_lines(spark, [SITE]), captured(*days).frame(spark))


def no_past(spark):
    return (spark.createDataFrame([], "fingerprint string, batch_id long, added_at timestamp"),
            spark.createDataFrame([], STATS_SCHEMA))


def titles(rows):
    return sorted(r["title"] for r in rows.collect())


def test_each_opening_is_emitted_by_one_run(spark, tmp_path):
    state = CrawlState(spark, str(tmp_path)).start_from(*no_past(spark))
    assert titles(state.advance(crawl(spark, (0, "ab")), "one")) == ["a", "b"]
    # A run that is started again gives what it gave, whatever has been captured since.
    assert titles(state.advance(crawl(spark, (0, "xyz")), "one")) == ["a", "b"]
    assert titles(state.advance(crawl(spark, (0, "bcd")), "two")) == ["c", "d"]
    assert sorted(r["batch_id"] for r in state.seen().collect()) == [1, 1, 2, 2]
    assert [r["total_jobs_scraped"] for r in state.history().orderBy("timestamp").collect()] == ["2", "3"]
    lines = [line for f in Path(tmp_path).glob("history/*/*.csv") for line in f.read_text().splitlines()]
    assert sum(line.startswith("site_url,") for line in lines) == 1
    state.empty_seen()
    assert titles(state.advance(crawl(spark, (0, "ab")), "three")) == ["a", "b"]
    assert state.history().count() == 3 and state.seen().count() == 2


def test_a_run_that_stops_before_its_end_leaves_nothing(spark, tmp_path, monkeypatch):
    state = CrawlState(spark, str(tmp_path)).start_from(*no_past(spark))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(RunLog, "enter", stop)
        state.advance(crawl(spark, (0, "ab")), "one")
    assert state.seen().count() == state.history().count() == 0
    assert titles(CrawlState(spark, str(tmp_path)).advance(crawl(spark, (0, "ab")), "one")) == ["a", "b"]
    assert state.seen().count() == 2 and state.history().count() == 1


@pytest.fixture()
def folder(spark, tmp_path):
    """Input tables of a site whose listing changes on the 7th, the 11th and the 20th; c was seen before the first run."""
    caps = captured((0, "abc"), (6, "bcd"), (10, "ad"), (19, "ae")).frame(spark)
    past = spark.range(1).select(fingerprint(F.lit("c"), F.lit("L"), F.lit(SITE)).alias("fingerprint"))
    tables = {
        "captures": caps, "site_list": site_lines(spark, [SITE]),
        "seen_fingerprints": past.selectExpr("fingerprint", "6L as batch_id", "timestamp'2026-08-01' as added_at"),
        "stats_history": spark.createDataFrame([(SITE, "2026-08-01T00:00:00", "success", "1", "x", "")], STATS_SCHEMA)}
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_scheduled_runs_go_on_where_they_stopped(spark, folder, tmp_path):
    expected = [(1, "a"), (1, "b"), (2, "d"), (4, "e")]
    state = str(tmp_path / "state")
    first = jobs.successive_crawl_runs(spark, folder, state)
    assert sorted((r["run"], r["title"]) for r in first.collect()) == expected
    history = CrawlState(spark, state).history()
    assert history.count() == 5
    again = jobs.successive_crawl_runs(spark, folder, state)
    assert sorted((r["run"], r["title"]) for r in again.collect()) == expected and history.count() == 5
    assert jobs.incremental_crawl_run(spark, folder, "later", state).count() == 0
    assert max(r["batch_id"] for r in CrawlState(spark, state).seen().collect()) == 10


def test_runs_at_several_moments_share_parsed_captures(spark, folder):
    run = CrawlRun(spark.read.parquet(f"{folder}/site_list.parquet"), spark.read.parquet(f"{folder}/captures.parquet"))
    early, late = run.at(dt.datetime(2026, 9, 5), None)
    assert 0 < early.parsed.count() == early.captures.count() < late.parsed.count() == run.captures.count()
    assert sorted(early.parsed.inputFiles()) == sorted(late.parsed.inputFiles())


def test_a_published_feed_is_brought_up_to_date(spark, folder, tmp_path):
    published = str(tmp_path / "published")
    changes = jobs.publish_feed_changes(spark, folder, published, dt.datetime(2026, 9, 8))
    assert sorted((r["title"], r["change"]) for r in changes.collect()) == [
        ("a", "insert"), ("b", "delete"), ("c", "delete"), ("d", "delete"), ("e", "insert")]
    assert titles(PublishedFeed(spark, published).read()) == ["a", "e"]
    assert jobs.publish_feed_changes(spark, folder, published).count() == 0


def test_changes_name_the_fields_and_rewrite_only_their_buckets(spark, tmp_path):
    def feed(**rows):
        return spark.createDataFrame(
            [("s", key, title, None, None, None, "", None, f"{key}0") for key, title in rows.items()],
            "source_site string, job_id string, title string, location string, apply_url string, description_html string, "
            "description_text string, date_posted date, fingerprint string")

    old, new = feed(a="one", b="two", c="three", d=None), feed(a="one", b="2", d="four", e="five")
    changes = feed_changes(old, new)
    assert sorted((r["fingerprint"], r["change"], r["changed_fields"], r["title"]) for r in changes.collect()) == [
        ("b0", "update", ["title"], "2"), ("c0", "delete", None, "three"), ("d0", "update", ["title"], "four"),
        ("e0", "insert", None, "five")]
    table = PublishedFeed(spark, str(tmp_path), digits=1)
    table.publish(old)
    for change_id in ("first change", "first change", "the same again"):
        table.apply(changes, change_id)
        assert sorted(table.read().select(*FEED_COLUMNS).collect(), key=str) == sorted(new.select(*FEED_COLUMNS).collect(), key=str)
    parts = {r["fingerprint"]: r["part"] for r in table.read().collect()}
    assert parts["a0"] != parts["b0"] == parts["e0"]


def test_changes_are_not_broadcast(spark, tmp_path, capsys):
    row = ("s", "1", "one", None, None, None, "", None, "a0")
    feed = spark.createDataFrame([row, (*row[:-1], "a1")], (
        "source_site string, job_id string, title string, location string, apply_url string, description_html string, "
        "description_text string, date_posted date, fingerprint string"))
    table = PublishedFeed(spark, str(tmp_path), digits=1)
    table.publish(feed)
    changes = materialize(feed_changes(table.read(), feed.where("fingerprint = 'a0'")))
    unchanged = table.unchanged(changes, ["a"])
    assert [r["fingerprint"] for r in unchanged.collect()] == ["a0"]
    capsys.readouterr()
    unchanged.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
