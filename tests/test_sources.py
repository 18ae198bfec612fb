"""Site-list text files, the feed sink and the statistics CSV sink."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from jobloom.plans.run import read_feed
from jobloom.rules import CANONICAL_COLUMNS
from jobloom.sources.site_list import read_site_list, read_text_site_list, rejected_site_lines
from jobloom.sources.sinks import append_stats_csv, write_jobs
from jobloom.sources.stats_history import STATS_COLUMNS, read_stats_csv


def test_site_list_text_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "sites.txt")
    # Made-up site list with the usual dirt: comments, blanks, spaces, bad schemes, repeats.
    lines = ["# sites", "https://a.example", "  https://b.example/careers  # main", "", "HTTPS://c.example",
             "d.example", "https://a.example", "\thttps://e.example/\r"]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    text = read_text_site_list(spark, path)
    sites = [(r.site_ord, r.site_url) for r in read_site_list(text).orderBy("site_ord").collect()]
    assert sites == [(1, "https://a.example"), (2, "https://b.example/careers  # main"), (6, "https://a.example"),
                     (7, "https://e.example/")]
    reasons = {r.line_no: r.reason for r in rejected_site_lines(text).collect()}
    assert reasons == {0: "comment", 3: "blank", 4: "bad_scheme", 5: "bad_scheme"}


def test_feed_sink_keeps_nulls_and_skips_empty_runs(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "feed")
    rows = [("https://s.example", None, "Ingénieur", None, None, None, "", None)]
    schema = ", ".join(f"{c} string" for c in CANONICAL_COLUMNS[:-1]) + ", date_posted date"
    feed = spark.createDataFrame(rows, schema)
    assert write_jobs(feed, path)
    text = ""
    for name in sorted(os.listdir(path)):
        if name.endswith(".json"):
            with open(os.path.join(path, name), encoding="utf-8") as f:
                text += f.read()
    assert '"job_id":null' in text and "Ingénieur" in text
    assert not write_jobs(feed.where(F.lit(False)), path)
    assert read_feed(spark, path).count() == 1


def test_stats_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "stats")
    # Made-up statistics rows with commas, quotes, line breaks and outer spaces.
    rows = [("https://a.example", "2026-06-01T00:00:00.000001", "failure", "0", "",
             'Timeout, "read"\nline 2 '), ("https://b.example", "2026-06-01T00:00:01.000000", "success", "5",
                                          "https://b.example/api/jobs", "")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in STATS_COLUMNS))
    append_stats_csv(df, path)
    append_stats_csv(df, path)
    back = read_stats_csv(spark, path).select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in STATS_COLUMNS])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows * 2)
