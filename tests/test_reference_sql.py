"""Jobs with reference SQL agree with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from jobloom import jobs
from jobloom.operators import stats
from jobloom.sources import captures, site_list, stats_history

CASES = {
    "read_site_list": site_list.READ_SITE_LIST_SQL,
    "rejected_site_lines": site_list.REJECTED_SITE_LINES_SQL,
    "duplicate_site_lines": site_list.DUPLICATE_SITE_LINES_SQL,
    "latest_captures": captures.LATEST_CAPTURES_SQL,
    "capture_status_summary": captures.CAPTURE_STATUS_SUMMARY_SQL,
    "late_arrivals": captures.LATE_ARRIVALS_SQL,
    "load_stats_history": stats_history.LOAD_STATS_HISTORY_SQL,
    "site_success_history": stats.SITE_SUCCESS_HISTORY_SQL,
    "latest_site_status": stats.LATEST_SITE_STATUS_SQL,
    "error_message_summary": stats.ERROR_MESSAGE_SUMMARY_SQL,
    "failing_sites": stats.FAILING_SITES_SQL,
    "job_count_drops": stats.JOB_COUNT_DROPS_SQL,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("site_list", "captures", "stats_history", "seen_fingerprints"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    got = getattr(jobs, name)(spark, path).collect()
    want = duck(path, CASES[name])
    assert _rows(got) == _rows(want)
