"""Small capture tables built in tests. All sites, pages and bodies here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from jobloom.streaming.captures import CAPTURE_SCHEMA

T0 = dt.datetime(2026, 9, 1, 0, 0, 0)


def request_key(stage: str, method: str, url: str, params: dict[str, str]) -> str:
    text = json.dumps([stage, method, url, dict(sorted(params.items()))], separators=(",", ":"), ensure_ascii=False)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


class Captures:
    """Collects capture rows; each add() is one stored response."""

    def __init__(self):
        self.rows = []

    def add(self, stage, method, url, params=None, status=200, content_type="application/json", body=None,
            minutes=0, arrived_minutes=None):
        params = {k: str(v) for k, v in (params or {}).items()}
        if body is not None and not isinstance(body, str):
            body = json.dumps(body)
        fetched = T0 + dt.timedelta(minutes=minutes + len(self.rows) * 0.001)
        arrived = fetched + dt.timedelta(minutes=arrived_minutes or 1)
        self.rows.append((len(self.rows), request_key(stage, method, url, params), stage, method, url, params,
                          status, content_type if status is not None else None,
                          body if status is not None else None, fetched, arrived))
        return self

    def probe(self, site, path, body, method="POST", status=200, content_type="application/json"):
        params = {"page": "1", "pageSize": "10"} if method == "POST" else {}
        origin = "/".join(site.split("/")[:3])
        return self.add("probe", method, origin + path, params, status, content_type, body)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, CAPTURE_SCHEMA)


def site_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no long, line string")
