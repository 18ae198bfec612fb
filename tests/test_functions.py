"""Column functions: dates, URLs, JSON values, stripping and fingerprints."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobloom.functions import json as J
from jobloom.functions.dates import parse_posting_date
from jobloom.functions.hashing import fingerprint
from jobloom.functions.text import fold_key, py_strip
from jobloom.functions.urls import request_key, resolve_against_site, site_from_url

AS_OF = dt.date(2024, 3, 1)


def one_column(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


DATE_CASES = [
    ("2024-01-15", dt.date(2024, 1, 15)),
    ("2024-01-15T10:00:00.12Z", dt.date(2024, 1, 15)),
    ("2024-01-15t10:00:00", dt.date(2024, 1, 15)),
    ("2024-1-5 7:08:09", dt.date(2024, 1, 5)),
    ("Jan 15, 2024", dt.date(2024, 1, 15)),
    ("January   15,  2024", dt.date(2024, 1, 15)),
    ("15 January 2024", dt.date(2024, 1, 15)),
    ("15 jan 2024", dt.date(2024, 1, 15)),
    ("2024/1/15", dt.date(2024, 1, 15)),
    ("15-01-2024", dt.date(2024, 1, 15)),
    ("1705276800", dt.date(2024, 1, 15)),
    ("  2024-01-15 ", dt.date(2024, 1, 15)),
    ("01/05/2024", dt.date(2024, 1, 5)),
    ("13/05/2024", dt.date(2024, 5, 13)),
    ("20240115", dt.date(1970, 8, 23)),
    ("2 days ago", dt.date(2024, 2, 28)),
    ("2 Weeks ago", dt.date(2024, 2, 16)),
    ("1 month ago", dt.date(2024, 1, 31)),
    ("1 year ago", dt.date(2023, 3, 2)),
    ("3days ago and more", dt.date(2024, 2, 27)),
    ("2024-01-15T10:00:00+02:00", None),
    ("2024-02-30", None),
    ("1/5/24", None),
    ("1705276800000", None),
    ("Posted 2 days ago", None),
    ("30+ days ago", None),
    ("yesterday", None),
    ("inf", None),
    ("1e30", None),
    ("nan", None),
    ("2024-001-15", None),
    ("001/5/2024", None),
    ("2024-01-15T25:00:00", None),
    ("", None),
    (None, None),
    ("99999999999 days ago", None),
]


def test_parse_posting_date_table(spark):
    got = one_column(spark, [c[0] for c in DATE_CASES], lambda c: parse_posting_date(c, AS_OF))
    assert got == [c[1] for c in DATE_CASES]


def _python_formats(s: str):
    """The calendar formats as Python's strptime reads them (case folded, spaces as runs)."""
    formats = ["%Y-%m-%d", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y", "%d/%m/%Y", "%d-%m-%Y",
               "%Y/%m/%d"]
    for f in formats:
        try:
            return dt.datetime.strptime(s, f).date()
        except ValueError:
            continue
    return None


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["-", "/"]),
       st.booleans())
def test_numeric_dates_agree_with_strptime(spark, y, m, d, sep, year_first):
    s = f"{y:04d}{sep}{m}{sep}{d}" if year_first else f"{m}{sep}{d}{sep}{y:04d}"
    if sep == "-" and not year_first:
        s = f"{d}-{m}-{y:04d}"
    got = one_column(spark, [s], lambda c: parse_posting_date(c, AS_OF))[0]
    assert got == _python_formats(s)


RESOLVE_BASE = "https://e.example.com/careers"
RESOLVE_CASES = [
    ("/a/1", "https://e.example.com/careers/a/1"),
    ("apply/7", "https://e.example.com/careers/apply/7"),
    ("//cdn/x", "https://e.example.com/careers/cdn/x"),
    ("../x", "https://e.example.com/x"),
    ("a/./b/../c", "https://e.example.com/careers/a/c"),
    ("https://other.example/x", "https://other.example/x"),
    ("http://other.example/x", "http://other.example/x"),
    ("mailto:jobs@e.example.com", "mailto:jobs@e.example.com"),
    ("?page=2", "https://e.example.com/careers/?page=2"),
    ("#top", "https://e.example.com/careers/#top"),
    ("", None),
    (None, None),
]


def test_resolve_against_site_table(spark):
    df = spark.createDataFrame([(c[0], RESOLVE_BASE) for c in RESOLVE_CASES], "u string, site string")
    got = [r[0] for r in df.select(resolve_against_site(F.col("u"), F.col("site"))).collect()]
    assert got == [c[1] for c in RESOLVE_CASES]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", ".", "..", "x y", "q?z=1", "f#g"]), min_size=1, max_size=5),
       st.sampled_from(["https://h.example", "https://h.example/careers", "https://h.example/en/careers/"]))
def test_resolution_matches_urljoin(spark, parts, site):
    ref = "/".join(parts)
    base = site.rstrip("/") + "/"
    want = urljoin(base, ref.lstrip("/"))
    got = one_column(spark, [ref], lambda c: resolve_against_site(c, F.lit(site)))[0]
    assert got == want


def test_site_from_url(spark):
    cases = [
        ("//h.example.com:81/a", "https://h.example.com:81"),
        ("HTTP://User@H.example/x", "http://User@H.example"),
        ("/a", None),
        ("h.example/a", None),
        ("https://h.example?x", "https://h.example"),
    ]
    assert one_column(spark, [c[0] for c in cases], site_from_url) == [c[1] for c in cases]


def python_request_key(stage, method, url, params):
    text = json.dumps([stage, method, url, dict(sorted(params.items()))], separators=(",", ":"), ensure_ascii=False)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_request_key_matches_python(spark):
    rows = [
        ("list", "GET", "https://a.example/api/jobs", {"pageSize": "50", "page": "1"}),
        ("probe", "POST", "https://ä.example/services/JobSearch", {"page": "1", "pageSize": "10"}),
        ("detail", "GET", 'https://a.example/job/"q"\\x', {}),
    ]
    df = spark.createDataFrame(rows, "stage string, method string, url string, params map<string,string>")
    got = [r[0] for r in df.select(request_key(F.col("stage"), F.col("method"), F.col("url"), F.col("params"))).collect()]
    assert got == [python_request_key(*r) for r in rows]


def test_fingerprint_of_sample_record(spark):
    df = spark.createDataFrame([("Software Engineer", "San Francisco, CA", "https://careers.example.com")],
                               "t string, l string, s string")
    got = df.select(fingerprint(F.col("t"), F.col("l"), F.col("s"))).first()[0]
    assert got == "ecb01a56bd752bf17c2d5d54be8c57f50f72a0fb14270843b064001452b0d278"


def test_fingerprint_folds_case_and_outer_space(spark):
    rows = [("  Data  Engineer ", "BERLIN", "https://s.example"), ("data  engineer", "berlin ", "https://s.example"),
            ("data  engineer", "berlin", "https://s.example/"), (None, None, "https://s.example"), ("", "", "https://s.example")]
    df = spark.createDataFrame(rows, "t string, l string, s string")
    got = [r[0] for r in df.select(fingerprint(F.col("t"), F.col("l"), F.col("s"))).collect()]
    assert got[0] == got[1]
    assert got[1] != got[2]
    assert got[3] == got[4]
    want = hashlib.sha256("data  engineer|berlin|https://s.example".encode()).hexdigest()
    assert got[0] == want


def test_py_strip_matches_python(spark):
    values = [" a ", "　b ", "\x1cc\x1f", "​d​", "\te\n", ""]
    assert one_column(spark, values, py_strip) == [v.strip() for v in values]


def test_fold_key_lowercases_final_sigma_and_dotted_i(spark):
    values = ["ΟΔΟΣ", "İstanbul", None]
    assert one_column(spark, values, fold_key) == ["οδος", "i̇stanbul", ""]


TRUTHY = {
    '"x"': True, '"0"': True, '"false"': True, "1": True, "[0]": True, '{"a":null}': True, "true": True,
    "0": False, "0.0": False, "-0": False, "false": False, '""': False, "[]": False, "{}": False, "null": False,
}


def test_truthiness(spark):
    texts = list(TRUTHY)
    got = one_column(spark, texts, lambda c: J.is_truthy(F.parse_json(c)))
    assert got == [TRUTHY[t] for t in texts]


def test_parse_json_strict_rejects_trailing_text(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} {"b":2}', '{"a":1}]', '[1] [2]', '1 2', '"s"', '{"a":"}{"}',
             "NaN", "{'a':1}", '{"a":[1,{"b":"]"}]}', "[1,2", ""]
    got = one_column(spark, texts, lambda c: J.parse_json_strict(c).isNotNull())
    want = []
    for t in texts:
        try:
            json.loads(t, parse_constant=lambda _: (_ for _ in ()).throw(ValueError()))
            want.append(True)
        except (ValueError, TypeError):
            want.append(False)
    assert got == want


def test_first_alias_rules(spark):
    df = spark.createDataFrame([('{"id":0,"jobId":"7","a":null,"b":""}',)], "v string")
    doc = F.parse_json(F.col("v"))
    row = df.select(
        J.as_text(J.first_non_null(doc, ["a", "id", "jobId"])).alias("non_null"),
        J.as_text(J.first_truthy(doc, ["a", "id", "b", "jobId"])).alias("truthy"),
    ).first()
    assert row["non_null"] == "0"
    assert row["truthy"] == "7"


@pytest.mark.parametrize("value,text", [('{"b":1,"a":[true,null]}', '{"a":[true,null],"b":1}'), ('"x y"', "x y"),
                                        ("12", "12")])
def test_as_text(spark, value, text):
    assert one_column(spark, [value], lambda c: J.as_text(F.parse_json(c)))[0] == text


_PIECES = ["<p>", "</p>", "<b>", "</b>", "<br/>", "<div class=\"a b\">", "</div>", " ", "\n", " ", "x", "yz",
           "&amp;", "<!-- c -->", "<script>s</script>", "<", ">", "<p title='a>b'>", "Ωμέγα"]


@settings(max_examples=80, deadline=None)
@given(st.lists(st.sampled_from(_PIECES), min_size=1, max_size=12))
def test_description_text_agrees_with_html_parser(spark, pieces):
    from jobloom.functions.markup import html_to_text
    from jobloom.operators.normalize import description_text

    html = "".join(pieces)
    assert one_column(spark, [html], description_text)[0] == html_to_text(html)
