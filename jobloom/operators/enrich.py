"""Detail enrichment: find each job's detail page and read its description and apply link.

Each job has up to 14 ranked candidate requests. Winners are chosen on narrow
rows only (job position, rank, request_key joined to each response's kind and
truthiness); bodies are read afterwards, once per distinct winning page, and
HTML pages are parsed once each in an Arrow-batched UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions import json as J
from jobloom.functions.markup import detail_fields_udf
from jobloom.functions.text import has_markup
from jobloom.functions.urls import request_key, resolve_against_site
from jobloom.rules import (
    APPLY_URL_KEYS, DESCRIPTION_KEYS, DETAIL_API_PATTERN_COUNT, DETAIL_ID_KEYS,
    DETAIL_PATTERNS, DETAIL_URL_KEYS,
)
from jobloom.session import for_large_join
from jobloom.sources.captures import detail_bodies

JOB_KEY = ["site_ord", "page_ord", "item_ord"]

def detail_lookup_keys(listings: DataFrame) -> DataFrame:
    """(job position, site_url, detail_id, detail_url) of every listed job.

    detail_id is the first truthy id key as text; detail_url the first
    truthy URL key, kept only when it is a string.
    """
    raw = F.col("raw")
    url = J.first_truthy(raw, DETAIL_URL_KEYS)
    return listings.select(
        *JOB_KEY, "site_url",
        J.as_text(J.first_truthy(raw, DETAIL_ID_KEYS)).alias("detail_id"),
        F.when(J.is_string(url), J.as_text(url)).alias("detail_url"),
    )


def detail_request_candidates(listings: DataFrame) -> DataFrame:
    """Ranked detail requests per job: own URL (0), ten id patterns (1-10), three API calls (11-13)."""
    keys = detail_lookup_keys(listings)
    did = F.col("detail_id")
    candidates = [F.struct(F.lit(0).alias("rank"), F.lit("detail").alias("stage"), F.col("detail_url").alias("u"))]
    for i, pattern in enumerate(DETAIL_PATTERNS, start=1):
        candidates.append(F.struct(F.lit(i).alias("rank"), F.lit("detail").alias("stage"),
                                   F.concat(F.lit(pattern), did).alias("u")))
    first_api = len(DETAIL_PATTERNS) - DETAIL_API_PATTERN_COUNT
    for j, pattern in enumerate(DETAIL_PATTERNS[first_api:], start=len(DETAIL_PATTERNS) + 1):
        candidates.append(F.struct(F.lit(j).alias("rank"), F.lit("detail_api").alias("stage"),
                                   F.concat(F.lit(pattern), did).alias("u")))
    exploded = keys.select(*JOB_KEY, "site_url", F.explode(F.array(*candidates)).alias("c")).where(
        F.col("c.u").isNotNull()
    )
    url = resolve_against_site(F.col("c.u"), F.col("site_url"))
    empty = F.create_map().cast("map<string,string>")
    key = request_key(F.col("stage"), F.lit("GET"), F.col("url"), empty)
    # No key is null. Said so, joins don't compute all of them once more to leave out nulls.
    return exploded.select(
        *JOB_KEY,
        F.col("c.rank").cast("int").alias("rank"),
        F.col("c.stage").alias("stage"),
        url.alias("url"),
    ).withColumn("request_key", F.coalesce(key, F.lit("")))


def usable_details(responses: DataFrame) -> DataFrame:
    """(request_key, kind) of detail responses that can win: any HTML, or truthy JSON."""
    d = responses.where(F.col("stage").isin("detail", "detail_api"))
    return for_large_join(d.where(F.col("usable")).select("request_key", "kind"))


def winning_detail_captures(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Per job, the lowest-ranked candidate with a usable response; later ranks are not consulted."""
    hits = candidates.select(*JOB_KEY, "rank", "request_key").join(usable_details(responses), "request_key")
    return hits.groupBy(*JOB_KEY).agg(
        F.min_by(F.struct("rank", "request_key", "kind"), F.col("rank")).alias("w")
    ).select(*JOB_KEY, "w.rank", "w.request_key", "w.kind")


def description_from_json(doc: Column) -> Column:
    """First truthy description key, then the same inside nested 'data' objects, however deep, as text.

    The search goes on while there is a 'data' object left; how many there may
    be is counted in the document itself. Most documents end at the top level.
    """
    levels = F.regexp_count(F.to_json(doc), F.lit(r'"data":\{'))
    start = F.struct(J.first_truthy(doc, DESCRIPTION_KEYS).alias("found"), J.vget(doc, "data").alias("rest"))

    def deeper(at: Column, _: Column) -> Column:
        step = F.struct(J.first_truthy(at["rest"], DESCRIPTION_KEYS).alias("found"), J.vget(at["rest"], "data").alias("rest"))
        return F.when(at["found"].isNull() & at["rest"].isNotNull(), step).otherwise(at)

    nested = F.aggregate(F.sequence(F.lit(1), levels), start, deeper, lambda at: J.as_text(at["found"]))
    return F.coalesce(J.as_text(start["found"]), F.when(levels > 0, nested))


def apply_url_from_json(doc: Column) -> Column:
    """The first truthy top-level apply key, when it is a string; unresolved."""
    v = J.first_truthy(doc, APPLY_URL_KEYS)
    return F.when(J.is_string(v), J.as_text(v))


def _sites_of(listings: DataFrame) -> DataFrame:
    return for_large_join(listings.select(*JOB_KEY, "site_url"))


def _winning_pages(winners: DataFrame, responses: DataFrame, kind: str, captures: DataFrame | None) -> DataFrame:
    """(request_key, body, doc, is_object) of each distinct winning page of one kind.

    With captures given, responses hold no detail bodies and the winners'
    bodies are read from the capture table by capture_id.
    """
    keys = winners.where(F.col("kind") == kind).select("request_key").distinct()
    if captures is None:
        return responses.join(keys, "request_key").select("request_key", "body", "doc", "is_object")
    ids = for_large_join(responses.select("request_key", "capture_id")).join(keys, "request_key")
    return for_large_join(ids).join(detail_bodies(captures, ids), "capture_id").select("request_key", "body", "doc", "is_object")


def json_detail_fields(winners: DataFrame, responses: DataFrame, listings: DataFrame,
                       captures: DataFrame | None = None) -> DataFrame:
    """(job position, description, apply_url) of jobs whose winner is a JSON document."""
    docs = _winning_pages(winners, responses, "json", captures).select(
        "request_key",
        F.when(F.col("is_object"), description_from_json(F.col("doc"))).alias("description"),
        F.when(F.col("is_object"), apply_url_from_json(F.col("doc"))).alias("apply_raw"),
    )
    jobs = winners.where(F.col("kind") == "json").join(_sites_of(listings), JOB_KEY)
    return for_large_join(jobs).join(docs, "request_key").select(
        *JOB_KEY, "description", resolve_against_site(F.col("apply_raw"), F.col("site_url")).alias("apply_url")
    )


def detail_fields(winners: DataFrame, responses: DataFrame, listings: DataFrame, captures: DataFrame) -> DataFrame:
    """(job position, description, apply_url) of all jobs with a winner, JSON or HTML; its bodies are read once."""
    kinds = winners.select("request_key", "kind").distinct()
    ids = for_large_join(responses.select("request_key", "capture_id")).join(kinds, "request_key")
    pages = for_large_join(ids).join(detail_bodies(captures, ids), "capture_id")
    html, is_json = F.col("kind") == "html", (F.col("kind") == "json") & F.col("is_object")
    parsed = pages.select("request_key", "doc", html.alias("html"), is_json.alias("json"),
                          detail_fields_udf(F.when(html, F.col("body"))).alias("f"))
    bare = F.coalesce(F.schema_of_variant("doc") == "STRING", F.lit(False))
    fields = parsed.select(
        "request_key",
        F.when(F.col("json"), description_from_json(F.col("doc"))).when(F.col("html") & ~bare, F.col("f.description"))
        .alias("description"),
        F.when(F.col("json"), apply_url_from_json(F.col("doc"))).when(F.col("html"), F.col("f.apply_href")).alias("link"))
    jobs = winners.select(*JOB_KEY, "request_key").join(_sites_of(listings), JOB_KEY)
    return for_large_join(jobs).join(fields, "request_key").select(
        *JOB_KEY, "description", resolve_against_site(F.col("link"), F.col("site_url")).alias("apply_url"))


def html_detail_pages(winners: DataFrame, responses: DataFrame, captures: DataFrame | None = None) -> DataFrame:
    """(request_key, description, apply_href) of each distinct winning HTML page, parsed once."""
    pages = _winning_pages(winners, responses, "html", captures)
    bare_string = F.coalesce(F.schema_of_variant(J.parse_json_strict(F.col("body"))) == "STRING", F.lit(False))
    parsed = pages.select("request_key", bare_string.alias("bare"), detail_fields_udf(F.col("body")).alias("f"))
    return parsed.select(
        "request_key",
        F.when(~F.col("bare"), F.col("f.description")).alias("description"),
        F.col("f.apply_href").alias("apply_href"),
    )


def html_detail_fields(winners: DataFrame, responses: DataFrame, listings: DataFrame,
                       captures: DataFrame | None = None) -> DataFrame:
    """(job position, description, apply_url) of jobs whose winner is an HTML page."""
    pages = html_detail_pages(winners, responses, captures)
    jobs = winners.where(F.col("kind") == "html").join(_sites_of(listings), JOB_KEY)
    return for_large_join(jobs).join(pages, "request_key").select(
        *JOB_KEY, "description",
        resolve_against_site(F.col("apply_href"), F.col("site_url")).alias("apply_url"),
    )


def enrich_postings(listings: DataFrame, details: DataFrame | None) -> DataFrame:
    """Every listed job with its detail description and application URL; never drops a job.

    details holds (job position, description, apply_url) of jobs with a
    winning detail capture, or is None when enrichment is off.
    """
    base = listings.select(*JOB_KEY, "site_url", "item", "raw")
    if details is None:
        out = base.select("*", F.lit(None).cast("string").alias("full_description"),
                          F.lit(None).cast("string").alias("application_url"))
    else:
        d = details.select(
            *JOB_KEY,
            F.when(F.col("description") != "", F.col("description")).alias("full_description"),
            F.when(F.col("apply_url") != "", F.col("apply_url")).alias("application_url"),
        )
        out = base.join(for_large_join(d), JOB_KEY, "left")
    return out.withColumn(
        "description_is_html",
        F.when(F.col("full_description").isNotNull(), has_markup(F.col("full_description"))),
    )


def detail_coverage_by_site(listings: DataFrame, winners: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per site: jobs, jobs with a winner, with a description, with an apply URL, and the HTML share."""
    w = for_large_join(winners.select(*JOB_KEY, F.col("kind").alias("win_kind")))
    e = for_large_join(enriched.select(*JOB_KEY, "full_description", "application_url"))
    per_job = listings.select(*JOB_KEY, "site_url").join(w, JOB_KEY, "left").join(e, JOB_KEY, "left")
    agg = per_job.groupBy("site_ord", "site_url").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count("win_kind").alias("with_winner"),
        F.count("full_description").alias("with_description"),
        F.count("application_url").alias("with_apply_url"),
        F.count_if(F.col("win_kind") == "html").alias("_html"),
    )
    return agg.select(
        "site_ord", "site_url", "jobs", "with_winner", "with_description", "with_apply_url",
        F.when(F.col("with_winner") > 0, F.col("_html") / F.col("with_winner")).alias("html_share"),
    )
