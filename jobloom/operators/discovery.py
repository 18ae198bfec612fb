"""Endpoint discovery: landing-page hints, probe planning and endpoint detection.

A site's listing endpoint is found by probing six well-known templates at the
site's origin. Inline scripts of the landing page may hint at the endpoint or
the page size; hints reorder the probes. The first probe (by rank) that
answers with a JSON object holding job-like keys becomes the site's endpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions import json as J
from jobloom.functions.text import inline_scripts
from jobloom.functions.urls import origin, request_key, strip_trailing_slashes
from jobloom.rules import (
    DEFAULT_VENDOR, ENDPOINT_TEMPLATES, JOB_FIELD_MAX_DEPTH, JOB_INDICATORS, PROBE_PAGE_SIZE,
)

_CONFIG_ENDPOINT_KEYS = ("api", "apiUrl", "apiEndpoint", "baseUrl", "endpoint")
_CONFIG_SIZE_KEYS = ("pageSize", "page_size", "itemsPerPage", "limit")
_SCAN_ENDPOINT_KEYS = ("apiEndpoint", "apiUrl", "baseUrl", "endpoint")
_SCAN_SIZE_KEYS = ("pageSize", "page_size", "itemsPerPage")
_FALLBACK_ENDPOINT_KEYS = ("apiEndpoint", "apiUrl", "endpoint")
_ASSIGN = r"\s*[:=]\s*"
_QUOTED = r"""["']([^"']+)["']"""


def landing_scripts(responses: DataFrame) -> DataFrame:
    """(url, script_ord, script): non-empty inline scripts of usable landing pages."""
    pages = responses.where((F.col("stage") == "landing") & (F.col("kind") == "html"))
    return pages.select(
        "url", F.posexplode(inline_scripts(F.col("body"))).alias("script_ord", "script")
    ).select("url", F.col("script_ord").cast("int"), "script")


def assignment_names(vendor: str = DEFAULT_VENDOR) -> list[str]:
    """Regexes of the six configuration-object names, in priority order."""
    t = vendor
    return [
        rf"window\.__{t}_CONFIG__",
        rf"window\.{t}Config",
        rf"var\s+{t}Config",
        rf"const {t}Config",
        rf"{t}_CONFIG",
        rf"{t}\.config",
    ]


def _page_size_value(v: Column) -> Column:
    """A hinted page size: an integer, a boolean (1/0) or integer text; else null."""
    kind = F.schema_of_variant(v)
    text = J.as_text(v)
    return (
        F.when(kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"), text.try_cast("long"))
        .when(kind == "BOOLEAN", F.when(text == "true", F.lit(1)).otherwise(F.lit(0)).cast("long"))
        .when(kind == "STRING", F.when(text.rlike(r"(?U)^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("long")))
    )


def _with_config_matches(scripts: DataFrame, vendor: str) -> DataFrame:
    """Adds configs: array<struct<pattern_ord, parsed, endpoints, page_size>> of the names matched.

    The assigned run and its parse are columns of their own, so each is
    computed once per name and script.
    """
    names = assignment_names(vendor)
    patterns = [r"(?iU)" + name + r"\s*=\s*(\{[^;]*\})" for name in names]
    script = F.col("script")
    staged = scripts.select(
        "*",
        *[F.regexp_extract(script, p, 1).alias(f"_run{i}") for i, p in enumerate(patterns)],
        *[script.rlike(p).alias(f"_hit{i}") for i, p in enumerate(patterns)],
    )
    staged = staged.select("*", *[J.parse_json_strict(F.col(f"_run{i}")).alias(f"_doc{i}") for i in range(len(names))])
    rows = []
    for i in range(len(names)):
        doc = F.col(f"_doc{i}")
        parsed = doc.isNotNull()
        endpoints = F.filter(
            F.array(*[F.when(J.is_string(J.vget(doc, k)), J.as_text(J.vget(doc, k))) for k in _CONFIG_ENDPOINT_KEYS]),
            lambda x: x.isNotNull(),
        )
        size = F.coalesce(*[_page_size_value(J.vget(doc, k)) for k in reversed(_CONFIG_SIZE_KEYS)])
        rows.append(F.when(F.col(f"_hit{i}"), F.struct(
            F.lit(i + 1).alias("pattern_ord"), parsed.alias("parsed"),
            F.when(parsed, endpoints).alias("endpoints"), F.when(parsed, size).alias("page_size"),
        )))
    temp = [f"_{k}{i}" for i in range(len(names)) for k in ("run", "hit", "doc")]
    return staged.withColumn("configs", F.filter(F.array(*rows), lambda r: r.isNotNull())).drop(*temp)


def _key_pattern(keys) -> str:
    return r"(?iU)(?:" + "|".join(keys) + r")" + _ASSIGN


def script_hints(scripts: DataFrame, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Every hint of every script in one pass: configuration objects and loose scans.

    configs: the assignment names that match, in pattern order, each with
    parsed (the assigned run is a JSON object), endpoints (string values of
    the endpoint keys, in order) and page_size (the last size key with an
    integer value). scan_*: every quoted endpoint per key in key order and
    the page size of the last size key that matches. fallback_*: the same
    scan with one combined pattern, used when a configuration does not parse.
    """
    script = F.col("script")
    scan_endpoints = F.concat(*[
        F.regexp_extract_all(script, F.lit(_key_pattern([k]) + _QUOTED), F.lit(1)) for k in _SCAN_ENDPOINT_KEYS
    ])
    scan_size = F.coalesce(*[
        F.nullif(F.regexp_extract(script, _key_pattern([k]) + r"([0-9]+)", 1), F.lit("")).try_cast("long")
        for k in reversed(_SCAN_SIZE_KEYS)
    ])
    fallback_endpoints = F.regexp_extract_all(script, F.lit(_key_pattern(_FALLBACK_ENDPOINT_KEYS) + _QUOTED), F.lit(1))
    fallback_size = F.nullif(
        F.regexp_extract(script, _key_pattern(_SCAN_SIZE_KEYS) + r"([0-9]+)", 1), F.lit("")
    ).try_cast("long")
    return _with_config_matches(scripts, vendor).select(
        "url", "script_ord", "configs",
        scan_endpoints.alias("scan_endpoints"),
        scan_size.alias("scan_page_size"),
        fallback_endpoints.alias("fallback_endpoints"),
        fallback_size.alias("fallback_page_size"),
    )


def config_assignment_hints(scripts: DataFrame, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """One row per (script, configuration name) that matches, with its endpoint and page-size hints."""
    return script_hints(scripts, vendor).select("url", "script_ord", F.explode("configs").alias("c")).select(
        "url", "script_ord", F.col("c.pattern_ord").cast("int").alias("pattern_ord"),
        "c.parsed", "c.endpoints", "c.page_size",
    )


def script_pattern_hints(scripts: DataFrame) -> DataFrame:
    """Loose regex scans of each script for endpoint strings and page sizes."""
    return script_hints(scripts).drop("configs")


def site_config_hints(scripts: DataFrame, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """One (url, endpoints, page_size) per landing page: the hints of its scripts folded in order.

    Per script, first its configuration objects by pattern: a parsed object
    replaces the endpoints if it has any and always replaces the page size;
    an unparsed one appends the script's fallback endpoints and sets the
    fallback size if there is one. Then the script's scan results are
    appended and its scanned size, if any, replaces the page size. A page's
    scripts are one small group, so the fold is an aggregate over the
    ordered list of its scripts.
    """
    folded = script_hints(scripts, vendor).groupBy("url").agg(
        F.array_sort(F.collect_list(F.struct(
            "script_ord", "configs", "fallback_endpoints", "fallback_page_size", "scan_endpoints", "scan_page_size",
        ))).alias("scripts")
    )
    start = F.struct(F.array().cast("array<string>").alias("endpoints"), F.lit(None).cast("long").alias("page_size"))

    def apply_config(state, c):
        return F.when(
            c["parsed"],
            F.struct(
                F.when(F.size(c["endpoints"]) > 0, c["endpoints"]).otherwise(state["endpoints"]).alias("endpoints"),
                c["page_size"].alias("page_size"),
            ),
        ).otherwise(F.struct(
            F.concat(state["endpoints"], c["fallback_endpoints"]).alias("endpoints"),
            F.coalesce(c["fallback_page_size"], state["page_size"]).alias("page_size"),
        ))

    def apply_script(state, s):
        cfgs = F.transform(
            s["configs"],
            lambda c: F.struct(c["parsed"].alias("parsed"), c["endpoints"].alias("endpoints"),
                               c["page_size"].alias("page_size"),
                               s["fallback_endpoints"].alias("fallback_endpoints"),
                               s["fallback_page_size"].alias("fallback_page_size")),
        )
        after = F.aggregate(cfgs, state, apply_config)
        return F.struct(
            F.concat(after["endpoints"], s["scan_endpoints"]).alias("endpoints"),
            F.coalesce(s["scan_page_size"], after["page_size"]).alias("page_size"),
        )

    result = F.aggregate(F.col("scripts"), start, apply_script)
    return folded.select("url", result["endpoints"].alias("endpoints"), result["page_size"].alias("page_size"))


def _hint_key(h: Column) -> Column:
    parts = F.split(h, "/")
    n = F.size(parts)
    last_two = F.concat(F.try_element_at(parts, n - 1), F.lit("/"), F.try_element_at(parts, n))
    return F.lower(F.when(h.contains("/"), F.concat(F.lit("/"), last_two)).otherwise(h))


def ranked_probe_plan(sites: DataFrame, hints: DataFrame) -> DataFrame:
    """Per site, the six endpoint templates ordered by its hints, as probe requests.

    A template ranks at the first hint that matches it (either contains the
    other, ignoring case), ties and unmatched templates in template order.
    Probes go to the site's origin; POST sends page 1 and the hinted page
    size (default 10), GET only a hinted size.
    """
    with_hints = sites.join(
        hints.select(F.col("url").alias("_landing"), F.col("endpoints").alias("_hints"),
                     F.col("page_size").alias("_size")),
        strip_trailing_slashes(F.col("site_url")) == F.col("_landing"),
        "left",
    )
    templates = F.array(*[
        F.struct(F.lit(n).alias("template"), F.lit(m).alias("method"), F.lit(p).alias("path"))
        for n, m, p in ENDPOINT_TEMPLATES
    ])
    keys = F.transform(F.coalesce(F.col("_hints"), F.array().cast("array<string>")), _hint_key)
    big = len(ENDPOINT_TEMPLATES) + 1 << 20

    def score(t):
        path = F.lower(t["path"])
        pos = F.array_position(F.transform(keys, lambda k: path.contains(k) | k.contains(path)), True)
        return F.struct(F.when(pos > 0, pos).otherwise(F.lit(big)).alias("hint_pos"),
                        t["template"].alias("template"), t["method"].alias("method"), t["path"].alias("path"))

    ranked = with_hints.select(
        "site_ord", "site_url", "_size", "_hints",
        F.posexplode(F.array_sort(F.transform(templates, score))).alias("pos", "t"),
    )
    size = F.col("_size").cast("string")
    method = F.col("t.method")
    params = (
        F.when(method == "POST", F.create_map(F.lit("page"), F.lit("1"), F.lit("pageSize"),
                                              F.coalesce(size, F.lit(str(PROBE_PAGE_SIZE)))))
        .when(size.isNotNull(), F.create_map(F.lit("pageSize"), size))
        .otherwise(F.create_map().cast("map<string,string>"))
    )
    url = F.concat(origin(F.col("site_url")), F.col("t.path"))
    return ranked.select(
        "site_ord",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.template").cast("int").alias("template"),
        method.alias("method"),
        url.alias("url"),
        params.alias("params"),
        request_key(F.lit("probe"), method, url, params).alias("request_key"),
        F.col("_hints").alias("hint_endpoints"),
        F.col("_size").alias("hint_page_size"),
    )


def with_job_fields(df: DataFrame, doc: str, out: str = "job_fields", max_depth: int = JOB_FIELD_MAX_DEPTH,
                    indicators=JOB_INDICATORS) -> DataFrame:
    """Adds the sorted distinct keys that look like job data, searched to a bounded depth.

    The top object is depth 0; a key's value is one level deeper; of an array
    only element 0 is visited, one level deeper. Keys match when their
    lower-cased form contains an indicator. Each level is its own column, so
    the expression stays linear in the depth.
    """
    empty_v = F.array().cast("array<variant>")
    empty_s = F.array().cast("array<string>")
    cur = df.withColumn("_nodes0", F.array(F.col(doc)))
    for depth in range(max_depth + 1):
        maps = F.transform(F.col(f"_nodes{depth}"), lambda n: J.as_map(n))
        cur = cur.withColumn(f"_maps{depth}", maps)
        cur = cur.withColumn(f"_keys{depth}", F.flatten(F.transform(
            F.col(f"_maps{depth}"), lambda m: F.coalesce(F.map_keys(m), empty_s))))
        if depth < max_depth:
            nxt = F.flatten(F.transform(
                F.arrays_zip(F.col(f"_nodes{depth}").alias("n"), F.col(f"_maps{depth}").alias("m")),
                lambda z: F.coalesce(F.map_values(z["m"]), F.slice(J.as_array(z["n"]), 1, 1), empty_v),
            ))
            cur = cur.withColumn(f"_nodes{depth + 1}", nxt)
    pattern = "|".join(indicators)
    keys = F.flatten(F.array(*[F.col(f"_keys{d}") for d in range(max_depth + 1)]))
    found = F.array_sort(F.array_distinct(F.filter(keys, lambda k: F.lower(k).rlike(pattern))))
    temp = [f"_{kind}{d}" for d in range(max_depth + 1) for kind in ("nodes", "maps", "keys")]
    return cur.withColumn(out, found).drop(*temp)


def probe_job_fields(responses: DataFrame) -> DataFrame:
    """(request_key, url, job_fields) for JSON probe responses with an object at top level."""
    probes = responses.where((F.col("stage") == "probe") & (F.col("kind") == "json") & F.col("is_object"))
    return with_job_fields(probes.select("request_key", "url", "doc"), "doc").select("request_key", "url", "job_fields")


def pagination_type(doc: Column) -> Column:
    """'page_based', 'offset_based', 'cursor_based' or 'unknown' by the words in the document."""
    s = F.lower(F.to_json(doc))
    return (
        F.when(s.contains("page"), "page_based")
        .when(s.contains("offset") | s.contains("limit"), "offset_based")
        .when(s.contains("cursor") | s.contains("continuation"), "cursor_based")
        .otherwise("unknown")
    )


def probe_pagination_type(responses: DataFrame) -> DataFrame:
    probes = responses.where((F.col("stage") == "probe") & (F.col("kind") == "json"))
    return probes.select("request_key", pagination_type(F.col("doc")).alias("pagination_type"))


def detect_site_endpoints(sites: DataFrame, plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Each site's listing endpoint: its best-ranked probe answered by a job-like JSON object.

    The probe plan is joined to the probe responses on request_key (an
    equi-join; both sides are keyed by it), probes without job-like keys are
    dropped, and the lowest rank per site wins. At most one row per site.
    """
    probes = with_job_fields(
        responses.where((F.col("stage") == "probe") & (F.col("kind") == "json") & F.col("is_object"))
        .select(
            "request_key", "doc",
            pagination_type(F.col("doc")).alias("pagination_type"),
            J.object_keys(F.col("body")).alias("schema_keys"),
        ),
        "doc",
    ).where(F.size("job_fields") > 0).drop("doc")
    hits = plan.join(probes, "request_key")
    best = hits.groupBy("site_ord").agg(
        F.min_by(F.struct("method", "url", "pagination_type", "schema_keys", "job_fields",
                          "hint_endpoints", "hint_page_size"), F.col("rank")).alias("b")
    )
    return best.join(sites, "site_ord").select(
        "site_ord", "site_url",
        F.col("b.method").alias("method"),
        F.col("b.url").alias("endpoint"),
        F.col("b.pagination_type").alias("pagination_type"),
        F.col("b.schema_keys").alias("detected_schema_keys"),
        F.col("b.job_fields").alias("job_fields_found"),
        F.col("b.hint_endpoints").alias("hint_endpoints"),
        F.col("b.hint_page_size").alias("hint_page_size"),
    )


def endpoint_usage_report(sites: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Distinct listed sites per (method, endpoint path, pagination type); no endpoint is one null row."""
    from jobloom.functions.urls import url_path

    joined = sites.join(endpoints.select("site_ord", "method", "endpoint", "pagination_type"), "site_ord", "left")
    return joined.groupBy(
        "method", url_path(F.col("endpoint")).alias("endpoint_path"), "pagination_type"
    ).agg(F.countDistinct("site_url").alias("sites"))
