"""Column functions for URLs: hosts, origins, RFC 3986 resolution, request keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def host(url: Column) -> Column:
    """Lower-cased text between '://' and the next '/', '?', '#' or the end."""
    return F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))


def origin(url: Column) -> Column:
    """scheme://authority of a URL; any path, query or fragment dropped."""
    return F.regexp_extract(url, r"^([^:/?#]+://[^/?#]*)", 1)


def url_path(url: Column) -> Column:
    """Everything after the authority of an absolute URL."""
    return F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*(.*)$", 1)


def strip_trailing_slashes(url: Column) -> Column:
    return F.regexp_replace(url, r"/+$", "")


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 over an absolute path ('/a/./b/../c' -> '/a/c')."""
    segs = F.split(F.regexp_replace(path, r"^/", ""), "/")
    n = F.size(segs)
    kept = F.aggregate(
        F.transform(segs, lambda s, i: F.struct(s.alias("s"), (i == n - 1).alias("last"))),
        F.array().cast("array<string>"),
        lambda acc, e: F.when(
            e["s"] == "..",
            F.when(e["last"], F.concat(_drop_last(acc), F.array(F.lit("")))).otherwise(_drop_last(acc)),
        ).when(
            e["s"] == ".",
            F.when(e["last"], F.concat(acc, F.array(F.lit("")))).otherwise(acc),
        ).otherwise(F.concat(acc, F.array(e["s"]))),
    )
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def _drop_last(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.slice(arr, 1, F.greatest(F.size(arr) - 1, F.lit(0)))).otherwise(arr)


def resolve_against_site(ref: Column, site_url: Column) -> Column:
    """Resolve a job link against its site.

    'http://' and 'https://' links stay as they are. Any other link loses its
    leading '/' characters and is resolved per RFC 3986 against the site URL
    without trailing '/' plus one '/', so the site's base path is kept and
    '..' segments resolve. Null or empty links give null.
    """
    r = F.regexp_replace(ref, r"^/+", "")
    base = F.concat(strip_trailing_slashes(site_url), F.lit("/"))
    base_auth = F.regexp_extract(base, r"^([^:/?#]+:(?://[^/?#]*)?)", 1)
    base_tail = F.substring(base, F.length(base_auth) + 1, 1 << 30)
    base_path = F.regexp_extract(base_tail, r"^([^?#]*)", 1)
    base_query = F.regexp_extract(base_tail, r"^[^?#]*(\?[^#]*)?", 1)
    r_path = F.regexp_extract(r, r"^([^?#]*)", 1)
    r_rest = F.substring(r, F.length(r_path) + 1, 1 << 30)
    merged_dir = F.regexp_replace(base_path, r"[^/]*$", "")
    merged = F.concat(merged_dir, r_path)
    needs_dots = merged.rlike(r"(^|/)\.\.?(/|$)")
    merged_clean = F.when(needs_dots, remove_dot_segments(merged)).otherwise(merged)
    relative = (
        F.when(r_path == "",
               F.when(F.startswith(r_rest, F.lit("?")), F.concat(base_auth, base_path, r_rest))
               .when(F.startswith(r_rest, F.lit("#")), F.concat(base_auth, base_path, base_query, r_rest))
               .otherwise(F.concat(base_auth, base_path, base_query)))
        .otherwise(F.concat(base_auth, merged_clean, r_rest))
    )
    absolute = F.startswith(ref, F.lit("http://")) | F.startswith(ref, F.lit("https://"))
    return (
        F.when(ref.isNull() | (ref == ""), F.lit(None).cast("string"))
        .when(absolute, ref)
        .when(r.rlike(_SCHEME), r)
        .otherwise(relative)
    )


def site_from_url(url: Column) -> Column:
    """scheme://authority of a link, or null when the link has no authority.

    The scheme is lower-cased and defaults to https; port and user info stay.
    '//h.example:81/a' gives 'https://h.example:81'; '/a' gives null.
    """
    pattern = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?//([^/?#]*)"
    scheme = F.regexp_extract(url, pattern, 1)
    authority = F.regexp_extract(url, pattern, 2)
    return F.when(
        authority != "",
        F.concat(F.when(scheme == "", F.lit("https")).otherwise(F.lower(scheme)), F.lit("://"), authority),
    )


def request_key(stage: Column, method: Column, url: Column, params: Column) -> Column:
    """SHA-256 hex of the compact JSON array [stage, method, url, params].

    params is written as an object with keys sorted, separators without
    spaces and non-ASCII characters unescaped; equal requests get equal keys.
    """
    head = F.to_json(F.array(stage, method, url))
    body = F.to_json(F.map_from_entries(F.array_sort(F.map_entries(params))))
    text = F.concat(F.regexp_replace(head, r"\]$", ","), body, F.lit("]"))
    return F.sha2(text, 256)
