"""A brute-force, single-process walk of a crawl run, used to check the Spark jobs.

It follows the same rules as the library but row by row in plain Python: it
walks every chain page by page, tries detail candidates in rank order and
parses dates with strptime. HTML pages go through the library's per-row HTML
helpers (there is no second HTML parser to compare with).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow.parquet as pq

from jobloom import rules
from jobloom.functions.markup import detail_fields, html_to_text
from jobloom.operators.discovery import assignment_names


def truthy(v):
    return bool(v) if not isinstance(v, (int, float)) or isinstance(v, bool) else v != 0


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def first_truthy(d, keys):
    for k in keys:
        if k in d and d[k] is not None and truthy(d[k]):
            return d[k]
    return None


def first_non_null(d, keys):
    for k in keys:
        if k in d and d[k] is not None:
            return d[k]
    return None


def rkey(stage, method, url, params):
    text = json.dumps([stage, method, url, dict(sorted(params.items()))], separators=(",", ":"), ensure_ascii=False)
    return hashlib.sha256(text.encode()).hexdigest()


def loads(body):
    try:
        return True, json.loads(body, parse_constant=lambda _: (_ for _ in ()).throw(ValueError()))
    except (ValueError, TypeError, RecursionError):
        return False, None


def resolve(u, site):
    if u is None or u == "":
        return None
    if u.startswith("http://") or u.startswith("https://"):
        return u
    return urljoin(site.rstrip("/") + "/", u.lstrip("/"))


def parse_date(raw, as_of):
    if raw is None:
        return None
    s = raw.strip()
    if s == "":
        return None
    fmts = ["%Y-%m-%d", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%dT%H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S.%fZ",
            "%Y-%m-%d %H:%M:%S", "%m/%d/%Y", "%d/%m/%Y", "%d-%m-%Y", "%B %d, %Y", "%b %d, %Y", "%d %B %Y", "%d %b %Y",
            "%Y/%m/%d"]
    for f in fmts:
        try:
            d = dt.datetime.strptime(s, f)
        except ValueError:
            continue
        return d.date()
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s):
        try:
            return dt.datetime.fromtimestamp(float(s), tz=dt.timezone.utc).date()
        except (OverflowError, ValueError, OSError):
            return None
    m = re.match(r"(\d+)\s*(day|week|month|year)s?\s*ago", s.lower())
    if m:
        try:
            return as_of - dt.timedelta(days=int(m.group(1)) * rules.RELATIVE_UNITS[m.group(2)])
        except (OverflowError, ValueError):
            return None
    return None


def fold(v):
    return ("" if v is None else v).lower().strip()


class _Scripts(HTMLParser):
    """Contents of the script elements of a page."""

    def __init__(self, page):
        super().__init__()
        self.found, self.inside = [], False
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside = tag == "script"
        if self.inside:
            self.found.append("")

    def handle_endtag(self, tag):
        self.inside = False

    def handle_data(self, data):
        if self.inside:
            self.found[-1] += data


class BruteForceCrawl:
    def __init__(self, folder: str, as_of=rules.DEFAULT_AS_OF, enrich=True, max_pages=rules.DEFAULT_MAX_PAGES):
        self.as_of = as_of
        lines = pq.read_table(f"{folder}/site_list.parquet").to_pylist()
        self.sites = []
        for r in sorted(lines, key=lambda r: r["line_no"]):
            u = r["line"].strip()
            if u and not u.startswith("#") and (u.startswith("http://") or u.startswith("https://")):
                self.sites.append((r["line_no"], u))
        caps = pq.read_table(f"{folder}/captures.parquet").to_pylist()
        latest = {}
        for c in caps:
            k = c["request_key"]
            if k not in latest or (c["fetched_at"], c["capture_id"]) > (latest[k]["fetched_at"], latest[k]["capture_id"]):
                latest[k] = c
        self.latest = latest
        for c in latest.values():
            c["params"] = dict(c["params"] or [])
            c["kind"], c["doc"] = self._kind(c)
        self.max_pages = max_pages
        self.enrich = enrich

    def _kind(self, c):
        ok = c["status"] is not None and 200 <= c["status"] <= 299 and c["body"] is not None
        if not ok:
            return "none", None
        stage = c["stage"]
        typed = "application/json" in (c["content_type"] or "").lower()
        if stage == "landing":
            return "html", None
        valid, doc = loads(c["body"])
        if stage in ("list", "detail_api") or (stage in ("probe", "detail") and typed):
            if valid:
                return "json", doc
        if stage == "detail":
            return "html", None
        return "none", None

    def get(self, stage, method, url, params):
        return self.latest.get(rkey(stage, method, url, params))

    # discovery
    def hints(self, url):
        c = self.get("landing", "GET", url, {})
        if c is None or c["kind"] != "html":
            return None
        scripts = [script for script in _Scripts(c["body"]).found if script]
        if not scripts:
            return None
        endpoints, size = [], None
        for s in scripts:
            fb_eps = re.findall(r"(?i)(?:apiEndpoint|apiUrl|endpoint)\s*[:=]\s*[\"']([^\"']+)[\"']", s)
            m = re.search(r"(?i)(?:pageSize|page_size|itemsPerPage)\s*[:=]\s*(\d+)", s)
            fb_size = int(m.group(1)) if m else None
            for name in assignment_names():
                m = re.search(r"(?i)" + name + r"\s*=\s*(\{[^;]*\})", s)
                if not m:
                    continue
                valid, doc = loads(m.group(1))
                if valid and isinstance(doc, dict):
                    eps = [doc[k] for k in ("api", "apiUrl", "apiEndpoint", "baseUrl", "endpoint")
                           if isinstance(doc.get(k), str)]
                    if eps:
                        endpoints = eps
                    ps = None
                    for k in ("pageSize", "page_size", "itemsPerPage", "limit"):
                        v = doc.get(k)
                        if isinstance(v, int):
                            ps = int(v)
                        elif isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
                            ps = int(v)
                    size = ps
                else:
                    endpoints = endpoints + fb_eps
                    if fb_size is not None:
                        size = fb_size
            for k in ("apiEndpoint", "apiUrl", "baseUrl", "endpoint"):
                endpoints = endpoints + re.findall(r"(?i)" + k + r"\s*[:=]\s*[\"']([^\"']+)[\"']", s)
            scan = None
            for k in ("pageSize", "page_size", "itemsPerPage"):
                m = re.search(r"(?i)" + k + r"\s*[:=]\s*(\d+)", s)
                if m:
                    scan = int(m.group(1))
            if scan is not None:
                size = scan
        return endpoints, size

    def probe_plan(self, site):
        h = self.hints(site.rstrip("/"))
        eps, size = h if h else ([], None)
        order = []
        for hint in eps:
            key = ("/" + "/".join(hint.split("/")[-2:]) if "/" in hint else hint).lower()
            for t in rules.ENDPOINT_TEMPLATES:
                p = t[2].lower()
                if t not in order and (key in p or p in key):
                    order.append(t)
        order += [t for t in rules.ENDPOINT_TEMPLATES if t not in order]
        origin = re.match(r"^([^:/?#]+://[^/?#]*)", site).group(1)
        out = []
        for rank, (n, method, path) in enumerate(order, start=1):
            if method == "POST":
                params = {"page": "1", "pageSize": str(size) if size is not None else "10"}
            else:
                params = {"pageSize": str(size)} if size is not None else {}
            out.append((rank, method, origin + path, params))
        return out

    def job_fields(self, doc):
        found = set()

        def visit(v, depth):
            if depth > rules.JOB_FIELD_MAX_DEPTH:
                return
            if isinstance(v, dict):
                for k, x in v.items():
                    if any(i in k.lower() for i in rules.JOB_INDICATORS):
                        found.add(k)
                    visit(x, depth + 1)
            elif isinstance(v, list) and v:
                visit(v[0], depth + 1)

        visit(doc, 0)
        return sorted(found)

    def endpoint(self, site):
        for rank, method, url, params in self.probe_plan(site):
            c = self.get("probe", method, url, params)
            if c and c["kind"] == "json" and isinstance(c["doc"], dict) and self.job_fields(c["doc"]):
                s = json.dumps(c["doc"]).lower()
                ptype = ("page_based" if "page" in s else "offset_based" if ("offset" in s or "limit" in s)
                         else "cursor_based" if ("cursor" in s or "continuation" in s) else "unknown")
                return {"method": method, "endpoint": url, "pagination_type": ptype, "keys": list(c["doc"].keys())}
        return None

    # listings
    def items(self, doc, keys):
        if not isinstance(doc, dict):
            return None
        for k in rules.JOB_ARRAY_KEYS:
            if isinstance(doc.get(k), list):
                return doc[k]
        for k in keys:
            v = doc.get(k)
            if isinstance(v, list) and v and isinstance(v[0], dict):
                return v
        return None

    def page(self, ep, params):
        c = self.get("list", ep["method"], ep["endpoint"], params)
        if c is None or c["kind"] != "json":
            return c, None
        arr = self.items(c["doc"], ep["keys"])
        return c, [x for x in (arr or []) if isinstance(x, dict)]

    def has_more(self, doc, n):
        for k in ("hasMore", "has_more"):
            if k in doc:
                return truthy(doc[k]) if doc[k] is not None else False
        if "nextPage" in doc:
            return doc["nextPage"] is not None
        for k in ("totalPages", "total_pages"):
            if k in doc and isinstance(doc[k], (int, float)) and not isinstance(doc[k], bool):
                return n < doc[k]
        return True

    def chain(self, ep):
        """(accepted item lists, next params, how it ended) of a site's listing walk."""
        pages = []
        t = ep["pagination_type"]
        if t == "page_based":
            n = 1
            while True:
                if n > self.max_pages:
                    return pages, None, "end"
                params = {"page": str(n), "pageSize": "50"}
                c, its = self.page(ep, params)
                if not its:
                    return pages, params, self.reason(c)
                pages.append(its)
                if not self.has_more(c["doc"], n):
                    return pages, None, "end"
                n += 1
        if t == "offset_based":
            k = 0
            while True:
                params = {"offset": str(50 * k), "limit": "50"}
                c, its = self.page(ep, params)
                if not its:
                    return pages, params, self.reason(c)
                pages.append(its)
                if len(its) < 50:
                    return pages, None, "end"
                k += 1
        if t == "cursor_based":
            used, params = set(), {"pageSize": "50"}
            while True:
                c, its = self.page(ep, params)
                if not its:
                    return pages, params, self.reason(c)
                pages.append(its)
                nc = as_text(first_truthy(c["doc"], rules.CURSOR_KEYS)) if isinstance(c["doc"], dict) else None
                if nc is None:
                    return pages, None, "end"
                if nc in used:
                    return pages, None, "cycle"
                used.add(nc)
                params = {"pageSize": "50", "cursor": nc}
        c, its = self.page(ep, {})
        if c is not None and c["kind"] == "json":
            return [its or []], None, "end"
        return [], {}, self.reason(c)

    @staticmethod
    def reason(c):
        if c is None:
            return "missing"
        return "failed" if c["kind"] == "none" else "empty"

    def listing(self, ep):
        return self.chain(ep)[0]

    def candidates(self, item, site):
        """(rank, stage, url) of a job's detail candidates, best first."""
        did = as_text(first_truthy(item, rules.DETAIL_ID_KEYS))
        u = first_truthy(item, rules.DETAIL_URL_KEYS)
        cands = []
        if isinstance(u, str):
            cands.append((0, "detail", resolve(u, site)))
        if did is not None:
            urls = [resolve(p + did, site) for p in rules.DETAIL_PATTERNS]
            cands += [(i, "detail", x) for i, x in enumerate(urls, start=1)]
            cands += [(i, "detail_api", x) for i, x in enumerate(urls[-3:], start=len(urls) + 1)]
        return cands

    def usable(self, stage, url):
        c = self.get(stage, "GET", url, {})
        return c is not None and (c["kind"] == "html" or (c["kind"] == "json" and truthy(c["doc"])))

    def tried(self, stage, method, url, params):
        return rkey(stage, method, url, params) in self.latest

    def pending(self):
        """request_key -> (stage, method, url, params) of the requests still to fetch, with per-site counts."""
        out, per_site = {}, {}
        for site_ord, site in self.sites:
            wanted = []
            landing = site.rstrip("/")
            if not self.tried("landing", "GET", landing, {}):
                wanted.append(("landing", "GET", landing, {}))
            else:
                ep = self.endpoint(site)
                if ep is None:
                    for _, method, url, params in self.probe_plan(site):
                        if not self.tried("probe", method, url, params):
                            wanted.append(("probe", method, url, params))
                            break
                else:
                    pages, nxt, why = self.chain(ep)
                    if why == "missing":
                        wanted.append(("list", ep["method"], ep["endpoint"], nxt))
                    for its in pages:
                        for item in its:
                            cands = self.candidates(item, site)
                            if any(self.usable(st, u) for _, st, u in cands):
                                continue
                            for _, st, u in cands:
                                if not self.tried(st, "GET", u, {}):
                                    wanted.append((st, "GET", u, {}))
                                    break
            per_site[site_ord] = len({rkey(*w) for w in wanted})
            for w in wanted:
                out[rkey(*w)] = w
        return out, per_site

    # details
    def detail(self, item, site):
        for _, stage, url in self.candidates(item, site):
            c = self.get(stage, "GET", url, {})
            if c is None:
                continue
            if c["kind"] == "html" or (c["kind"] == "json" and truthy(c["doc"])):
                if c["kind"] == "json":
                    doc = c["doc"]
                    if not isinstance(doc, dict):
                        return None, None
                    desc, node = None, doc
                    while isinstance(node, dict):
                        desc = first_truthy(node, rules.DESCRIPTION_KEYS)
                        if desc is not None:
                            break
                        node = node.get("data")
                    a = first_truthy(doc, rules.APPLY_URL_KEYS)
                    return as_text(desc), resolve(a, site) if isinstance(a, str) else None
                valid, doc = loads(c["body"])
                desc, href = detail_fields(c["body"])
                if valid and isinstance(doc, str):
                    desc = None
                return desc, resolve(href, site)
        return None, None

    def normalized(self):
        out = []
        for site_ord, site in self.sites:
            ep = self.endpoint(site)
            if ep is None:
                continue
            for p, its in enumerate(self.listing(ep), start=1):
                for i, item in enumerate(its):
                    desc, apply_url = self.detail(item, site) if self.enrich else (None, None)
                    desc = desc if desc else None
                    apply_url = apply_url if apply_url else None

                    def field(name, lead=None):
                        if lead is not None:
                            return lead.strip()
                        v = first_non_null(item, rules.FIELD_ALIASES[name])
                        return v.strip() if isinstance(v, str) else as_text(v)

                    html = field("description_html", desc)
                    out.append({
                        "site_ord": site_ord, "page_ord": p, "item_ord": i, "source_site": site,
                        "job_id": field("job_id"), "title": field("title"), "location": field("location"),
                        "apply_url": field("apply_url", apply_url), "description_html": html,
                        "description_text": html_to_text(html) if html else "",
                        "date_posted": parse_date(field("date_raw"), self.as_of),
                        "fingerprint": hashlib.sha256(
                            f"{fold(field('title'))}|{fold(field('location'))}|{fold(site)}".encode()).hexdigest(),
                    })
        return out

    def feed(self):
        seen, kept = set(), []
        for r in self.normalized():
            if r["fingerprint"] not in seen:
                seen.add(r["fingerprint"])
                kept.append(r)
        return kept
