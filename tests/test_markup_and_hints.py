"""HTML helpers, landing-page hints and probe ranking, on made-up pages and scripts."""

from __future__ import annotations

import pytest
from builders import Captures, site_lines

from jobloom.functions.markup import detail_fields, html_to_text
from jobloom.functions.text import inline_scripts
from jobloom.plans.crawl import CrawlRun


@pytest.mark.parametrize("html,description,link", [
    ("<article>A</article><div class=\"x-detail\">D</div>", '<div class="x-detail">D</div>', None),
    ("<main>M</main><a href=\"apply/7\">Go</a>", "<main>M</main>", "apply/7"),
    ("<button onclick=\"apply()\">Go</button><i id=\"apply\" data-href=\"f\">x</i>", None, "f"),
    ("<div class='job-description'><p>one<p>two</div><p>after", "<div class='job-description'><p>one<p>two</div>",
     None),
    ("<div id=\"detail\">x<div class=\"content\">y</div>", '<div id="detail">x<div class="content">y</div>', None),
    ("<a class=\"apply\" href=\"\">no</a><a href=\"/application/5\">yes</a>", None, "/application/5"),
    ("<a href=\"/apply/1\" data-href=\"/x\">a</a>", None, "/apply/1"),
    ("<section class=\"Description\">case</section>", None, None),
    ("<p>intro<article>A<br>B</article>", "<article>A<br>B</article>", None),
])
def test_detail_fields(html, description, link):
    assert detail_fields(html) == (description, link)


def test_description_stops_where_parser_closes_it():
    html = "<div class=\"description\"><p>x<b>y</div><footer>z</footer>"
    assert detail_fields(html)[0] == "<div class=\"description\"><p>x<b>y</div>"
    html = "<p class=\"detail\">one<div>two</div>"
    assert detail_fields(html)[0] == "<p class=\"detail\">one"


@pytest.mark.parametrize("html,text", [
    (None, ""),
    ("", ""),
    ("  R&amp;D  ", "R&amp;D"),
    ("<p>R&amp;D<b>lab</b></p><script>x</script>", "R&D lab"),
    ("<html><head><title>T</title><style>p{}</style><meta charset=x></head><body><!-- c --><p>a\n  b</p>", "T a b"),
    ("<script>var t = \"</p>\";</script><p>after</p>", "after"),
    ("a &lt; b", "a &lt; b"),
    ("a < b", "a < b"),
])
def test_html_to_text(html, text):
    assert html_to_text(html) == text


def test_inline_scripts(spark):
    cases = [
        ("<SCRIPT src=\"/x.js\"></SCRIPT><script>a()</script><!-- <script>no()</script> -->"
         "<script type=\"x\"> </script><script></script><script>var s = \"</p>\";</script>",
         ["a()", " ", "var s = \"</p>\";"]),
        ("<textarea><script>a</script></textarea><script>b</script>", ["b"]),
        ("<p title='<script>a</script>'>x</p><script data-x=\"a>b\">c</script >", ["c"]),
        ("<p class=a'b>x</p><script>'1'</script><p class=c'd>", ["'1'"]),
        ("<!--><script>a</script><!-- --!><scripts>b</scripts><script\n>c\n</SCRIPT>", ["a", "c\n"]),
        ("1 < 2 <script>if (a<b) c('<!--')</script> <script>open", ["if (a<b) c('<!--')", "open"]),
        ("<script src='never closed>a</script>", []),
        ("<p " + "a='1' " * 50_000 + "><script>" + "x<y " * 100_000 + "</script>", ["x<y " * 100_000]),
        ("", []),
        (None, None),
    ]
    pages = spark.createDataFrame([(i, html) for i, (html, _) in enumerate(cases)], "i int, html string")
    got = {r.i: r.scripts for r in pages.select("i", inline_scripts(pages.html).alias("scripts")).collect()}
    assert [got[i] for i in range(len(cases))] == [scripts for _, scripts in cases]


HINT_CASES = [
    (['window.talenthubConfig = {"apiUrl":"/api/jobs","pageSize":20,"limit":"5"};'], ["/api/jobs"], 5),
    (["var talenthubConfig = {apiUrl: '/api/jobs', pageSize: 20};"], ["/api/jobs", "/api/jobs"], 20),
    (['apiEndpoint = "/x/y"'], ["/x/y", "/x/y"], None),
    (["pageSize = 30", 'window.talenthubConfig = {"api":"/a/b"};'], ["/a/b"], None),
    (['window.__TALENTHUB_CONFIG__ = {"endpoint": 5, "baseUrl": "/b", "page_size": true};'], ["/b"], 1),
    (['const talenthubConfig = {"apiUrl": "/c"}\n window.x = {"y": 1};'], [], None),
]


def landing(scripts):
    return "<html><head>" + "".join(f"<script>{s}</script>" for s in scripts) + "</head><body></body></html>"


def test_site_config_hints(spark):
    caps = Captures()
    sites = [f"https://h{i}.example" for i in range(len(HINT_CASES))]
    for site, (scripts, _, _) in zip(sites, HINT_CASES):
        caps.add("landing", "GET", site, {}, content_type="text/html", body=landing(scripts))
    run = CrawlRun(site_lines(spark, sites), caps.frame(spark))
    got = {r.url: (r.endpoints, r.page_size) for r in run.hints.collect()}
    for site, (_, endpoints, size) in zip(sites, HINT_CASES):
        assert got[site] == (endpoints, size), site


@pytest.mark.parametrize("script,order", [
    (None, [1, 2, 3, 4, 5, 6]),
    ('apiUrl = "/jobs"', [1, 2, 3, 4, 5, 6]),
    ('apiUrl = "https://a.example.com/api/jobs"', [3, 5, 6, 1, 2, 4]),
    ('apiUrl = "/api/v1/jobs"', [4, 1, 2, 3, 5, 6]),
])
def test_probe_order(spark, script, order):
    site = "https://p.example/careers/"
    caps = Captures()
    if script is not None:
        caps.add("landing", "GET", site.rstrip("/"), {}, content_type="text/html", body=landing([script]))
    else:
        caps.add("landing", "GET", site.rstrip("/"), {}, content_type="text/html", body="<p>no scripts</p>")
    run = CrawlRun(site_lines(spark, [site]), caps.frame(spark))
    rows = sorted(run.probe_plan.collect(), key=lambda r: r.rank)
    assert [r.template for r in rows] == order
    assert all(r.url.startswith("https://p.example/") and "/careers/careers" not in r.url for r in rows)
    post = [r for r in rows if r.method == "POST"][0]
    assert post.params == {"page": "1", "pageSize": "10"}


@pytest.mark.parametrize(("html", "text"), [
    ("<p>pay x<5 now</p>", "pay x<5 now"),
    ("<p>foo</b>bar</p>", "foobar"),
    ("<p><b>foo</b>bar</p>", "foo bar"),
    ("<i>a</i>b<!-- c -->d", "a b d"),
    ("a</p>b</br>c", "a b c"),
    ("<title>a <b>&amp; c</title><textarea><i>x</i></textarea>", "a <b>& c <i>x</i>"),
    ("a<script>var b = '<p>';</script><style>p {}</style>c", "a c"),
])
def test_text_nodes_are_those_of_the_html_standard(html, text):
    assert html_to_text(html) == text


@pytest.mark.parametrize(("html", "description"), [
    ('<span><div class="description">one</span> two</div> x', '<div class="description">one</span> two</div>'),
    ('<b><div class="description">one</b> two</div> x', '<div class="description">one</b> two</div>'),
    ('<div class="description"><table><tr><td>a</div>b</td></tr></table>c</div> x',
     '<div class="description"><table><tr><td>a</div>b</td></tr></table>c</div>'),
    ('<div class="description"><b><i>one</b> two</div> x', '<div class="description"><b><i>one</b> two</div>'),
])
def test_end_tags_close_only_what_the_html_standard_lets_them(html, description):
    assert detail_fields(html)[0] == description
