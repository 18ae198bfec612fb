"""HTML helpers run inside Arrow-batched pandas UDFs.

Spark has no HTML parser, and XPath functions reject the unclosed tags that
real career pages are full of, so pages are read with the standard library's
tokenizer. A small tree builder adds what the HTML standard's parsing rules
imply: void elements, paragraphs closed by block-level start tags, end tags
that close the elements left open inside them, and elements still open at the
end of the page. Element spans are source offsets, so an element's outer HTML
is a slice of the page as sent.

The pure-Python functions below are the per-row helpers; the *_udf objects
wrap them for use in DataFrame expressions.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDFs below are shipped to Python workers by value, so executors need
# only the standard library, pandas and pyspark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr listing main menu nav ol p pre "
    "section summary table ul".split()
)
# Elements that bound the search for an open element to close implicitly.
SCOPE_BOUNDARIES = frozenset("applet caption html table td th marquee object template button".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# End tags of these elements leave blocks that were opened inside them open.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
TABLE_PARTS = frozenset("table caption colgroup thead tbody tfoot tr td th".split())
# Elements that the end tag of an inline element such as </span> does not close.
BLOCKS = CLOSES_P | SCOPE_BOUNDARIES | TABLE_PARTS | frozenset("body dd dt head iframe li noscript select".split())
# Elements whose content is text, whatever tags it seems to hold.
RAW_TEXT = ("script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp")
# Elements dropped with their content when turning HTML into text.
TEXT_DROPPED = frozenset(("script", "style", "meta", "link"))

_WS_RUN = re.compile(r"[\s\x1c-\x1f]+")
_TAG = re.compile(r"<[^>]*>")


class _Element:
    __slots__ = ("tag", "attrs", "start", "end")

    def __init__(self, tag: str, attrs: dict[str, str], start: int):
        self.tag = tag
        self.attrs = attrs
        self.start = start
        self.end: int | None = None

    def attr(self, name: str) -> str:
        return self.attrs.get(name) or ""

    def classes(self) -> list[str]:
        return self.attr("class").split()


class _TreeBuilder(HTMLParser):
    """Collects elements with their source spans, in document order."""

    CDATA_CONTENT_ELEMENTS = RAW_TEXT

    def __init__(self, text: str):
        super().__init__(convert_charrefs=True)
        self.text = text
        self._line_starts = [0]
        for m in re.finditer("\n", text):
            self._line_starts.append(m.end())
        self.elements: list[_Element] = []
        self.stack: list[_Element] = []

    def _offset(self) -> int:
        line, col = self.getpos()
        return self._line_starts[line - 1] + col

    def _close_from(self, index: int, end: int, own_end: int | None = None) -> None:
        for el in self.stack[index + 1:]:
            el.end = end
        self.stack[index].end = end if own_end is None else own_end
        del self.stack[index:]

    def _find_open(self, tags: frozenset[str] | set[str]) -> int | None:
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in SCOPE_BOUNDARIES:
                return None
        return None

    def _implied_close(self, tag: str, pos: int) -> None:
        if tag in CLOSES_P:
            i = self._find_open({"p"})
            if i is not None:
                self._close_from(i, pos)
        if tag == "li":
            i = self._find_open({"li"})
            if i is not None:
                self._close_from(i, pos)
        elif tag in ("dt", "dd"):
            i = self._find_open({"dt", "dd"})
            if i is not None:
                self._close_from(i, pos)
        elif tag == "option":
            if self.stack and self.stack[-1].tag == "option":
                self._close_from(len(self.stack) - 1, pos)
        elif tag in ("tr", "td", "th"):
            cells = {"td", "th"} if tag != "tr" else {"td", "th", "tr"}
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i].tag in cells:
                    self._close_from(i, pos)
                    break
                if self.stack[i].tag == "table":
                    break
        if tag in HEADINGS and self.stack and self.stack[-1].tag in HEADINGS:
            self._close_from(len(self.stack) - 1, pos)

    def handle_starttag(self, tag, attrs):
        pos = self._offset()
        self._implied_close(tag, pos)
        values: dict[str, str] = {}
        for name, value in attrs:
            values.setdefault(name, value if value is not None else "")
        el = _Element(tag, values, pos)
        self.elements.append(el)
        if tag in VOID_ELEMENTS:
            el.end = pos + len(self.get_starttag_text() or "")
        else:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        # A self-closing slash means nothing on a non-void HTML element.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        pos = self._offset()
        i = self._matching(tag)
        if i is None:
            return
        close = self.text.find(">", pos)
        end = close + 1 if close >= 0 else len(self.text)
        if tag in FORMATTING and any(el.tag in BLOCKS for el in self.stack[i + 1:]):
            self.stack.pop(i).end = end
        else:
            self._close_from(i, pos, end)

    def _matching(self, tag: str) -> int | None:
        """The open element that an end tag closes, or None if the tag is to be ignored."""
        if tag in TABLE_PARTS:
            stops = frozenset(("table",))
        elif tag in BLOCKS or tag in FORMATTING:
            stops = SCOPE_BOUNDARIES
        else:
            stops = BLOCKS
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                return i
            if self.stack[i].tag in stops:
                return None
        return None

    def finish(self) -> "_TreeBuilder":
        self.feed(self.text)
        self.close()
        for el in self.stack:
            el.end = len(self.text)
        self.stack = []
        return self


def _build(text: str) -> _TreeBuilder | None:
    try:
        return _TreeBuilder(text).finish()
    except Exception:
        return None


def _contains(attr: str, needle: str):
    return lambda el: needle in el.attr(attr) if attr in el.attrs else False


# Description selectors, in priority order.
DESCRIPTION_SELECTORS = (
    _contains("class", "description"),
    _contains("class", "detail"),
    _contains("id", "description"),
    _contains("id", "detail"),
    lambda el: el.tag == "article",
    lambda el: "content" in el.classes(),
    lambda el: el.tag == "main",
)


def _tag_attr(tag: str, attr: str, needle: str):
    return lambda el: el.tag == tag and attr in el.attrs and needle in el.attr(attr)


# Application-link selectors, in priority order.
APPLY_SELECTORS = (
    _tag_attr("a", "href", "apply"),
    _tag_attr("a", "href", "application"),
    _tag_attr("a", "class", "apply"),
    _tag_attr("a", "id", "apply"),
    _tag_attr("button", "onclick", "apply"),
    lambda el: "apply-button" in el.classes(),
    lambda el: "apply-btn" in el.classes(),
    lambda el: el.attrs.get("id") == "apply",
)


def detail_fields(html: str | None) -> tuple[str | None, str | None]:
    """(outer HTML of the description element, raw application link) of a detail page."""
    if html is None:
        return None, None
    tree = _build(html)
    if tree is None:
        return None, None
    description = None
    for selector in DESCRIPTION_SELECTORS:
        hit = next((el for el in tree.elements if selector(el)), None)
        if hit is not None:
            description = html[hit.start:hit.end]
            break
    link = None
    for selector in APPLY_SELECTORS:
        hit = next((el for el in tree.elements if selector(el)), None)
        if hit is None:
            continue
        value = hit.attr("href") or hit.attr("data-href")
        if value:
            link = value
            break
    return description, link


class _TextCollector(HTMLParser):
    """Collects text nodes: pieces of text belong together unless a tag or comment stands between them."""

    CDATA_CONTENT_ELEMENTS = RAW_TEXT

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.node: list[str] = []
        self.open: list[str] = []

    def end_node(self, *_) -> None:
        piece = "".join(self.node).strip()
        if piece:
            self.parts.append(piece)
        self.node = []

    handle_comment = handle_decl = handle_pi = unknown_decl = end_node

    def handle_starttag(self, tag, attrs):
        self.end_node()
        if tag not in VOID_ELEMENTS:
            self.open.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in self.open:
            self.end_node()
            while self.open.pop() != tag:
                pass
        elif tag in ("p", "br"):  # these stand for an empty element
            self.end_node()

    def handle_data(self, data):
        inside = self.open[-1] if self.open else None
        if inside in ("textarea", "title"):
            data = unescape(data)
        if inside not in ("script", "style"):
            self.node.append(data)


def html_to_text(html: str | None) -> str:
    """Readable text of an HTML fragment.

    Null or '' gives ''. Text without '<' and '>' is only stripped. Otherwise
    scripts, styles, meta and link elements and comments are dropped,
    entities decoded, text nodes stripped and joined with one space, and
    white space runs collapsed.
    """
    if html is None or html == "":
        return ""
    if "<" not in html and ">" not in html:
        return html.strip()
    try:
        collector = _TextCollector()
        collector.feed(html)
        collector.close()
        collector.end_node()
        text = " ".join(collector.parts)
    except Exception:
        text = _TAG.sub(" ", html)
    return _WS_RUN.sub(" ", text).strip()


_DETAIL_SCHEMA = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("apply_href", T.StringType()),
])


@F.pandas_udf(_DETAIL_SCHEMA)
def detail_fields_udf(html: pd.Series) -> pd.DataFrame:
    pairs = [detail_fields(h) for h in html]
    return pd.DataFrame(pairs, columns=["description", "apply_href"], dtype=object)


@F.pandas_udf(T.StringType())
def html_to_text_udf(html: pd.Series) -> pd.Series:
    return html.map(html_to_text)
