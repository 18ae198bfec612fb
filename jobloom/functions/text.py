"""Column functions for text: Python-compatible stripping, case folding, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the information separators U+001C-U+001F, the set
# Python's str.strip() removes. Java's \s is ASCII-only unless (?U) is set.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_RE = r"(?U)^" + _WS + r"+|" + _WS + r"+$"
_RUN_RE = r"(?U)" + _WS + r"+"


def py_strip(col: Column) -> Column:
    """Strip leading and trailing white space as Python's str.strip() does."""
    return F.regexp_replace(col, _STRIP_RE, "")


def collapse_ws(col: Column) -> Column:
    """Replace every run of Unicode white space by one space."""
    return F.regexp_replace(col, _RUN_RE, " ")


def fold_key(col: Column) -> Column:
    """Null as '', full Unicode lower-casing, then strip: the key used to match openings."""
    return py_strip(F.lower(F.coalesce(col, F.lit(""))))


def has_markup(col: Column) -> Column:
    """True when the text contains both '<' and '>'."""
    return F.instr(col, "<").__gt__(0) & F.instr(col, ">").__gt__(0)


def nullif_empty(col: Column) -> Column:
    return F.when(col != "", col)


# The rest of a tag after its name. Only a quoted attribute value may hold '>'.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\z)|'[^']*+(?:'|\z)|[^\s>]*+))*+"""
# One comment, element with plain text content, or tag; the second group is the content of a script.
_MARKUP_ITEM = (
    r"(?is)<(?:!--(?:-?>|.*?(?:--!?>|\z))"
    r"|(textarea|title|style|iframe|noembed|noframes|xmp)(?=[\s/>])" + _ATTRIBUTES + r">.*?(?:</\1(?=[\s/>])|\z)"
    r"|script(?=[\s/>])" + _ATTRIBUTES + r">(.*?)(?:</script|\z)"
    r"|/?[a-z]" + _ATTRIBUTES + r"(?:>|\z)"
    r"|[!?/][^>]*+(?:>|\z))"
)


def inline_scripts(html: Column) -> Column:
    """Non-empty contents of a page's script elements in document order.

    A script ends at the next '</script'. Scripts in comments, in attribute
    values and in elements such as textarea, whose content is text, don't count.
    """
    return F.filter(F.regexp_extract_all(html, F.lit(_MARKUP_ITEM), F.lit(2)), lambda script: script != "")
