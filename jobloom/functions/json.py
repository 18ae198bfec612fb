"""Column functions over JSON text and Spark variants.

Three notions of "the first key that has a value" are used by the crawl rules:

* present  - the key exists (its value may be JSON null);
* non-null - the key exists and is not JSON null;
* truthy   - non-null and not false, 0, "", [] or {} (the strings "0" and
  "false" are truthy).

All lookups are case-sensitive. Object keys of a variant are stored sorted,
so to_json of a variant yields compact JSON with keys in code-point order.

Variants hold the value of a number, not its spelling: 1.0 comes back as 1 and
1e5 as 100000.0. Where the spelling matters, parse_json_strict stores such
numbers as text behind a mark, a code point that Unicode keeps out of texts.
json_text, as_text and the tests below treat marked numbers as numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal; possessive quantifiers keep Java's regex engine from
# recursing on long strings.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_WS = r"^[ \t\r\n]+|[ \t\r\n]+$"
_SCALAR = (
    r'^(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?'
    r'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|true|false|null)$'
)

_MARK = "\ufdd0"
# Everything up to the next number that a variant would spell differently, and that number.
_RESPELLED = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?:0|-?[1-9][0-9]{0,37}+)(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=[ \t\r\n]*+(?:[,\]}]|\z))"
)


def _single_value(text: Column) -> Column:
    """True when the text holds nothing after its first JSON value.

    Spark's JSON reader stops after the first complete value, so a parse can
    succeed on '{"a":1} {"b":2}'. With string literals blanked out, a single
    object or array ends with its closing bracket, and its bracket depth
    first returns to zero at that last bracket.
    """
    bare = F.regexp_replace(F.regexp_replace(text, _STRING_LITERAL, '""'), _JSON_WS, "")
    brackets = F.regexp_replace(bare, r"[^\[\]{}]", "")
    depth_walk = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("z"), F.lit(False).alias("neg")),
        lambda acc, c: F.struct(
            (acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1)).alias("d"),
            (acc["z"] + F.when(acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1) == 0, 1)
             .otherwise(0)).alias("z"),
            (acc["neg"] | (acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1) < 0)).alias("neg"),
        ),
    )
    container = (
        bare.rlike(r"^[\[{]")
        & bare.rlike(r"[\]}]$")
        & (depth_walk["z"] == 1)
        & ~depth_walk["neg"]
        & (depth_walk["d"] == 0)
    )
    return F.when(bare.rlike(r"^[\[{]"), container).otherwise(bare.rlike(_SCALAR))


def parse_json_strict(text: Column, as_written: Column | None = None) -> Column:
    """Parse text that is exactly one JSON value (RFC 8259) into a variant, else null.

    White space around the value is allowed; duplicate keys keep the last
    value when the session allows them (see session.configure). Where
    as_written is true, numbers keep their spelling.
    """
    source = text
    if as_written is not None:
        marked = F.regexp_replace(text, _RESPELLED, f'$1"{_MARK}$2"')
        source = F.when(as_written, marked).otherwise(text)
    parsed = F.try_parse_json(source)
    return F.when(parsed.isNotNull() & _single_value(text), parsed)


def vget(doc: Column, key: str) -> Column:
    """Value of a top-level key as a variant; SQL null when absent."""
    return F.try_variant_get(doc, _path(key), "variant")


def _path(key: str) -> str:
    if key.replace("_", "a").isalnum() and not key[0].isdigit():
        return "$." + key
    return "$['" + key.replace("'", "\\'") + "']"


def is_non_null(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def as_text(v: Column) -> Column:
    """A string as is; any other value as compact JSON (keys sorted); JSON null as null."""
    return _without_marks(F.try_variant_get(v, "$", "string"))


def json_text(v: Column) -> Column:
    """Any value as compact JSON with sorted keys."""
    return _without_marks(F.to_json(v))


def _without_marks(text: Column) -> Column:
    return F.regexp_replace(text, f'"?{_MARK}([0-9.eE+-]++)"?', "$1")


def is_string(v: Column) -> Column:
    marked = F.startswith(F.try_variant_get(v, "$", "string"), F.lit(_MARK))
    return F.coalesce((F.schema_of_variant(v) == "STRING") & ~marked, F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(F.to_json(v).rlike(f'^(?:"{_MARK})?-?[0-9]'), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(F.to_json(v), F.lit("{")), F.lit(False))


def is_truthy(v: Column) -> Column:
    """Python truthiness of a JSON value held in a variant."""
    text = F.to_json(v)
    numeric_zero = F.regexp_extract(text, f'^(?:"{_MARK})?(-?[0-9][0-9.eE+-]*+)"?$', 1).try_cast("double") == 0
    falsy = text.isin("null", "false", '""', "[]", "{}") | F.coalesce(numeric_zero, F.lit(False))
    return v.isNotNull() & ~falsy


def first_truthy(doc: Column, keys: Sequence[str]) -> Column:
    """Variant value of the first key whose value is truthy, else null."""
    values = F.array(*[vget(doc, k) for k in keys])
    return F.try_element_at(F.filter(values, is_truthy), F.lit(1))


def first_non_null(doc: Column, keys: Sequence[str]) -> Column:
    """Variant value of the first key that is present and not JSON null, else null."""
    values = F.array(*[vget(doc, k) for k in keys])
    return F.try_element_at(F.filter(values, is_non_null), F.lit(1))


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object text in document order."""
    return F.json_object_keys(text)


def as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")
