"""Posting-date parsing: calendar formats, epoch seconds and relative phrases.

All of it is native Spark expressions. The formats are matched with anchored
regular expressions (so field widths are exact and case is ignored), and the
captured fields are then checked as a real calendar date with try_to_date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.text import py_strip
from jobloom.rules import RELATIVE_UNITS

# English month names and their abbreviations, as calendar formats accept them.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june", "july", "august",
    "september", "october", "november", "december",
)
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_ISO = (
    r"(?U)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[Tt]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.[0-9]{1,6})?[Zz]?"
    r"|\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?$"
)
_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_DASH_DMY = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
_MONTH_DY = r"(?U)^([A-Za-z]+)\s+([0-9]{1,2}),\s+([0-9]{4})$"
_D_MONTH_Y = r"(?U)^([0-9]{1,2})\s+([A-Za-z]+)\s+([0-9]{4})$"
_YMD_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
_RELATIVE = r"(?U)^([0-9]+)\s*(day|week|month|year)s?\s*ago"

# Epoch seconds of 0001-01-01T00:00:00Z and of 10000-01-01T00:00:00Z.
_MIN_EPOCH = -62135596800.0
_MAX_EPOCH = 253402300800.0


def _group(s: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(s, pattern, i)


def _make(y: Column, m: Column, d: Column) -> Column:
    """The date y-m-d, or null when it is not a real date (year 1-9999)."""
    return F.when(
        y.cast("int") >= 1,
        F.try_to_date(F.concat_ws("-", y, m, d), "y-M-d"),
    )


def _time_ok(h: Column, mi: Column, s: Column) -> Column:
    return (
        (h == "")
        | ((h.cast("int") <= 23) & (mi.cast("int") <= 59) & (s.cast("int") <= 59))
    )


def _month_number(token: Column, names: tuple[str, ...]) -> Column:
    return F.array_position(F.array(*[F.lit(n) for n in names]), F.lower(token)).cast("string")


def parse_calendar_date(s: Column) -> Column:
    """The first calendar format that matches the whole (stripped) text, as a date."""
    iso_match = s.rlike(_ISO)
    h = F.concat(_group(s, _ISO, 4), _group(s, _ISO, 7))
    mi = F.concat(_group(s, _ISO, 5), _group(s, _ISO, 8))
    se = F.concat(_group(s, _ISO, 6), _group(s, _ISO, 9))
    iso = F.when(
        iso_match & _time_ok(h, mi, se),
        _make(_group(s, _ISO, 1), _group(s, _ISO, 2), _group(s, _ISO, 3)),
    )
    a, b, y = (_group(s, _SLASH, i) for i in (1, 2, 3))
    slash = F.when(s.rlike(_SLASH), F.coalesce(_make(y, a, b), _make(y, b, a)))
    dash = F.when(
        s.rlike(_DASH_DMY),
        _make(_group(s, _DASH_DMY, 3), _group(s, _DASH_DMY, 2), _group(s, _DASH_DMY, 1)),
    )
    tok1 = _group(s, _MONTH_DY, 1)
    month_dy = F.when(
        s.rlike(_MONTH_DY),
        F.coalesce(
            _make(_group(s, _MONTH_DY, 3), _month_number(tok1, MONTH_NAMES), _group(s, _MONTH_DY, 2)),
            _make(_group(s, _MONTH_DY, 3), _month_number(tok1, MONTH_ABBREVIATIONS), _group(s, _MONTH_DY, 2)),
        ),
    )
    tok2 = _group(s, _D_MONTH_Y, 2)
    d_month_y = F.when(
        s.rlike(_D_MONTH_Y),
        F.coalesce(
            _make(_group(s, _D_MONTH_Y, 3), _month_number(tok2, MONTH_NAMES), _group(s, _D_MONTH_Y, 1)),
            _make(_group(s, _D_MONTH_Y, 3), _month_number(tok2, MONTH_ABBREVIATIONS), _group(s, _D_MONTH_Y, 1)),
        ),
    )
    ymd = F.when(
        s.rlike(_YMD_SLASH),
        _make(_group(s, _YMD_SLASH, 1), _group(s, _YMD_SLASH, 2), _group(s, _YMD_SLASH, 3)),
    )
    return F.coalesce(iso, slash, dash, month_dy, d_month_y, ymd)


def parse_epoch_date(s: Column) -> Column:
    """UTC date of a number of epoch seconds; null when out of the calendar's range."""
    v = s.try_cast("double")
    return F.when(
        s.rlike(_NUMBER) & (v >= _MIN_EPOCH) & (v < _MAX_EPOCH),
        F.to_date(F.timestamp_seconds(v)),
    )


def parse_relative_date(s: Column, as_of: _dt.date) -> Column:
    """'N day(s)/week(s)/month(s)/year(s) ago' counted back from as_of."""
    low = F.lower(s)
    n = _group(low, _RELATIVE, 1).try_cast("long")
    unit = _group(low, _RELATIVE, 2)
    unit_days = F.create_map(*[x for k, v in RELATIVE_UNITS.items() for x in (F.lit(k), F.lit(v))])[unit]
    limit = (as_of - _dt.date(1, 1, 1)).days
    days = F.when(n <= F.lit(limit) / unit_days, n * unit_days)
    return F.when(low.rlike(_RELATIVE) & days.isNotNull(), F.date_sub(F.lit(as_of), days.cast("int")))


def parse_posting_date(raw: Column, as_of: _dt.date) -> Column:
    """Raw posting text to a date: calendar formats, then epoch seconds, then 'N units ago'."""
    s = py_strip(raw)
    return F.when(
        s.isNotNull() & (s != ""),
        F.coalesce(parse_calendar_date(s), parse_epoch_date(s), parse_relative_date(s, as_of)),
    )
