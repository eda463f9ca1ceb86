"""Standardise sale dates written in mixed formats.

A date text is trimmed, its time part (``T`` or a space followed by ``h:mm``
and everything after it) is dropped without applying any zone, and the rest is
parsed with an ordered list of patterns; the first that yields a valid
calendar date wins, so month-first beats day-first when both are valid. Text
that no pattern accepts gets one repair pass: two two-digit groups split by
white space are joined when a ``-``, ``/`` or white space follows, remaining
white-space runs become ``-``, and the patterns are tried again.

Everything is built from ``regexp_replace`` and ``try_to_date`` inside one
``coalesce``, which stops at the first non-null pattern; text that begins with a
date written yyyy-MM-dd, the common case, is only cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date patterns, in the order they are tried (Spark datetime patterns;
# M and d take one or two digits; month names are English).
DATE_PATTERNS = [
    "yyyy-M-d",
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy M d",
    "yyyy/M/d",
    "M-d-yyyy",
    "d-M-yyyy",
    "yyyyMMdd",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
]

# The shape a text must have for each pattern to be tried. Parsing failures
# are costly (the parser raises internally), so a cheap regular-expression
# test first rules out patterns that cannot match.
_SHAPES = {
    "yyyy-M-d": r"^\d{4}-\d{1,2}-\d{1,2}$",
    "M/d/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "d/M/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "yyyy M d": r"^\d{4} \d{1,2} \d{1,2}$",
    "yyyy/M/d": r"^\d{4}/\d{1,2}/\d{1,2}$",
    "M-d-yyyy": r"^\d{1,2}-\d{1,2}-\d{4}$",
    "d-M-yyyy": r"^\d{1,2}-\d{1,2}-\d{4}$",
    "yyyyMMdd": r"^\d{8}$",
    "MMMM d, yyyy": r"^[A-Za-z]+ \d{1,2}, \d{4}$",
    "MMM d, yyyy": r"^[A-Za-z]+ \d{1,2}, \d{4}$",
    "d MMMM yyyy": r"^\d{1,2} [A-Za-z]+ \d{4}$",
    "d MMM yyyy": r"^\d{1,2} [A-Za-z]+ \d{4}$",
}

_EDGE_SPACE = r"^\s+|\s+$"
_TIME_PART = r"[T ]\d{1,2}:\d{2}.*$"
_SPLIT_PAIR = r"(\d{2})\s+(\d{2})([-/\s])"
_SPACE_RUN = r"\s+"


def trim_space(c: Column) -> Column:
    """Remove white space (not only blanks) at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def strip_time(c: Column) -> Column:
    """Drop a trailing time-of-day part and anything after it (zone included)."""
    return F.regexp_replace(c, _TIME_PART, "")


def _repair(trimmed: Column) -> Column:
    joined = F.regexp_replace(trimmed, _SPLIT_PAIR, "$1$2$3")
    return F.regexp_replace(joined, _SPACE_RUN, "-")


def _try_pattern(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(_SHAPES[pattern]), F.try_to_date(text, pattern))


# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def _month_number(name: Column) -> Column:
    """Month number of a lower-case English month name or abbreviation."""
    pairs = [
        x
        for i, month in enumerate(MONTH_NAMES)
        for key in dict.fromkeys([month, month[:3]])
        for x in (F.lit(key), F.lit(i + 1))
    ]
    return F.create_map(*pairs)[name]

# Numeric shapes, each rewritten to year-month-day text. The separators of a
# shape must be the same character twice.
_YEAR_FIRST = r"^(\d{4})([-/ ])(\d{1,2})\2(\d{1,2})$"
_COMPACT = r"^(\d{4})(\d{2})(\d{2})$"
_YEAR_LAST = r"^(\d{1,2})([-/])(\d{1,2})\2(\d{4})$"
# Month-name shapes: "July 22, 2023" or "Jul 22, 2023"; "22 July 2023" or "22 Jul 2023".
_NAME_FIRST = r"^([A-Za-z]+) (\d{1,2}), (\d{4})$"
_DAY_FIRST = r"^(\d{1,2}) ([A-Za-z]+) (\d{4})$"


def _named(text: Column, shape: str, year: int, month: int, day: int) -> Column:
    """Year-month-day text of a month-name shape, from its capture groups."""
    name = F.lower(F.regexp_extract(text, shape, month))
    return F.concat(
        F.regexp_extract(text, shape, year),
        F.lit("-"),
        _month_number(name).cast("string"),
        F.lit("-"),
        F.regexp_extract(text, shape, day),
    )


def _parse(text: Column, day_first: bool = False) -> Column:
    """The first reading of ``text`` under the pattern list that is a valid
    date, or null. With ``day_first``, the day-first patterns of year-last
    text come before the month-first ones.

    Each shape of text is rewritten to year-month-day text and parsed once;
    only a year-last shape has a second reading. This is the same
    as trying every pattern in order (shapes of different patterns never
    overlap), with two parses instead of twelve, which keeps the expression
    small enough for whole-stage code generation.
    """
    month_day, day_month = "$4-$1-$3", "$4-$3-$1"
    if day_first:
        month_day, day_month = day_month, month_day
    first = (
        F.when(text.rlike(_YEAR_FIRST), F.regexp_replace(text, _YEAR_FIRST, "$1-$3-$4"))
        .when(text.rlike(_COMPACT), F.regexp_replace(text, _COMPACT, "$1-$2-$3"))
        .when(text.rlike(_YEAR_LAST), F.regexp_replace(text, _YEAR_LAST, month_day))
        .when(text.rlike(_NAME_FIRST), _named(text, _NAME_FIRST, 3, 1, 2))
        .when(text.rlike(_DAY_FIRST), _named(text, _DAY_FIRST, 3, 2, 1))
    )
    second = F.when(text.rlike(_YEAR_LAST), F.regexp_replace(text, _YEAR_LAST, day_month))
    return F.coalesce(F.try_to_date(first, "yyyy-M-d"), F.try_to_date(second, "yyyy-M-d"))


# Edge white space and a time part in one pass: removing both at once gives
# the same text as trimming first and then dropping the time part.
_EDGE_SPACE_OR_TIME = r"^\s+|[T ]\d{1,2}:\d{2}.*$|\s+$"
# The standard form, with or without a time part, needs no rewriting. A cast reads
# years from 1000 on as the patterns do.
_STANDARD = r"^[1-9]\d{3}-\d{2}-\d{2}([T ]\d{1,2}:\d{2}.*)?\z"


def standardize_date(c: Column, day_first: bool = False) -> Column:
    """Calendar date of a raw date text, or null when no pattern accepts it.

    ``day_first`` decides how a text such as 03/04/2023 or 3-4-2023 is read when
    both readings are dates; whether a text has a date does not depend on it.
    """
    core = F.regexp_replace(c, _EDGE_SPACE_OR_TIME, "")
    rewritten = F.coalesce(_parse(core, day_first), _parse(strip_time(_repair(trim_space(c))), day_first))
    return F.when(c.rlike(_STANDARD), c.substr(1, 10).try_cast("date")).otherwise(rewritten)


def first_pass_date(c: Column) -> Column:
    """The standard date before any repair: the patterns on the trimmed,
    time-stripped text."""
    return _parse(F.regexp_replace(c, _EDGE_SPACE_OR_TIME, ""))


def repaired_text(c: Column) -> Column:
    """The text the repair pass parses: split digit pairs joined, white-space
    runs turned into ``-``, time part dropped."""
    return strip_time(_repair(trim_space(c)))


def has_time_part(c: Column) -> Column:
    """True when standardisation removes a time part; false for null."""
    trimmed = trim_space(c)
    return F.coalesce(trimmed != strip_time(trimmed), F.lit(False))


def date_pattern(c: Column) -> Column:
    """Name of the first pattern that accepts the text.

    ``repaired`` when only the repair pass parses it, ``unparseable`` when
    nothing does (empty text included), null for a null date.
    """
    core = strip_time(trim_space(c))
    rule = F.when(c.isNull(), F.lit(None))
    for p in DATE_PATTERNS:
        rule = rule.when(_try_pattern(core, p).isNotNull(), F.lit(p))
    repaired = _parse(strip_time(_repair(trim_space(c))))
    return rule.when(repaired.isNotNull(), F.lit("repaired")).otherwise(F.lit("unparseable"))


def slash_readings(c: Column) -> tuple[Column, Column]:
    """Month-first and day-first readings of a slash-separated date."""
    core = strip_time(trim_space(c))
    return _try_pattern(core, "M/d/yyyy"), _try_pattern(core, "d/M/yyyy")
