"""Publication dates: parse raw text by nine formats in order, as written (no zone shift)."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions.text import collapse_ws

# English month names and their three-letter abbreviations.
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
MONTH_ABBR = [m[:3] for m in MONTHS]

_Y = r"([0-9]{4})"
_M = r"(1[0-2]|0[1-9]|[1-9])"
_D = r"(3[01]|[12][0-9]|0[1-9]|[1-9])"
_TIME = r"(?:2[0-3]|[01][0-9]|[0-9]):(?:[0-5][0-9]|[0-9]):(?:6[01]|[0-5][0-9]|[0-9])"
_FULL = "(" + "|".join(MONTHS) + ")"
_ABBR = "(" + "|".join(MONTH_ABBR) + ")"

# (pattern, group of year, group of month, group of day, month given by name)
FORMATS = [
    (rf"(?i)^{_Y}-{_M}-{_D}T{_TIME}(?:(?-i:Z)|[+-][0-9]{{2}}:?[0-5][0-9])$", 1, 2, 3, False),
    (rf"(?i)^{_Y}-{_M}-{_D}T{_TIME}$", 1, 2, 3, False),
    (rf"^{_Y}-{_M}-{_D}$", 1, 2, 3, False),
    (rf"(?i)^{_FULL} {_D}, {_Y}$", 3, 1, 2, True),
    (rf"(?i)^{_ABBR} {_D}, {_Y}$", 3, 1, 2, True),
    (rf"(?i)^{_D} {_FULL} {_Y}$", 3, 2, 1, True),
    (rf"(?i)^{_D} {_ABBR} {_Y}$", 3, 2, 1, True),
    (rf"^{_D}/{_M}/{_Y}$", 3, 2, 1, False),
    (rf"^{_M}/{_D}/{_Y}$", 3, 1, 2, False),
]


def _month_number(name: Column) -> Column:
    pairs = []
    for i, m in enumerate(MONTHS, start=1):
        pairs += [F.lit(m), F.lit(i), F.lit(m[:3]), F.lit(i)]
    return F.create_map(*pairs)[F.lower(name)]


def date_text(raw: Column) -> Column:
    """The text the formats are tried on: trimmed, white-space runs collapsed."""
    return collapse_ws(raw)


def _ymd_text(s: Column, formats) -> Column:
    """'year-month-day' text of the first of ``formats`` whose pattern matches the whole
    text (month may be a name), or null.

    The formats become one anchored alternation tried left to right, so the first format
    that matches wins. Only one alternative takes part in a match, and a group that takes
    no part is replaced by nothing, so one rewrite gathers its year, month and day.
    """
    alternatives, years, months, days = [], [], [], []
    base = 0
    for pattern, gy, gm, gd, _named in formats:
        flags = "(?i)" if pattern.startswith("(?i)") else "(?-i)"
        body = pattern[4:] if pattern.startswith("(?i)") else pattern
        body = body.lstrip("^").rstrip("$")
        alternatives.append(f"(?:{flags}{body})")
        years.append(f"${base + gy}")
        months.append(f"${base + gm}")
        days.append(f"${base + gd}")
        base += re.compile(body.replace("(?-i:Z)", "Z")).groups
    combined = "^(?:" + "|".join(alternatives) + ")$"
    replacement = "".join(years) + "-" + "".join(months) + "-" + "".join(days)
    return F.when(s.rlike(combined), F.regexp_replace(s, combined, replacement))


def _to_date(ymd: Column) -> Column:
    parts = F.split(ymd, "-")
    month = F.coalesce(_month_number(parts[1]).cast("string"), parts[1])
    return F.try_to_date(F.concat_ws("-", parts[0], month, parts[2]), "y-M-d")


def parse_date_text(s: Column) -> Column:
    """The written calendar date of a prepared text (see ``date_text``), or null when no
    format yields a real date.

    Only the last format (M/d/yyyy) can rescue a text whose earlier matching format gave
    an impossible date (d/M/yyyy with a month over 12), so the first eight formats choose
    one candidate text and the last is tried on its own.
    """
    return F.coalesce(_to_date(_ymd_text(s, FORMATS[:-1])), _to_date(_ymd_text(s, FORMATS[-1:])))


def with_published_date(df: DataFrame, column: str, as_of: _dt.date) -> DataFrame:
    """Replace ``column`` by its parsed date (``as_of`` when unparsable) and add
    ``date_was_estimated``. Prepared text and parse result are separate projections so
    neither is recomputed per format."""
    return (
        df.withColumn("_date_text", date_text(F.col(column)))
        .withColumn("_date_parsed", parse_date_text(F.col("_date_text")))
        .withColumn("date_was_estimated", F.col("_date_parsed").isNull())
        .withColumn(column, F.coalesce(F.col("_date_parsed"), F.lit(as_of)))
        .drop("_date_text", "_date_parsed")
    )
