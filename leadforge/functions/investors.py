"""Investor names: take them after trigger phrases, and split stored lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadforge import rules
from leadforge.functions.text import WS, quote, utrim

_AND = r"(?<![\p{L}\p{N}_])and(?![\p{L}\p{N}_])"


def _parts(chunk: Column, pattern: str) -> Column:
    parts = F.transform(F.split(chunk, pattern), lambda p: utrim(p))
    return F.filter(parts, lambda p: p != "")


def investors_in_text(text: Column, triggers=rules.INVESTOR_TRIGGERS) -> Column:
    """Names after the first trigger (in list order) that yields any, joined by ', '."""
    options = []
    for trig in triggers:
        tail = F.regexp_extract(text, f"(?iu){quote(trig)}([^.\\n]*)", 1)
        found = F.coalesce(F.lower(text).contains(trig.lower()), F.lit(False))
        chunk = F.regexp_replace(tail, r"^[ \t:\-]+|[ \t:\-]+$", "")
        chunk = F.regexp_replace(chunk, f"{WS}+", " ")
        parts = _parts(chunk, f"(?iu),|{_AND}")
        options.append(F.when(found & (F.size(parts) > 0), F.array_join(parts, ", ")))
    return F.coalesce(*options, F.lit(rules.DEFAULT_INVESTORS))


def investor_list(names: Column, split_on_and: bool = False, case_insensitive_and: bool = False) -> Column:
    """Distinct investors of a stored list: split on commas (and optionally the word and),
    trimmed, with empty parts and Unknown dropped."""
    pattern = ","
    if split_on_and:
        pattern = ("(?iu)" if case_insensitive_and else "(?u)") + "," + "|" + _AND
    parts = _parts(names, pattern)
    parts = F.filter(parts, lambda p: p != rules.DEFAULT_INVESTORS)
    return F.array_distinct(parts)
