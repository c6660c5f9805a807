"""Sectors, cities and rounds: ordered keyword rules as CASE expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadforge import rules
from leadforge.functions.text import first_listed_word, utrim


def sector_key(raw: Column) -> Column:
    """The text sector keys are tested on: trimmed and lower-cased."""
    return F.lower(utrim(raw))


def sector_category(raw: Column, sector_keys=rules.SECTOR_KEYS, other: str = rules.OTHER_SECTOR) -> Column:
    """Category of the first key, in table order, that is a substring of the lower-cased tag."""
    return sector_of_key(sector_key(raw), sector_keys, other)


def sector_of_key(s: Column, sector_keys=rules.SECTOR_KEYS, other: str = rules.OTHER_SECTOR) -> Column:
    """Sector category of a prepared tag text (see ``sector_key``).

    The ordered (key, category) table is one array literal searched with ``filter``, which
    keeps generated code small however long the table is.
    """
    table = F.array(
        *[F.struct(F.lit(k).alias("key"), F.lit(c).alias("category")) for c, keys in sector_keys for k in keys]
    )
    hit = F.try_element_at(F.filter(table, lambda e: s.contains(e["key"])), F.lit(1))["category"]
    return F.when(s.isNull() | (s == ""), F.lit(other)).otherwise(F.coalesce(hit, F.lit(other)))


def canonical_city(raw: Column, aliases=rules.CITY_ALIASES, unknown: str = rules.DEFAULT_CITY) -> Column:
    """Trimmed city with exact aliases mapped; empty gives Unknown."""
    return city_of_trimmed(utrim(raw), aliases, unknown)


def city_of_trimmed(t: Column, aliases=rules.CITY_ALIASES, unknown: str = rules.DEFAULT_CITY) -> Column:
    """Canonical city of an already trimmed city text."""
    pairs = []
    for k, v in aliases.items():
        pairs += [F.lit(k), F.lit(v)]
    mapped = F.coalesce(F.try_element_at(F.create_map(*pairs), t), t)
    return F.when(t.isNull() | (t == ""), F.lit(unknown)).otherwise(mapped)


def round_in_text(text: Column, rounds=rules.ROUNDS) -> Column:
    """First listed round named in the text as a whole word, else Undisclosed."""
    return first_listed_word(text, rounds, rules.DEFAULT_ROUND)


def city_in_text(text: Column, cities=rules.CITIES) -> Column:
    """First listed city named in the text as a whole word, else Unknown."""
    return first_listed_word(text, cities, rules.DEFAULT_CITY)


def url_sector(url: Column, tokens=rules.URL_SECTOR_TOKENS) -> Column:
    """First known sector token among the URL's alphanumeric pieces, in URL order."""
    pieces = F.split(F.lower(url), "[^a-z0-9]+")
    known = F.array(*[F.lit(t) for t in tokens])
    hit = F.try_element_at(F.filter(pieces, lambda p: F.array_contains(known, p)), F.lit(1))
    upper = F.array(*[F.lit(t) for t in sorted(rules.UPPER_CASE_TOKENS)])
    return F.when(F.array_contains(upper, hit), F.upper(hit)).otherwise(F.initcap(hit))
