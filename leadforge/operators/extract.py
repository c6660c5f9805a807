"""Card pieces to raw funding records: names, amounts, rounds, sectors, investors, cities,
dates and article URLs, all as Spark expressions over the cards table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge import rules
from leadforge.functions.amounts import amount_mention
from leadforge.functions.categories import city_in_text, round_in_text, url_sector
from leadforge.functions.investors import investors_in_text
from leadforge.functions.text import WS, collapse_ws, quote, utrim


def _non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def name_raw(cards: DataFrame) -> Column:
    """First h2 text, else first h3, else the page title, else Unknown."""
    return F.coalesce(_non_empty(F.col("h2")), _non_empty(F.col("h3")), _non_empty(F.col("page_title")), F.lit("Unknown"))


def clean_name(raw: Column, site_names: list[str]) -> Column:
    """Drop a trailing '| site name' and a trailing '- Funding', collapse spaces; empty is Unknown."""
    name = utrim(raw)
    if site_names:
        sites = "|".join(quote(s) for s in site_names)
        name = F.regexp_replace(name, f"(?iu){WS}*\\|{WS}*(?:{sites}){WS}*$", "")
    name = F.regexp_replace(name, f"(?iu){WS}*-{WS}*funding{WS}*$", "")
    name = collapse_ws(name)
    return F.when(name == "", F.lit("Unknown")).otherwise(name)


# Dates written in card text: 'Jan 15, 2024' and '15 January 2024'.
TEXT_DATE_SHORT = rf"\b[A-Z][a-z]{{2}}{WS}+[0-9]{{1,2}},{WS}+[0-9]{{4}}\b"
TEXT_DATE_LONG = rf"\b[0-9]{{1,2}}{WS}+[A-Z][a-z]+{WS}+[0-9]{{4}}\b"


def date_in_card() -> Column:
    """First of: card time, page time, published-time meta, then dates written in the text."""
    return F.coalesce(
        _non_empty(utrim(F.col("card_time"))),
        _non_empty(utrim(F.col("page_time"))),
        _non_empty(utrim(F.col("meta_time"))),
        _non_empty(F.regexp_extract(F.col("card_text"), TEXT_DATE_SHORT, 0)),
        _non_empty(F.regexp_extract(F.col("card_text"), TEXT_DATE_LONG, 0)),
    )


def article_url(href: Column, base_url: Column) -> Column:
    """The card's first link made absolute against the page origin; the base URL without one."""
    h = utrim(href)
    origin = F.regexp_extract(base_url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    relative = F.when(h.startswith("/"), F.concat(origin, h)).otherwise(F.concat(origin, F.lit("/"), h))
    absolute = F.when(h.startswith("http://") | h.startswith("https://"), h).otherwise(relative)
    return F.when(href.isNull(), base_url).otherwise(absolute)


def sector_label(tag_texts: Column, url: Column) -> Column:
    """First tag-like text of 2 to 50 characters, else a sector token of the URL, else Unknown."""
    tag = F.try_element_at(F.filter(tag_texts, lambda t: F.char_length(t).between(2, 50)), F.lit(1))
    return F.coalesce(tag, url_sector(url), F.lit("Unknown"))


def extract_fields(cards: DataFrame, site_names: list[str]) -> DataFrame:
    """Cards (with their page's ``base_url`` and ``source``) plus each extracted raw field,
    before defaults. Texts used by several rules are prepared once per card."""
    with_url = cards.withColumn("_url", article_url(F.col("href"), F.col("base_url")))
    return with_url.select(
        "*",
        name_raw(with_url).alias("name_raw"),
        clean_name(name_raw(with_url), site_names).alias("_name"),
        amount_mention(F.col("card_text")).alias("_amount"),
        round_in_text(F.col("card_text")).alias("_round"),
        sector_label(F.col("tag_texts"), F.col("_url")).alias("_sector"),
        investors_in_text(F.col("card_text")).alias("_investors"),
        city_in_text(F.col("card_text")).alias("_city"),
        date_in_card().alias("_date"),
    )


# What ``records`` needs besides page and card number.
RECORD_FIELDS = ("_name", "_amount", "_round", "_sector", "_investors", "_city", "_date", "_url", "base_url", "source")


def records(fields: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The nine raw fields with their defaults for null or empty values (plus ``keep``)."""
    def dflt(c: str, default: str) -> Column:
        return F.coalesce(_non_empty(F.col(c)), F.lit(default))

    return fields.select(
        "page_id",
        "card_pos",
        dflt("_name", "Unknown").alias("startup_name"),
        dflt("_amount", "Undisclosed").alias("funding_amount"),
        dflt("_round", rules.DEFAULT_ROUND).alias("funding_round"),
        dflt("_sector", "Unknown").alias("sector"),
        dflt("_investors", rules.DEFAULT_INVESTORS).alias("investor_names"),
        dflt("_city", rules.DEFAULT_CITY).alias("city"),
        _non_empty(F.col("_date")).alias("date_published"),
        F.coalesce(_non_empty(F.col("_url")), F.col("base_url")).alias("article_url"),
        F.col("source").alias("source"),
        *keep,
    )
