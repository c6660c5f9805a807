"""Funding amounts: find a mention in card text, and convert raw text to USD millions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadforge import rules
from leadforge.functions.text import WS, utrim

_NO_LETTER = r"(?<!\p{L})"
# Currency, number (starts and ends with a digit) and an optional unit, units tried in order.
AMOUNT_MENTION = (
    r"(?iu)(US\$|" + _NO_LETTER + r"USD|" + _NO_LETTER + r"INR|₹|\$|" + _NO_LETTER + r"Rs\.|"
    + _NO_LETTER + r"Rs)" + WS + r"*([0-9](?:[0-9,.]*[0-9])?)(?:" + WS
    + r"*(Mn|Bn|Cr|Lakh|million|billion|crore))?"
)


def amount_mention(card_text: Column) -> Column:
    """Leftmost amount mention as 'currency number unit', or Undisclosed."""
    cur = F.regexp_extract(card_text, AMOUNT_MENTION, 1)
    num = F.regexp_extract(card_text, AMOUNT_MENTION, 2)
    unit = F.regexp_extract(card_text, AMOUNT_MENTION, 3)
    joined = F.concat_ws(" ", cur, num, F.when(unit != "", unit))
    return F.when(F.coalesce(card_text.rlike(AMOUNT_MENTION), F.lit(False)), joined).otherwise(
        F.lit("Undisclosed")
    )


# First run of digits and dots that holds a digit.
_NUMBER_RUN = r"[0-9.]*[0-9][0-9.]*"


def amount_key(raw: Column) -> Column:
    """The text the amount rules test: trimmed, lower-cased, commas removed."""
    return F.regexp_replace(F.lower(utrim(raw)), ",", "")


def usd_millions(raw: Column, inr_rate: str = rules.INR_CRORE_TO_USD_MN) -> Column:
    """Raw amount text to US dollar millions (2 decimals), or null when unknown."""
    return usd_millions_of_key(amount_key(raw), inr_rate)


def usd_millions_of_key(s: Column, inr_rate: str = rules.INR_CRORE_TO_USD_MN) -> Column:
    """USD millions from a prepared amount text (see ``amount_key``).

    Arithmetic is exact decimal, rounded half up, then returned as a double.
    """
    num = F.regexp_extract(s, _NUMBER_RUN, 0)
    v = F.when(num != "", num.try_cast("decimal(30,10)"))
    rate = F.lit(inr_rate).cast("decimal(10,6)")
    dollar = s.contains("$") | s.contains("usd")
    rupee = s.contains("₹") | s.contains("inr") | s.contains("rs")
    usd = (
        F.when(dollar & (s.contains("bn") | s.contains("billion")), v * F.lit(1000))
        .when(dollar, v)
        .when(rupee & s.contains("cr"), v * rate)
        .when(rupee & s.contains("lakh"), F.lit(None))
        .when(rupee, v * rate)
    )
    usd = F.when(s.isin(*rules.UNDISCLOSED_AMOUNTS) | s.isNull(), F.lit(None)).otherwise(usd)
    return F.round(usd.cast("decimal(38,10)"), 2).cast("double")
