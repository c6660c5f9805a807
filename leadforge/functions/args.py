"""Request arguments arrive as untyped text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadforge.functions.text import WS


def leading_integer(raw: Column) -> Column:
    """Optional sign and digits after leading spaces ('5abc' is 5, '7.9' is 7), as a double;
    null when the text does not start with a number."""
    digits = F.regexp_extract(raw, f"^{WS}*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("double"))


def given_text(raw: Column) -> Column:
    """A text argument that counts only when present and not empty."""
    return F.when(raw != "", raw)
