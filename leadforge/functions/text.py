"""Text helpers shared by the rules: Unicode white space, whole words, ordered matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space: ASCII controls \t..\r, \x1c..\x1f, space, NEL,
# no-break space and the Unicode space separators, as Python's str.isspace() does.
WS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A word character for whole-word matching (letters, digits, underscore in any script).
_WORD = r"[\p{L}\p{N}_]"


def utrim(col: Column) -> Column:
    """Trim leading and trailing Unicode white space."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+$", "")


def collapse_ws(col: Column) -> Column:
    """Replace every white-space run by one space, then trim."""
    return utrim(F.regexp_replace(col, f"{WS}+", " "))


def quote(text: str) -> str:
    """A regex literal for ``text``."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def whole_word_pattern(word: str) -> str:
    """Case-insensitive whole-word pattern for a literal phrase."""
    return f"(?iu)(?<!{_WORD}){quote(word)}(?!{_WORD})"


def first_listed_word(text: Column, words: list[str], default: str) -> Column:
    """The first of ``words``, in list order, found as a whole word in ``text``."""
    expr = None
    for w in words:
        cond = F.coalesce(text.rlike(whole_word_pattern(w)), F.lit(False))
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr.otherwise(F.lit(default))


def empty_to_null(col: Column) -> Column:
    """An exactly empty string becomes null."""
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def blank(col: Column) -> Column:
    """True when the value is null, empty or only white space."""
    return col.isNull() | (utrim(col) == "")
