"""Replacement of personal data by invented data of the same kind.

Every e-mail address, phone number, card number, bank account (IBAN), social security number
(123-45-6789), IP address, access token and titled name is replaced by a surrogate that depends only on a secret key and the entity, so the same
entity gets the same surrogate in every document. Numbers go through a keyed permutation
of all numbers of their length, which can't map two of them to one. Names and addresses are
spelled from a keyed hash; a pass over all distinct ones finds surrogates that coincide,
and all but one of their owners are spelled anew.

The last nine digits of a phone number are replaced, so it has one surrogate with or without
country code, however it is written. Addresses get a domain reserved for examples.

A phone number is known by a plus sign, brackets or the way its digits are grouped; digits
in one piece, or in threes like any large number, are not taken for one. Names without a
title and postal addresses are not recognized, and a name has up to eight words.

Repeats in the patterns are bounded or possessive (``*+``): the regex engine goes one call
deeper for each turn of a group it may have to step back from, and starts over at each title.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.session import checkpointed

_SMALL_TABLE = 100_000  # rows that may be broadcast

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MEN, _WOMEN = r"Mr|Herr|Monsieur|Señor|Sr|Господин", r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9][A-Za-z0-9.-]{0,250}\.[A-Za-z]{2,24}"
TOKEN = r"""(?i:token|secret|password|api[_-]?key)\s?[=:]\s?["']?[A-Za-z0-9+/_-]{16,128}"""
PHONE = r"(?<![0-9+])\+?(?:[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
PLAIN_PHONE = r"(?<![0-9+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
# 555-123-4567; 030 12345678; 020 7946 0958; 01 23 45 67 89; 030 12 34 56 78; 612 34 56 78; 8 495 123-45-67
_GROUPED = "|".join([
    r"(?:1[ .-])?[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}",
    r"0[1-9][0-9]{0,4}(?: ?[/-] ?|[ .])[0-9]{5,8}(?:-[0-9]{1,4})?",
    r"0[1-9][0-9]{1,3}(?: ?[/-] ?|[ .])[0-9]{3,4}[ .-][0-9]{3,4}",
    r"0[1-9](?:[ .-][0-9]{2}){4}",
    r"0[1-9][0-9]{1,3}(?: ?[/-] ?| )[0-9]{2}(?: [0-9]{2}){2,3}",
    r"[6-9][0-9]{2}(?:[ -][0-9]{2}){3}",
    r"(?:[78][ -]?)?(?:\([0-9]{3}\)|[0-9]{3})[ -]?[0-9]{3}[ -][0-9]{2}[ -][0-9]{2}",
])
GROUPED_PHONE = rf"(?<![0-9A-Za-z+]|[0-9][.,/-])(?:{_GROUPED})(?![0-9A-Za-z]|[.,/-][0-9])"
CARD = r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])"
IBAN = r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9][A-Z0-9]{3}){1,6}(?: ?[0-9][A-Z0-9]{0,2})?(?![0-9A-Za-z])"
SOCIAL_SECURITY = r"(?<![0-9A-Za-z+]|[0-9]-)[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z]|-[0-9])"
IP = rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])"
_LEARNED = r"Dr|Dra|Prof|Doctora?|Doktor|Docteur|Professor|Professeur|Profesora?|Доктор|Профессор"
_TITLES = rf"(?:(?:{_MEN}|{_WOMEN}|{_LEARNED})\.? (?:(?:med|dent|vet|jur|iur|phil|rer|nat|pol|oec|h\. ?c)\. ){{0,8}}+){{1,8}}+"
_PARTICLES = r"(?:(?:von|van|vom|zu|zur|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|ten|ter) ){0,6}+"
_NAME_WORD = rf"{_PARTICLES}(?!(?:{_MEN}|{_WOMEN}|{_LEARNED})(?!\p{{L}}))\p{{Lu}}(?:[\p{{L}}'’-]+|\.(?= \p{{Lu}}))"
NAME = rf"(?<!\p{{L}}){_TITLES}{_NAME_WORD}(?: {_NAME_WORD}){{0,7}}+"
ENTITY = "|".join([EMAIL, TOKEN, IBAN, SOCIAL_SECURITY, PHONE, PLAIN_PHONE, GROUPED_PHONE, CARD, IP, NAME])
# Each entity has one of these characters or a title. Most texts have neither, which is quickly seen.
_SIGNS = "[0-9@=:]"
_TITLE = rf"(?=[{''.join(sorted({t[0] for t in f'{_MEN}|{_WOMEN}|{_LEARNED}'.split('|')}))}])(?<!\p{{L}})(?:{_MEN}|{_WOMEN}|{_LEARNED})\.? "

# One syllable for each of the sixteen hexadecimal digits.
_LATIN = "ba ce di fo gu la me ni po ru sa te vi zo ka lu".split()
_CYRILLIC = "ба це ди фо гу ла ме ни по ру са те ви зо ка лу".split()


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _permuted(digits: Column, key: str) -> Column:
    """Another string of as many digits; different ones stay different (a Feistel network)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    sides = F.struct(
        F.substring(digits, F.lit(1), half).alias("one"), F.substring(digits, half + 1, F.length(digits) - half).alias("other")
    )

    def turned(number: int) -> Callable[[Column], Column]:
        def turn(pair: Column) -> Column:
            size = F.pow(F.lit(10), F.length(pair["other"])).cast("bigint")
            moved = F.pmod(pair["other"].cast("bigint") + F.pmod(F.xxhash64(F.lit(f"{key}/{number}"), pair["one"]), size), size)
            return F.struct(F.lpad(moved.cast("string"), F.length(pair["other"]), F.lit("0")).alias("one"), pair["one"].alias("other"))

        return turn

    for number in range(4):  # an even number of turns, so that both halves are back in place
        sides = _let(sides, turned(number))
    return _let(sides, lambda pair: F.concat(pair["one"], pair["other"]))


def _in_format(value: Column, replacement: Column) -> Column:
    """``value`` with its digits replaced in order."""
    return _let(replacement, lambda digits: F.aggregate(
        F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)),
        F.struct(F.lit("").alias("done"), F.lit(1).alias("next")),
        lambda a, c: F.struct(
            F.concat(a["done"], F.when(c.rlike("[0-9]"), F.substring(digits, a["next"], F.lit(1))).otherwise(c)).alias("done"),
            (a["next"] + c.rlike("[0-9]").cast("int")).alias("next"),
        ),
        lambda a: a["done"],
    ))


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number; it is a multiple of ten for a valid one."""
    each = F.transform(
        F.reverse(F.regexp_extract_all(digits, F.lit("[0-9]"), F.lit(0))),
        lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(each, F.lit(0), lambda a, d: a + d)


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = _permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    checked = _let(body, lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(luhn_sum(digits) % 10 == 0, _in_format(value, checked)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Country and trunk codes come first and may be left out, so only the end is replaced."""
    return _let(_digits(value), lambda digits: _in_format(
        value, F.concat(F.substring(digits, F.lit(1), F.greatest(F.length(digits) - 9, F.lit(0))), _permuted(F.right(digits, F.lit(9)), key))
    ))


def iban_rest(account: Column) -> Column:
    """The remainder by 97 of an account number without spaces; it is 1 for a valid one."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, F.lit(1), F.lit(4)))
    values = F.transform(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97)


def _iban(value: Column, key: str) -> Column:
    """Country and letters stay; what is no valid account number stays as a whole."""
    account = F.replace(value, F.lit(" "), F.lit(""))
    body = _permuted(F.substring(_digits(value), F.lit(3), F.length(value)), key)

    def checked(new: Column) -> Column:
        blank = F.replace(_in_format(value, F.concat(F.lit("00"), new)), F.lit(" "), F.lit(""))
        return F.concat(F.lpad((98 - iban_rest(blank)).cast("string"), 2, "0"), new)

    return F.when(iban_rest(account) == 1, _in_format(value, _let(body, checked))).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    sides = F.array(*[parts[k].cast("int") * 256 + parts[k + 1].cast("int") for k in (0, 2)])

    def turned(number: int) -> Callable[[Column], Column]:
        return lambda pair: F.array(F.pmod(pair[1] + F.pmod(F.xxhash64(F.lit(f"{key}/{number}"), pair[0]), F.lit(65536)), F.lit(65536)).cast("int"), pair[0])

    for number in range(4):
        sides = _let(sides, turned(number))
    return _let(sides, lambda pair: F.concat_ws(".", *[x.cast("int").cast("string") for k in (0, 1) for x in (F.floor(pair[k] / 256), pair[k] % 256)]))


def _token(value: Column, key: str) -> Column:
    secret = F.regexp_extract(value, "[A-Za-z0-9+/_-]{16,128}$", 0)
    before = F.substring(value, F.lit(1), F.length(value) - F.length(secret))
    return F.concat(before, F.substring(F.sha2(F.concat(F.lit(key), secret), 512), F.lit(1), F.length(secret)))


def _spelled(word: Column, key: str, tries: Column, syllables: int) -> Column:
    """A pronounceable word in the script of ``word``; every further try is one syllable longer."""
    digest = F.sha2(F.concat_ws("/", F.lit(key), tries.cast("string"), word), 256)
    letters = F.regexp_extract_all(F.substring(digest, F.lit(1), tries + syllables), F.lit("."), F.lit(0))

    def spell(syllable_of: list[str]) -> Column:
        table = F.array(*map(F.lit, syllable_of))
        return F.array_join(F.transform(letters, lambda c: F.get(table, F.conv(c, 16, 10).cast("int"))), "")

    return F.when(word.rlike(r"\p{IsCyrillic}"), spell(_CYRILLIC)).otherwise(spell(_LATIN))


def _email(value: Column, key: str, tries: Callable[[Column], Column], syllables: int) -> Column:
    """An address at example.com, .net or .org; ones that differ only in case of letters stay equal."""
    same = F.lower(value)
    ending = F.regexp_extract(same, r"\.(com|net|org)$", 1)
    return F.concat(_spelled(same, key, tries(same), syllables + 6), F.lit("@example."), F.when(ending == "", "com").otherwise(ending))


def _name_words(value: Column) -> Column:
    return F.split(F.regexp_replace(value, f"^{_TITLES}", ""), " ")


def _name(value: Column, key: str, tries: Callable[[Column], Column], syllables: int) -> Column:
    """Titles kept, first names by the title's gender, and a last name that is the same with or without first names."""
    titles = F.regexp_extract(value, f"^{_TITLES}", 0)
    woman = titles.rlike(rf"(?<!\p{{L}})(?:{_WOMEN}|Dra|Doctora|Profesora)(?!\p{{L}})")

    def given(word: Column) -> Column:
        ending = F.when(word.rlike(r"\p{IsCyrillic}"), F.when(woman, "на").otherwise("н")).otherwise(F.when(woman, "na").otherwise("n"))
        return F.initcap(F.concat(_spelled(word, f"{key}/given", tries(word), syllables), ending))

    def renamed(words: Column) -> Column:
        last = F.element_at(words, -1)
        family = F.initcap(_spelled(last, f"{key}/family", tries(last), syllables))
        return F.array_join(F.array_append(F.transform(F.slice(words, F.lit(1), F.size(words) - 1), given), family), " ")

    return F.concat(titles, _let(_name_words(value), renamed))


def surrogate(entity: Column, key: str, tries: Callable[[Column], Column], syllables: int) -> Column:
    """The replacement of one match of ``ENTITY``; numbers that only look like cards stay."""
    return (
        F.when(entity.contains("@"), _email(entity, key, tries, syllables))
        .when(entity.rlike("^[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+$"), _ip(entity, key))
        .when(entity.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), _in_format(entity, _permuted(_digits(entity), key)))
        .when(entity.rlike("^[A-Z]{2}[0-9]{2}"), _iban(entity, key))
        .when(entity.rlike(f"^[+(]|[(]|^(?:{_GROUPED})$"), _phone(entity, key))
        .when(entity.rlike("^[0-9]"), _card(entity, key))
        .when(entity.rlike("[=:]"), _token(entity, key))
        .otherwise(_name(entity, key, tries, syllables))
    )


def _repeated_spellings(entities: DataFrame, key: str, syllables: int) -> DataFrame:
    """``(word, tries)`` for the words whose surrogate must be spelled anew to stay distinct.

    ``entities`` has a column ``entity``. Of words with equal surrogates the first in the
    alphabet keeps its own; the others try again until no two are equal.
    """
    parts = F.when(F.col("entity").contains("@"), F.array(F.lower("entity"))).otherwise(_name_words(F.col("entity")))
    spelled_kinds = entities.filter(F.col("entity").contains("@") | ~F.col("entity").rlike("[0-9=:]"))
    words = spelled_kinds.select(F.explode(parts).alias("word")).distinct().withColumn("tries", F.lit(0)).transform(checkpointed)
    while True:
        # A word may stand as given and as family name, so it needs distinct spellings of both.
        ways = F.array(*[_spelled(F.col("word"), f"{key}{kind}", F.col("tries"), syllables + (6 if not kind else 0)) for kind in ("", "/given", "/family")])
        made = words.select("word", F.posexplode(ways).alias("way", "made"))
        clashes = made.groupBy("way", "made").agg(F.min("word").alias("first"), F.count("*").alias("n")).filter("n > 1")
        again = made.join(clashes, ["way", "made"]).filter("word <> first").select("word").distinct().transform(checkpointed)
        if again.isEmpty():
            return words.filter("tries > 0")
        more = again.withColumn("more", F.lit(1))
        words = words.join(more, "word", "left").select("word", (F.col("tries") + F.coalesce("more", F.lit(0))).alias("tries")).transform(checkpointed)


def with_surrogates(docs: DataFrame, key: str, text: str = "text", syllables: int = 7) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_entities``, the number of matches.

    All other columns stay; one named ``n_entities`` is replaced. A null text stays null
    with 0 entities. Texts without personal data stay as they are. Equal rows get equal
    results. ``key`` must be kept secret: who knows it can test guesses.
    """
    possible = F.col(text).rlike(_SIGNS) | F.col(text).rlike(_TITLE)
    entities = F.when(possible, F.regexp_extract_all(F.col(text), F.lit(ENTITY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    found = docs.select(F.explode(entities).alias("entity")).distinct().transform(checkpointed)
    again = _repeated_spellings(found, key, syllables).transform(checkpointed)
    if again.isEmpty():
        marked, tries = docs, lambda word: F.lit(0)
    else:
        # Texts with such a word get a map from word to tries, joined by a hash of the text.
        texts = docs.select(F.xxhash64(text).alias("_text_hash"), F.explode(entities).alias("entity")).distinct()
        words = texts.select("_text_hash", F.explode(F.concat(F.array(F.lower("entity")), F.split("entity", " "))).alias("word"))
        maps = words.join(again, "word").distinct().groupBy("_text_hash").agg(F.map_from_entries(F.collect_list(F.struct("word", "tries"))).alias("_tries"))
        maps = maps.transform(checkpointed)
        maps = F.broadcast(maps) if maps.count() <= _SMALL_TABLE else maps
        marked = docs.withColumn("_text_hash", F.xxhash64(text)).join(maps, "_text_hash", "left")
        tries = lambda word: F.coalesce(F.element_at("_tries", word), F.lit(0))
    marked = marked.withColumn("_entities", entities)
    made = F.transform("_entities", lambda e: surrogate(e, key, tries, syllables))
    # One more gap than entities: array_join leaves out the null that fills the last pair.
    pieces = F.flatten(F.zip_with(F.split(text, ENTITY, -1), made, lambda gap, new: F.array(gap, new)))
    changed = F.when(F.size("_entities") > 0, F.array_join(pieces, "")).otherwise(F.col(text))
    count = F.greatest(F.coalesce(F.size("_entities"), F.lit(0)), F.lit(0))
    return marked.withColumns({text: changed, "n_entities": count}).drop("_entities", "_text_hash", "_tries")
