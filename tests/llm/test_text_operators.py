"""Text operators against brute-force versions on small rows, odd ones included."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from leadforge.llm import bpe, decontaminate, language_id, license_scan, quality, simhash_dedup, substring_dedup, surrogates, token_files


def shingle_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_their_definition():
    for text in ["", "one", "One two", "a b c d e f g h a b c", "A\x0bB\x0cc\xa0d é"]:
        assert simhash_dedup.fingerprint(text.encode()) & (2**64 - 1) == shingle_print(text)


def test_links_are_all_pairs_within_the_distance(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for base in list(prints):
        for flips in range(1, 6):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), flips)))
    prints = sorted(prints)
    signed = [(k, p - (p >> 63 << 64)) for k, p in enumerate(prints)]
    found = simhash_dedup.fingerprint_links(spark.createDataFrame(signed, "node bigint, fingerprint bigint"), 3)
    got = {tuple(sorted(r)) for r in found.collect()}
    assert got == {(a, b) for b in range(len(prints)) for a in range(b) if (prints[a] ^ prints[b]).bit_count() <= 3}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = [tuple(r) for r in simhash_dedup.near_duplicates(odd_docs).select("doc_id", "component_id").collect()]
    assert len(rows) == odd_docs.count()
    assert rows.count((1, 1)) == 2 and (None, 1) in rows
    assert {(2, 2), (3, 2), (4, 2), (None, 2)} <= set(rows)
    assert simhash_dedup.near_duplicates(no_docs).count() == 0


def test_encoding_equals_the_tokenizers_library(odd_docs, no_docs, settings, tokenizer_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    decoded = bpe.with_decoded_text(bpe.with_token_ids(odd_docs, settings), settings)
    for row in decoded.collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert bytes(row["token_ids"]) == np.array(ids, "<u4").tobytes()
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.with_token_ids(no_docs, settings).count() == 0


def test_pairs_of_equal_letters_merge_from_the_left(settings, tokenizer_file):
    from tokenizers import Tokenizer

    library, encoder = Tokenizer.from_file(tokenizer_file), bpe.PairEncoder(settings)
    rng = random.Random(2)
    texts = ["a" * n for n in range(1, 30)] + ["".join(rng.choices("aabehlot'é<|>19 ", k=60)) for _ in range(200)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_are_merged_together_and_not_rank_by_rank(settings, monkeypatch):
    rng, searches, search = random.Random(4), [], np.searchsorted
    texts = [" ".join("".join(rng.choices("abehilnorst", k=8)) for _ in range(500)) for _ in range(4)]
    encoder = bpe.PairEncoder(settings)
    monkeypatch.setattr(np, "searchsorted", lambda *a, **k: searches.append(1) or search(*a, **k))
    assert all(encoder.encode(texts)) and len(searches) <= 8


def test_language_counts_do_not_depend_on_where_long_texts_are_cut(monkeypatch):
    texts = ["Straße nach İzmir, " * 9, "ab", "", "x" * 15, "y" * 16]

    def counts():
        total = np.zeros((len(texts), language_id.BUCKETS + 1), np.int64)
        for owners, grams, starts in language_id._pieces(texts):
            places = np.repeat(owners, np.diff([*starts, len(grams[0])]))
            for bucket in grams:
                np.add.at(total, (places, bucket), 1)
        return total[:, : language_id.BUCKETS]

    whole = counts()
    monkeypatch.setattr(language_id, "_PIECE_CHARS", 5)
    assert (counts() == whole).all()


def test_copies_of_one_text_are_spread_over_tasks(spark):
    copies = spark.range(600_000).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    # Without these Spark would put so few rows in one task, or send the groups to all tasks.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = simhash_dedup.near_duplicates(copies)
        tasks = found.filter("component_id = 0").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(t["count"] for t in tasks) == 600_000 and len(tasks) > 1


def brute_force_repeats(texts, window):
    first = {}
    for number in sorted(texts):
        words = texts[number].split()
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), number)
    for number, text in texts.items():
        words = text.split()
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < number for j in range(window)}
        yield number, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)


def test_repeats_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(3)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randrange(3, 9))) for _ in range(30)]
    texts = {k: " ".join(rng.choices(passages, k=4)) for k in range(60)}
    got = substring_dedup.without_repeats(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5), window=5)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force_repeats(texts, 5))
    rows = substring_dedup.without_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r["n_removed"] == 0 for r in rows if r["doc_id"] != 5)
    assert substring_dedup.without_repeats(no_docs).count() == 0


def test_benchmark_hits_equal_brute_force(spark, odd_docs, no_docs, monkeypatch):
    rng = random.Random(4)
    items = {f"i{k}": " ".join(rng.choices("abcd", k=rng.randrange(0, 9))) for k in range(12)}
    docs = [(k, ", ".join(rng.choices("ABcdé", k=40))) for k in range(40)]

    def expected(text):
        words, hit, names = text.lower().replace(",", " ").split(), set(), set()
        for name, item in items.items():
            own = item.split()
            for k in range(max(1, len(own) - 3) if own else 0):
                run = own[k : k + 4]
                for at in range(len(words) - len(run) + 1):
                    if words[at : at + len(run)] == run:
                        hit |= set(range(at, at + len(run)))
                        names.add(name)
        return len(words), len(hit), sorted(names)

    bench = spark.createDataFrame([*items.items(), *items.items(), ("none", None), ("blank", " ")], "item_id string, text string")
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    odd = decontaminate.with_benchmark_hits(odd_docs, odd_docs.filter("doc_id < 5").select(F.col("doc_id").alias("item_id"), "text"))
    assert {r["doc_id"]: r["items"] for r in odd.collect() if r["doc_id"]}[1] == ["1"]
    assert decontaminate.with_benchmark_hits(no_docs, bench).count() == 0
    assert decontaminate.with_benchmark_hits(odd_docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    for at_once in (decontaminate._CHARS_AT_ONCE, 150):
        monkeypatch.setattr(decontaminate, "_CHARS_AT_ONCE", at_once)
        for row in decontaminate.with_benchmark_hits(table, bench, window=4).collect():
            assert (row["n_words"], row["n_hit"], row["items"]) == expected(row["text"])
            covered = "".join(row["text"][s["start"] : s["end"]] + "," for s in row["spans"])
            assert len(covered.replace(",", " ").split()) == row["n_hit"]


def test_token_files_round_trip(spark, odd_docs, no_docs, settings, scratch, tokenizer_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    token_files.write_token_files(odd_docs, f"{scratch}/files", settings, end_id=2)
    rows = token_files.read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in odd_docs.collect()), key=lambda x: -1 if x is None else x)
    start = 0
    texts = defaultdict(set)
    for doc in odd_docs.collect():
        texts[doc["doc_id"]].add(tuple(library.encode(doc["text"] or "", add_special_tokens=False).ids + [2]))
    for row in rows:
        ids = np.frombuffer(row["token_ids"], "<u4")
        assert row["start"] == start and tuple(ids.tolist()) in texts[row["doc_id"]]
        start += len(ids)
    token_files.write_token_files(no_docs, f"{scratch}/none", settings, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("n", [1, 5, 2048, 2049, 30_000])
def test_blocks_round_trip_and_notice_damage(n):
    rng = np.random.default_rng(n)
    for ids in (np.zeros(n, np.int64), rng.integers(0, 150_000, n), np.minimum(rng.zipf(1.2, n), 49_000)):
        row = token_files.encode_ids(ids)
        assert (token_files.decode_ids(row, n) == ids).all()
    if n == 1:
        return  # a single id is known from the vocabulary alone
    damaged = bytearray(row["blocks"][0])
    damaged[0] ^= 255  # corrupted on purpose
    with pytest.raises(ValueError):
        token_files.decode_ids(row | {"blocks": [bytes(damaged), *row["blocks"][1:]]}, n)


def test_short_blocks_start_with_the_frequencies_of_their_row():
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, 50_000), 20_000)
    share = np.bincount(ids)[ids] / len(ids)
    assert 8 * sum(map(len, token_files.encode_ids(ids)["blocks"])) < 1.1 * -np.log2(share).sum()


def test_language_of_held_out_and_odd_texts(spark, odd_docs, no_docs):
    rng = random.Random(5)
    words = {"aa": "the and with thing from".split(), "bb": "der und mit ding von".split()}
    rows = [(k, " ".join(rng.choices(words[lang], k=12)), lang) for k in range(200) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit_language_model(docs.filter("doc_id % 4 <> 0"))
    held = language_id.with_language(docs.filter("doc_id % 4 = 0"), model)
    assert held.filter("lang = lang_pred").count() == held.count()
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.with_language(odd_docs, model).collect()}
    assert all(got[k] == ("und", 0.0) for k in (2, 3, 4, 7)) and got[1][0] == "aa" and 0 < got[5][1] <= 1
    empty = language_id.fit_language_model(no_docs)
    assert {r["lang_pred"] for r in language_id.with_language(odd_docs, empty).collect()} == {"und"}


def test_quality_of_held_out_and_odd_texts(spark, odd_docs, no_docs):
    rng = random.Random(6)
    good, bad = "some words that make sense in a row".split(), "BUY!! now!! $$$ click### win%%% free&&&".split()
    rows = [(k, " ".join(rng.choices(good if k % 2 else bad, k=25)), k % 2) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.fit_quality_model(docs.select("doc_id", "text"), docs.select("doc_id", "quality").filter("doc_id < 300"))
    held = quality.with_quality(docs.filter("doc_id >= 300"), model)
    assert held.filter("(score >= 0.5) = (quality = 1)").count() >= 0.95 * held.count()
    assert all(0 <= r["score"] <= 1 for r in quality.with_quality(odd_docs, model).collect())
    untaught = quality.fit_quality_model(odd_docs, docs.select("doc_id", "quality").limit(0))
    assert {r["score"] for r in quality.with_quality(odd_docs, untaught).collect()} == {0.5}


def brute_force_licenses(text):
    """Every run of words against every template; of overlapping ones the run that shares most."""
    def pairs(text):
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return list(zip(words, words[1:]))

    own, runs = pairs(text), []
    for name, notice in license_scan.TEMPLATES:
        known = set(pairs(notice))
        for first in (k for k, pair in enumerate(own) if pair in known):
            seen, others, found = set(), 0, []
            for last in range(first, min(len(own), first + 2 * len(known))):
                if own[last] in known:
                    seen.add(own[last])
                    found.append((2 * len(seen) / (len(seen) + others + len(known)), len(seen), last))
                else:
                    others += 1
            score, shared, last = max(found)
            runs.append((-shared, -score, name, first, last))
    kept = []
    for run in sorted(r for r in runs if -r[1] >= 0.8):
        if all(run[4] + 1 < k[3] or k[4] + 1 < run[3] for k in kept):
            kept.append(run)
    return [(name, round(-score, 9)) for _, score, name, _, _ in kept]


def test_licenses_equal_brute_force(spark, odd_docs):
    rng = random.Random(7)
    passages = []
    for _, notice in license_scan.TEMPLATES:
        for cut in range(4):
            words = notice.replace(";", ",").replace(":", ",").replace("v. 2.0", "v2.0").split()
            for _ in range(cut):
                words[rng.randrange(len(words))] = "other"
            passages.append(" ".join(words))
    docs = spark.createDataFrame([(k, f"Some prose. {p}\nMore.") for k, p in enumerate(passages)], "doc_id bigint, text string")
    got = [(r["doc_id"], r["license"], round(r["similarity"], 9)) for r in license_scan.find_licenses(docs).collect()]
    want = [(k, *found) for k, p in enumerate(passages) for found in brute_force_licenses(f"Some prose. {p}\nMore.")]
    assert sorted(got) == sorted(want) and {k for k, _, _ in want} >= set(range(0, len(passages), 4))
    assert license_scan.find_licenses(odd_docs).count() == 0


def test_licenses_in_wrapped_notices_and_longer_sentences(spark):
    gnu = """
        # This program is free software: you can redistribute it and/or modify it under
        # the terms of the GNU General Public License as published by the Free Software
        # Foundation, either version {} of the License, or (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this
           list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice,
           this list of conditions and the following disclaimer in the documentation
           and/or other materials provided with the distribution."""
    texts = {
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of
        this software and associated documentation files (the "Software"), to deal in the
        Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.""",
        "GPL-2.0": gnu.format(2),
        "GPL-3.0": gnu.format(3),
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + """
        3. Neither the name of the copyright holder nor the names of its contributors may be
           used to endorse or promote products derived from this software without specific
           prior written permission.""",
        "ISC": """Permission to use, copy, modify, and/or distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright
        notice and this permission notice appear in all copies.""",
    }
    docs = spark.createDataFrame([(k, f"Some prose.\n{t}\nMore.") for k, t in texts.items()], "doc_id string, text string")
    got = license_scan.find_licenses(docs.union(docs)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == sorted((k, k) for k in texts)
    line = "A title\nFirst. The code is released under the MIT License and maintained by volunteers."
    alone = license_scan.find_licenses(spark.createDataFrame([(1, line)], "doc_id int, text string")).collect()
    assert [tuple(r) for r in alone] == [(1, 2, "MIT", 1.0, "released under the MIT License")]


# Invented personal data.
PRIVATE = [
    "jo.doe7@mail.example.com", "+1 (017) 555-7713", "4000038985693383", "4000 0389 8569 3383", "97.51.17.173",
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', "Mrs. Ada Byron", "Mr. Karl Byron", "Господин Иван Петров",
]


def test_surrogates_hide_keep_format_and_stay_equal(spark, odd_docs, no_docs):
    text = "Write to " + " or ".join(PRIVATE) + ". Again: " + " or ".join(PRIVATE) + ". Order 1234567890123456 of 3.14."
    docs = spark.createDataFrame([(1, text), (2, "Only " + PRIVATE[0])], "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in surrogates.with_surrogates(docs, "k").collect()}
    out = rows[1]["text"]
    assert not any(p in out for p in PRIVATE) and out.endswith("Order 1234567890123456 of 3.14.")
    first, again = out.removeprefix("Write to ").split(". Again: ")
    made = first.split(" or ")
    assert made == again.split(". Order")[0].split(" or ") and rows[2]["text"] == "Only " + made[0]
    shape = lambda s: "".join("9" if c.isdigit() else c for c in s)
    assert [shape(made[k]) for k in (1, 2, 3)] == [shape(PRIVATE[k]) for k in (1, 2, 3)] and made[1].startswith("+1 (")
    assert made[3].replace(" ", "") == made[2]
    digits = [int(d) for d in made[2]][::-1]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert made[6].startswith("Mrs. ") and made[6].split()[1].endswith("na") and made[7].split()[1].endswith("n")
    assert made[6].split()[2] == made[7].split()[2] and all("Ѐ" <= c <= "ӿ" for c in made[8].split()[2])
    odd = surrogates.with_surrogates(odd_docs, "k")
    assert sorted(map(str, odd.select("text").collect())) == sorted(map(str, odd_docs.select("text").collect()))
    assert surrogates.with_surrogates(no_docs, "k").count() == 0


# Invented phone numbers and names.
@pytest.mark.parametrize("private", [
    ["555-123-4567", "743.555.3824", "743 555 3824", "1-743-555-3824"],
    ["030 12345678", "030/12345678", "0171-1234567", "020 7946 0958", "01 23 45 67 89", "030 12 34 56 78"],
    ["612 34 56 78", "8 495 123-45-67", "8 (495) 123-45-67"],
])
def test_surrogates_of_national_phone_numbers(spark, private):
    rows = surrogates.with_surrogates(spark.createDataFrame([(1, " ".join(private)), (2, f"({', '.join(private)}).")], "doc_id int, text string"), "k")
    shape = lambda s: "".join("9" if c.isdigit() else c for c in s)
    for row, before in zip(rows.orderBy("doc_id").collect(), (" ".join(private), f"({', '.join(private)}).")):
        assert row["n_entities"] == len(private) and shape(row["text"]) == shape(before)
        assert not any(p in row["text"] for p in private)


def test_surrogates_leave_dates_and_amounts(spark):
    text = "On 01.02.2024, 2024-06-30 or 05/06/2024 at 09:30 it had 912 345 678 or 1,234,567.89 or 0.12345678 parts, 1990-2020."
    assert surrogates.with_surrogates(spark.createDataFrame([(text,)], "text string"), "k").first()["text"] == text


def test_surrogates_of_stacked_titles_and_long_names(spark):
    names = [
        ("Mr ", "John Quincy Adams"), ("Frau Dr. ", "Müller"), ("Herr Prof. Dr. med. ", "Hans Peter Müller"), ("Dr. ", "Weiß"),
        ("Mr. ", "J. R. Smith"), ("Frau ", "von der Aue"), ("Профессор ", "Иван Ильич Петров"),
    ]
    docs = spark.createDataFrame([(k, f"Ask {title}{name}, please.") for k, (title, name) in enumerate(names)], "doc_id int, text string")
    made = [r["text"] for r in surrogates.with_surrogates(docs, "k").orderBy("doc_id").collect()]
    for (title, name), text in zip(names, made):
        assert text.startswith(f"Ask {title}") and text.endswith(", please.") and len(text.split()) == len(f"Ask {title}{name}, please.".split())
        assert not set(name.split()) & set(text.removesuffix(", please.").split())
    assert made[1].split()[-2] == made[2].split()[-2]  # the same family name


def test_surrogates_stay_distinct_when_spellings_collide(spark):
    names = [f"Mr. {a}{b}er" for a in "BDFGKLMNPRST" for b in "aeiou"]
    phones = [f"+1 (555) 010-{k:04d}" for k in range(0, 10_000, 97)]
    docs = spark.createDataFrame(list(enumerate(names + phones)), "doc_id bigint, text string")
    for syllables in (1, 7):  # one syllable has 16 spellings for 60 names
        made = [r["text"] for r in surrogates.with_surrogates(docs, "k", syllables=syllables).collect()]
        assert len(set(made)) == len(names + phones) and not set(made) & set(names + phones)


# Invented numbers; the account numbers are well-known examples of valid ones.
def test_surrogates_of_accounts_and_social_security_numbers(spark):
    accounts = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "FR14 2004 1010 0505 0001 3M02 606"]
    docs = spark.createDataFrame([(k, f"Pay {a} now") for k, a in enumerate(accounts)] + [(9, "SSN 123-45-6789, DE88370400440532013000.")], "doc_id int, text string")
    made = [r["text"] for r in surrogates.with_surrogates(docs, "k").orderBy("doc_id").collect()]
    value = lambda iban: int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4]))
    shape = lambda text: "".join("9" if c.isdigit() else c for c in text)
    for before, text in zip(accounts, made):
        after = text.removeprefix("Pay ").removesuffix(" now")
        assert after != before and shape(after) == shape(before) and value(after.replace(" ", "")) % 97 == 1
    assert "123-45-6789" not in made[3] and made[3].endswith(", DE88370400440532013000.")  # the last is not valid


def test_one_surrogate_for_all_ways_to_write_a_phone_number(spark):
    ways = ["+1 (743) 555-3824", "+17435553824", "1-743-555-3824", "(743) 555-3824", "743.555.3824"]
    docs = spark.createDataFrame(list(enumerate(ways)), "doc_id int, text string")
    made = ["".join(c for c in r["text"] if c.isdigit())[-10:] for r in surrogates.with_surrogates(docs, "k").collect()]
    assert len(set(made)) == 1 and made[0] != "7435553824"


def test_surrogate_addresses_belong_to_nobody(spark):
    docs = spark.createDataFrame([("jo@firma.de",), ("jo@shop.example.org.",)], "text string")
    made = [r["text"] for r in surrogates.with_surrogates(docs, "k").collect()]
    assert made[0].endswith("@example.com") and made[1].endswith("@example.org.")


@pytest.mark.parametrize("text", [
    "Mr. " + "Karl " * 100_000, "Mr. " * 100_000, "jo@" + "a." * 100_000 + "com", "jo" * 100_000 + "@a.com", "Herr von " + "der " * 100_000 + "Aue",
    "Dr. " + "med. " * 100_000 + "Weiß", "1 " * 100_000, "token = " + "a1" * 100_000, "DE89 " + "3704 " * 100_000,
], ids=["names", "titles", "labels", "letters", "particles", "fields", "digits", "token", "account"])
def test_surrogates_of_endless_entities(spark, text):
    assert surrogates.with_surrogates(spark.createDataFrame([(text,)], "text string"), "k").select(F.length("text")).first()[0] > 0
