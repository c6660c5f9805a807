"""What the corpus queries return, on a small folder of invented tables."""

import hashlib
import random
from zlib import crc32

import numpy as np
import pytest

from leadforge.llm import queries, simhash_dedup

ENGLISH = "the quick fox and this house with those that were there when she thought about which things"
GERMAN = "der schnelle fuchs und dieses haus mit jenen die dort waren als sie nachdachte über welche dinge"
ITEM = "seven brave otters crossed a frozen river before noon to find warm bread"


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def fold(number, divisor):
    return crc32(str(number).encode()) % divisor


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made = {k: " ".join(rng.choices((ENGLISH, GERMAN)[k % 2].split(), k=30)) for k in range(1, 121)}
    made[200] = None
    made[201] = ITEM.upper() + " filler" * 247  # 13 of 260 words, just a twentieth
    made[202] = ITEM + " filler" * 248
    made[203] = "12 -- !"
    return made


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    # Marks of the documents that are held out are wrong, so learning from them would show.
    langs = {k: "none" if fold(k, 4) == 2 else ("en", "de")[k % 2] for k in texts if k <= 120}
    marks = [(k, (k % 2) ^ (fold(k, 3) == 1)) for k in langs]
    spark.createDataFrame([(k, t, langs.get(k)) for k, t in texts.items()], "doc_id bigint, text string, lang string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(marks, "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b2", ITEM), ("b10", ITEM + " again"), ("c", "not in any text")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(df, texts):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert rows.keys() == texts.keys()
    return rows


def test_language_learns_nothing_from_held_out_documents(spark, folder, texts):
    for number, row in by_id(queries.language_predictions(spark, folder), texts).items():
        assert row["held_out"] == (fold(number, 4) == 2)
        if number <= 120:
            assert row["lang_pred"] == ("en", "de")[number % 2] and row["score"] > 0.5
    assert row["lang_pred"] == "und"


def test_quality_learns_nothing_from_held_out_labels(spark, folder, texts):
    right = 0
    for number, row in by_id(queries.quality_scores(spark, folder), texts).items():
        assert row["held_out"] == (fold(number, 3) == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.5)
        right += number <= 120 and row["held_out"] and row["predicted"] == number % 2
    assert right >= 0.9 * sum(fold(k, 3) == 1 for k in range(1, 121))


def test_contaminated_from_a_twentieth_of_the_words_on(spark, folder, texts):
    rows = by_id(queries.benchmark_contamination(spark, folder), texts)
    found = {k: (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) for k, r in rows.items() if r["n_hit"]}
    assert found == {201: (260, 13, 2, True), 202: (261, 13, 2, False)}
    assert rows[201]["items_sha256"] == sha256(b"b10,b2") and rows[1]["items_sha256"] == sha256(b"")


def test_digests_of_tokens_and_token_files(spark, folder, texts, tokenizer_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    ids = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}
    for number, row in by_id(queries.token_round_trip(spark, folder), texts).items():
        decoded = library.decode(ids[number], skip_special_tokens=False)
        want = len(ids[number]), sha256(np.array(ids[number], "<u4").tobytes()), sha256(decoded.encode())
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == want
    rows, start = by_id(queries.token_file_positions(spark, folder), texts), 0
    for number in sorted(texts):
        own = np.array([*ids[number], 2], "<u4")
        assert tuple(rows[number])[:4] == (number, start, len(own), crc32(own.tobytes()))
        start += len(own)


def test_digests_of_fingerprints_and_kept_words(spark, folder, texts):
    for number, row in by_id(queries.simhash_components(spark, folder), texts).items():
        own = simhash_dedup.fingerprint((texts[number] or "").encode()) & (2**64 - 1)
        assert row["fingerprint"] == f"{own:016x}"
    rows = by_id(queries.repeated_passages(spark, folder), texts)
    assert rows[200]["kept_sha256"] == sha256(b"") and rows[1]["kept_sha256"] == sha256(texts[1].encode())
    # Both texts end in the same long run of one word, which stays in the first only.
    assert (rows[201]["n_removed"], rows[202]["n_removed"]) == (0, 248)
    assert rows[202]["kept_sha256"] == sha256(ITEM.encode())
