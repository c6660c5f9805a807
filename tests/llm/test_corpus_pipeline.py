"""Stages of the corpus pipeline on rows that the sample tables don't have."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

OWN = "score lang_pred items n_words n_hit spans found n_entities fingerprint component_id other_columns count".split()
BENCHMARK = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
DOCS = [
    (1, "The quick brown fox jumps over the lazy dog and runs away.", "en"),
    (2, "Write to jo@firma.de for the other papers, which are on the table.", "en"),
    (2, "Write to jo@firma.de for the other papers, which are on the table.", "en"),
    (3, f"So they said {BENCHMARK}.", "en"),
    (4, "Der schnelle braune Fuchs springt über den faulen Hund und läuft weg.", "de"),
    (5, None, None),
    (6, "", "en"),
    (None, "Ein Text ohne Nummer, der trotzdem ein Text ist und bleibt.", None),
]


@pytest.fixture()
def docs(spark):
    """Made-up documents with columns named like those that the operators add."""
    rows = [(*d, "s", len(d[1] or "")) for d in DOCS]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return table.select("*", *[F.lit(f"own {c}").alias(c) for c in OWN])


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([("i1", BENCHMARK)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.mark.parametrize("name,ids", [
    ("identify_language", [None, 1, 2, 2, 3, 4]),
    ("drop_near_duplicates", [None, 1, 2, 3, 4, 5]),
    ("drop_contaminated", [None, 1, 2, 2, 4, 5, 6]),
    ("replace_personal_data", [None, 1, 2, 2, 3, 4, 5, 6]),
])
def test_stages_keep_the_columns_of_their_input(spark, docs, folder, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs, folder)
    rows = result.collect()
    assert result.columns == docs.columns
    assert sorted((r["doc_id"] for r in rows), key=lambda x: x or 0) == ids
    assert all(r[c] == f"own {c}" for r in rows for c in OWN)
    texts = {r["doc_id"]: r["text"] for r in rows}
    before = {d[0]: d[1] for d in DOCS}
    changed = {k for k, text in texts.items() if text != before[k]}
    assert changed == ({2} if name == "replace_personal_data" else set())
    assert all(r["n_chars"] == (len(r["text"] or "") or r["n_chars"]) for r in rows)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_encoding_keeps_every_row(spark, docs, folder):
    rows = corpus_pipeline.encode_tokens(spark, docs, folder).collect()
    assert len(rows) == len(DOCS) and all(len(r["token_ids"]) == 4 * r["n_tokens"] for r in rows)
    assert {r["doc_id"]: r["n_tokens"] for r in rows if r["doc_id"] in (5, 6)} == {5: 0, 6: 0}


def test_whole_pipeline(spark, docs, folder):
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted((r["doc_id"] for r in rows), key=lambda x: x or 0) == [None, 1, 2, 4]
    assert all(r["n_tokens"] > 5 for r in rows)


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "Some words."), (2, "Ein paar Wörter."), (3, "日本語"), (4, None), (5, ""), (6, "12 --- !!")]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(*r, None) for r in rows[:3]]


def test_repeated_rows_of_a_kept_document_stay_once(spark):
    text = "The quick brown fox jumps over the lazy dog and runs away."
    rows = [(1, text), (1, text), (2, text), (3, "Something else entirely, with other words in it."), (None, "No id."), (None, "No id.")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], *rows[3:]], key=str)
