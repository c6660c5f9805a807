import os

import pytest

from leadforge.llm.bpe import read_tokenizer
from leadforge.llm.queries import WORD_TOKENIZER

LONG = " ".join(f"word{k % 977}" for k in range(60_000))


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


@pytest.fixture(scope="session")
def settings(spark, tokenizer_file):
    return read_tokenizer(spark, tokenizer_file)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents: nulls, empty, blank and very long texts, repeated rows, clashing columns."""
    rows = [
        (1, "The quick brown fox jumps over the lazy dog and runs away.", "en", "x"),
        (1, "The quick brown fox jumps over the lazy dog and runs away.", "en", "x"),
        (2, None, None, None),
        (3, "", "en", "x"),
        (4, " \t\n ", None, "x"),
        (5, LONG, "en", "x"),
        (None, "The quick brown fox jumps over the lazy dog and runs away.", "en", None),
        (None, None, None, None),
        (6, "Ünïcödé ΣΑΣ İstanbul   'Tis <|endoftext|> é \x1c 12 ½ 日本語 😀!!", "de", "x"),
        (7, "12 345 --- !!", "de", "x"),
    ]
    names = "fingerprint score n_words found token_ids decoded kept_text component_id items n_entities tries word id"
    schema = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names.split())
    return spark.createDataFrame([(*r, *["own"] * len(names.split())) for r in rows], schema)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
