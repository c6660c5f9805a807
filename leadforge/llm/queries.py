"""The corpus queries: each applies one operator to a whole table of a folder.

Results are keyed by ``doc_id`` and hold digests instead of texts, so that two runs or two
implementations can be compared cheaply. The operators themselves return the real output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm import (
    bpe,
    decontaminate,
    exact_search,
    graph_search,
    language_id,
    license_scan,
    prefix_trie,
    quality,
    simhash_dedup,
    substring_dedup,
    surrogates,
    token_files,
    whitening,
)
from leadforge.session import work_path
from leadforge.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The secret behind surrogates, from the variable SURROGATE_KEY; the default is for trials only."""
    return os.environ.get("SURROGATE_KEY", "leadforge")


def _fold(divisor: int) -> Column:
    """A document's fold, fixed by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id it is linked to."""
    found = simhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language_id.fit_language_model(docs.filter(~held_out))
    scored = language_id.with_language(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count and digests of its ids and of the text decoded from them."""
    settings = bpe.read_tokenizer(spark, tokenizer_path())
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.with_token_ids(docs, settings).drop("text")
    return bpe.with_decoded_text(encoded, settings).select(
        "doc_id",
        bpe.n_tokens().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's overlap with benchmark passages and whether it is contaminated."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.with_benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; a third of the documents' labels is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality_model(docs, labels.filter(~held_out))
    return quality.with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of words removed as repeats and a digest of the words kept."""
    found = substring_dedup.without_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def token_file_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document stands in freshly written token files, and a checksum of its ids."""
    path = work_path(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    token_files.write_token_files(docs, path, bpe.read_tokenizer(spark, tokenizer_path()), end_id=2)
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", bpe.n_tokens().alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return graph_search.nearest(vectors, F.col("vec_id") % 20 == 0).select("query_id", "rank", "vec_id", "score")


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by invented data of the same kind."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, surrogate_key())


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its licence and similarity to the template."""
    return license_scan.find_licenses(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's whitened components, one per row, with the figures of the fit.

    An offset common to all components would change none of them, so none is added.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    fitted = whitening.fit_whitening(vectors)
    found = whitening.with_whitened(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*[F.lit(float(x)) for x in fitted.explained]) if fitted else F.array().cast("array<double>")
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n if fitted else 0).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"),
    )


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 embeddings with the largest inner product for every fiftieth one, compared with all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return exact_search.top_rows(vectors, F.col("vec_id") % 50 == 0).select("query_id", "rank", "vec_id", "score")


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix tree of all conversations, each branched off from the first of its hundred."""
    own = F.col("conv_id")
    turns = read_table(spark, tables_dir, "conversations")
    return prefix_trie.prefix_trie(turns, base=own - own % 100, head=F.crc32(own.cast("string")) % 6)
