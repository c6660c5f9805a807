"""The corpus pipeline: from raw documents to token ids, in stages that each write a table.

A stage is a function ``(spark, docs, tables_dir) -> DataFrame``. Its result is written as
Parquet and read back as the next stage's documents, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm import bpe, decontaminate, language_id, simhash_dedup, surrogates
from leadforge.llm.queries import surrogate_key, tokenizer_path
from leadforge.session import checkpointed, work_path
from leadforge.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``text`` next to all other columns in one, where no operator replaces them."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select(others.alias("other_columns"), "text")


def _unpacked(packed: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with new values for those ``changed``."""
    own = {c: F.col("text") if c == "text" else F.col("other_columns")[c] for c in docs.columns}
    return packed.select(*[changed.get(c, value).alias(c) for c, value in own.items()])


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with ``lang`` set to their language; null texts and texts without letters go.

    Languages are learned from the documents that have a ``lang``. If none has, there is
    nothing to learn from and ``lang`` stays as it is.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.with_language(_packed(docs), model).filter(F.col("lang_pred") != language_id.UNDETERMINED)
    return _unpacked(found, docs, lang=F.col("lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Equal rows with an id count as one document. Documents without an id can't be told
    apart and all stay.
    """
    found = simhash_dedup.near_duplicates(docs)
    copies = found.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id").transform(checkpointed)
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").distinct()).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than a twentieth; null and empty texts stay."""
    found = decontaminate.with_benchmark_hits(_packed(docs), read_table(spark, tables_dir, "benchmark"))
    return _unpacked(found.filter(~decontaminate.contaminated()), docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data and ``n_chars`` to match.

    A null text stays null and so has a null ``n_chars``.
    """
    safe = surrogates.with_surrogates(_packed(docs), surrogate_key())
    return _unpacked(safe, docs, n_chars=F.length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's packed token ids, with their number; a null text has none."""
    encoded = bpe.with_token_ids(docs.select("doc_id", "lang", "source", "text"), bpe.read_tokenizer(spark, tokenizer_path()))
    return encoded.select("doc_id", "lang", "source", bpe.n_tokens().alias("n_tokens"), "token_ids")


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("replace_personal_data", replace_personal_data),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's result over the ``documents`` of a folder; each stage's table stays in the work folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_path(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
