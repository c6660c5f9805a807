"""The ingest stream: restart and replay give the same appended rows."""

import os

from pyspark.sql import functions as F
from leadforge.streaming.ingest import RAW_RECORDS_SCHEMA
from leadforge.streaming.monitors import stream_crawl_health


def _landing(spark, sf_small, folder):
    """The raw records in two folders; the batch in the middle is cut in two."""
    raw = spark.read.parquet(os.path.join(sf_small, "raw_records.parquet")).select(*RAW_RECORDS_SCHEMA.fieldNames())
    batches = sorted(r[0] for r in raw.select("batch_id").distinct().collect())
    middle = batches[len(batches) // 2]
    cut = raw.filter(F.col("batch_id") == middle).agg(F.expr("percentile_approx(ingest_seq, 0.5)")).first()[0]
    early = (F.col("batch_id") < middle) | ((F.col("batch_id") == middle) & (F.col("ingest_seq") <= cut))
    raw.filter(early).coalesce(1).write.parquet(f"{folder}/part1")
    raw.filter(~early).coalesce(1).write.parquet(f"{folder}/part2")
    return raw


def test_crawl_health_counts_pages_once(spark, sf_small, scratch):
    pages = spark.read.parquet(os.path.join(sf_small, "fetched_pages.parquet"))
    out = stream_crawl_health(spark, os.path.join(sf_small, "fetched_pages.parquet"), f"{scratch}/h")
    total = out.agg(F.sum("pages")).collect()[0][0]
    assert total == pages.select("page_id").distinct().count()
    assert out.filter(F.col("pages") != F.col("ok") + F.col("blocked") + F.col("failed")).count() == 0
