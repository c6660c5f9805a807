"""Running counts kept current as files land: crawl health per source and day, and raw
feed KPIs per source. Repeated rows (same page or record id) count once in whatever
micro-batch they arrive, through streaming de-duplication state in the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge import rules
from leadforge.streaming.common import file_pattern, file_stream, read_epochs, run_until_done, write_epoch
from leadforge.streaming.ingest import RAW_RECORDS_SCHEMA

FETCHED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("page_num", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)


def _complete_to_epochs(agg: DataFrame, out: str, checkpoint: str) -> None:
    writer = agg.writeStream.outputMode("complete").foreachBatch(lambda df, e: write_epoch(df, out, e))
    run_until_done(writer, checkpoint)


def _latest(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    rows = read_epochs(spark, out, schema)
    last = rows.agg(F.max("epoch")).collect()[0][0]
    return rows.filter(F.col("epoch") == F.lit(last)).drop("epoch")


def stream_crawl_health(spark: SparkSession, pages_path: str, root: str) -> DataFrame:
    pages = file_stream(spark, file_pattern(pages_path), FETCHED_PAGES_SCHEMA).drop("html").dropDuplicates(["page_id"])
    ok = F.col("status") == 200
    blocked = F.col("status").isin(*rules.BLOCKED_STATUSES)
    agg = pages.groupBy("source", F.to_date("fetched_at").alias("day")).agg(
        F.count("*").alias("pages"),
        F.count_if(ok).alias("ok"),
        F.count_if(blocked).alias("blocked"),
        F.count_if(~F.coalesce(ok | blocked, F.lit(False))).alias("failed"),
    )
    _complete_to_epochs(agg, f"{root}/health", f"{root}/checkpoint")
    schema = T.StructType(
        [T.StructField("source", T.StringType()), T.StructField("day", T.DateType())]
        + [T.StructField(c, T.LongType()) for c in ("pages", "ok", "blocked", "failed")]
    )
    return _latest(spark, f"{root}/health", schema)


def stream_source_kpis(spark: SparkSession, raw_path: str, root: str) -> DataFrame:
    records = file_stream(spark, file_pattern(raw_path), RAW_RECORDS_SCHEMA)
    per_source = (
        records.select("ingest_seq", "source", "landed_at")
        .dropDuplicates(["ingest_seq"])
        .groupBy("source")
        .agg(F.count("*").alias("records"), F.max("landed_at").alias("last_landed_at"))
    )
    urls = (
        records.select("source", "article_url")
        .filter(F.col("article_url").isNotNull() & (F.col("article_url") != ""))
        .dropDuplicates(["source", "article_url"])
        .groupBy("source")
        .agg(F.count("*").alias("distinct_urls"))
    )
    _complete_to_epochs(per_source, f"{root}/records", f"{root}/checkpoint_records")
    _complete_to_epochs(urls, f"{root}/urls", f"{root}/checkpoint_urls")
    a = _latest(
        spark,
        f"{root}/records",
        T.StructType(
            [
                T.StructField("source", T.StringType()),
                T.StructField("records", T.LongType()),
                T.StructField("last_landed_at", T.TimestampNTZType()),
            ]
        ),
    )
    b = _latest(
        spark, f"{root}/urls", T.StructType([T.StructField("source", T.StringType()), T.StructField("distinct_urls", T.LongType())])
    )
    joined = a.join(b, a["source"].eqNullSafe(b["source"]), "left")
    return joined.select(
        a["source"], F.col("records"), F.coalesce(F.col("distinct_urls"), F.lit(0)).cast("bigint").alias("distinct_urls"), "last_landed_at"
    )
