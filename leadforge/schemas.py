"""Declared schemas at every boundary: raw records, the lead table and the archive."""

from pyspark.sql import types as T

RAW_FIELDS = [
    "startup_name",
    "funding_amount",
    "funding_round",
    "sector",
    "investor_names",
    "city",
    "date_published",
    "article_url",
    "source",
]

RAW_SCHEMA = T.StructType(
    [T.StructField("ingest_seq", T.LongType())] + [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
)

LEAD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("startup_name", T.StringType()),
        T.StructField("funding_amount_raw", T.StringType()),
        T.StructField("funding_amount_usd_mn", T.DoubleType()),
        T.StructField("funding_round", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("investor_names", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("date_published", T.DateType()),
        T.StructField("days_since_funding", T.IntegerType()),
        T.StructField("date_was_estimated", T.BooleanType()),
        T.StructField("article_url", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("lead_score", T.IntegerType()),
        T.StructField("lead_priority", T.StringType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
    ]
)

LEAD_COLUMNS = [f.name for f in LEAD_SCHEMA.fields]

# Column length limits of the lead table (characters).
LEAD_LENGTH_LIMITS = {
    "id": 100,
    "startup_name": 300,
    "funding_amount_raw": 200,
    "funding_round": 100,
    "sector": 100,
    "city": 100,
    "article_url": 1000,
    "source": 50,
    "lead_priority": 20,
}

ARCHIVE_FIELDS = [f for f in RAW_FIELDS if f != "article_url"]

EXTRA_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)

ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("article_url", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in ARCHIVE_FIELDS]
    + [T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("extra", EXTRA_TYPE)]
)

CARD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("card_text", T.StringType()),
        T.StructField("h2", T.StringType()),
        T.StructField("h3", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("href", T.StringType()),
        T.StructField("tag_texts", T.ArrayType(T.StringType())),
        T.StructField("card_time", T.StringType()),
        T.StructField("page_time", T.StringType()),
        T.StructField("meta_time", T.StringType()),
    ]
)
