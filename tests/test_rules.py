"""Cleaning and scoring rules on small hand-made rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadforge.functions.amounts import amount_mention, usd_millions
from leadforge.functions.categories import canonical_city, sector_category
from leadforge.functions.dates import parse_date_text, date_text
from leadforge.operators import clean, lead_queries
from tests.conftest import AS_OF, RUN_TS


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


AMOUNTS = [
    ("US$ 5 Mn", 5.0),
    ("$ 1.2 Bn", 1200.0),
    ("$ 7", 7.0),
    ("₹ 120 Cr", 14.4),
    ("Rs 40 Cr", 4.8),
    ("INR 500 million", 60.0),
    ("₹ 50 Lakh", None),
    ("€ 5 million", None),
    ("Undisclosed", None),
    ("Rs. 50 crore", 6.0),
    ("USD 1.2 Billion", 1200.0),
    ("$500,000", 500000.0),
    ("$ 1.2.3", None),
    ("$ 2.675 Mn", 2.68),
    (None, None),
    ("", None),
    ("  n/a ", None),
]


def test_usd_millions(spark):
    got = one_col(spark, [a for a, _ in AMOUNTS], usd_millions)
    assert got == [b for _, b in AMOUNTS]


def test_amount_mention(spark):
    texts = [
        "Bengaluru firm raises $12 Mn in Series A led by Alpha and Beta. More soon.",
        "raises Rs. 50 crore from investors",
        "investors, raises INR 5 Cr",
        "the firm raised ₹120Cr",
        "no money here",
        "paid US$ 1,200.50 million",
    ]
    got = one_col(spark, texts, amount_mention)
    assert got == ["$ 12 Mn", "Rs. 50 cr", "INR 5 Cr", "₹ 120 Cr", "Undisclosed", "US$ 1,200.50 million"]


DATES = [
    ("2024-01-15T01:00:00+05:30", dt.date(2024, 1, 15)),
    ("2024-01-15T10:00:00Z", dt.date(2024, 1, 15)),
    ("2024-01-15T10:00:00", dt.date(2024, 1, 15)),
    ("2024-01-15", dt.date(2024, 1, 15)),
    ("January 15, 2024", dt.date(2024, 1, 15)),
    ("Jan 15, 2024", dt.date(2024, 1, 15)),
    ("15 January 2024", dt.date(2024, 1, 15)),
    ("15 Jan 2024", dt.date(2024, 1, 15)),
    ("  15   jan  2024 ", dt.date(2024, 1, 15)),
    ("03/04/2024", dt.date(2024, 4, 3)),
    ("12/25/2024", dt.date(2024, 12, 25)),
    ("2024-01-15T10:00:00.000Z", None),
    ("31/02/2024", None),
    ("last week", None),
    ("", None),
    (None, None),
]


def test_dates(spark):
    got = one_col(spark, [d for d, _ in DATES], lambda c: parse_date_text(date_text(c)))
    assert got == [d for _, d in DATES]


def test_sectors_and_cities(spark):
    sectors = ["FinTech", "lending", "enterprise software", "retail", "supply chain", "hospitality",
               "developer tools", "crypto", "Unknown", "", None, "  "]
    assert one_col(spark, sectors, sector_category) == [
        "Fintech", "Fintech", "SaaS", "AI/ML", "AI/ML", "Healthtech", "Mobility", "Other", "Other", "Other", "Other", "Other",
    ]
    cities = ["Bengaluru", "Delhi NCR", "bengaluru", "", None, " Pune ", "New Delhi"]
    assert one_col(spark, cities, canonical_city) == ["Bangalore", "Delhi", "bengaluru", "Unknown", "Unknown", "Pune", "Delhi"]


def raw_rows(spark, rows):
    cols = "ingest_seq bigint, startup_name string, funding_amount string, funding_round string, sector string, " \
           "investor_names string, city string, date_published string, article_url string, source string"
    return spark.createDataFrame(rows, cols)


def test_clean_keeps_first_per_name_and_date(spark):
    raw = raw_rows(
        spark,
        [
            (3, "Acme", "$ 5 Mn", "", "fintech", "", "Pune", "2024-06-20", "u3", "s"),
            (1, "Acme", "$ 1 Mn", "Seed", "fintech", "A", "Pune", "20 Jun 2024", "u1", "s"),
            (2, "", None, None, None, None, None, None, "", ""),
            (2, "", None, None, None, None, None, None, "", ""),  # shipped twice
            (4, None, "x", None, None, None, None, "bad", None, None),
        ],
    )
    leads = {r["id"]: r for r in clean.clean_leads(raw, AS_OF, RUN_TS).collect()}
    names = sorted(r["startup_name"] for r in leads.values())
    assert names == ["Acme", "Unknown Startup"]
    acme = [r for r in leads.values() if r["startup_name"] == "Acme"][0]
    assert acme["funding_amount_usd_mn"] == 1.0 and acme["article_url"] == "u1"
    assert acme["days_since_funding"] == 10 and acme["lead_score"] == 0 and acme["lead_priority"] == "Unknown"
    unknown = [r for r in leads.values() if r["startup_name"] == "Unknown Startup"][0]
    assert unknown["date_was_estimated"] and unknown["date_published"] == AS_OF and unknown["article_url"] is None
    assert unknown["city"] == "Unknown" and unknown["investor_names"] == "Unknown" and unknown["source"] is None
    summary = clean.cleaning_summary(raw, AS_OF).collect()[0].asDict()
    assert summary == {"rows_loaded": 4, "duplicates_dropped": 2, "rows_kept": 2, "amounts_parsed": 1, "dates_estimated": 1}


LABELS = [
    (10.01, 30, "Other", "Undisclosed", 7, "High"),
    (10.0, 30, "Other", "Seed", 6, "Medium"),
    (1.0, 31, "Other", "Angel", 4, "Medium"),
    (0.99, 90, "Other", "Series C", 3, "Low"),
    (None, 91, "SaaS", "Series D", 3, "Low"),
    (None, -2, "AI/ML", "Seed", 7, "High"),
    (None, None, None, None, 0, "Low"),
]


@pytest.mark.parametrize("page,size,expect", [(0, 0, (1, 1)), (None, None, (1, 20)), (3, 500, (3, 100)), (-4, -1, (1, 1))])
def test_clamp_page(page, size, expect):
    assert lead_queries.clamp_page(page, size) == expect


def test_page_summary_counts(spark):
    rows = [(str(i), "Fintech", 5) for i in range(41)]
    df = spark.createDataFrame(rows, "id string, sector string, lead_score int")
    for c in ["startup_name", "funding_amount_raw", "funding_round", "investor_names", "city", "article_url", "source", "lead_priority"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = (
        df.withColumn("funding_amount_usd_mn", F.lit(None).cast("double"))
        .withColumn("date_published", F.lit(None).cast("date"))
        .withColumn("days_since_funding", F.lit(None).cast("int"))
        .withColumn("date_was_estimated", F.lit(False))
        .withColumn("scraped_at", F.lit(None).cast("timestamp_ntz"))
    )
    s = lead_queries.page_summary(df, 1, 20, sector="Fintech").collect()[0]
    assert (s["total"], s["total_pages"]) == (41, 3)
    empty = lead_queries.page_summary(df, 1, 20, sector="SaaS").collect()[0]
    assert (empty["total"], empty["total_pages"]) == (0, 1)
    pages = [lead_queries.ranked_page(df, p, 20, sector="Fintech").collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [20, 20, 1, 0]
    ranks = [r["rank"] for p in pages for r in p]
    assert ranks == list(range(1, 42))
    totals = lead_queries.headline_totals(df.filter("false")).collect()[0].asDict()
    assert totals == {"total_startups": 0, "total_funding_usd_mn": 0.0, "avg_lead_score": 0.0, "new_this_week": 0}


def test_dashboard_on_empty_and_small_tables(spark, sf_small):
    leads = spark.read.parquet(f"{sf_small}/stored_leads.parquet")
    empty = lead_queries.dashboard_stats(leads.filter("false")).collect()
    assert len(empty) == 1
    e = empty[0]
    assert (e["total_startups"], e["total_funding_usd_mn"], e["avg_lead_score"], e["new_this_week"], e["high_priority"]) == (0, 0.0, 0.0, 0, 0)
    assert e["top_sectors"] == [] and e["funding_trend"] == [] and e["priority_distribution"] == []
    d = lead_queries.dashboard_stats(leads).collect()[0]
    top = [(r["sector"], r["count"]) for r in lead_queries.top_sectors(leads).orderBy("rank").collect()]
    assert [(x["sector"], x["count"]) for x in d["top_sectors"]] == top
    assert d["total_startups"] == leads.count()
