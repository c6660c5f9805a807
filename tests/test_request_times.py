"""As-of joins and crawl intervals against plain searches, with one key that holds most rows."""

import datetime as dt
import random

import pytest

from leadforge.operators.as_of import latest_as_of
from leadforge.operators.request_times import requests_during_crawl, story_at_request

START = dt.datetime(2024, 5, 1)


@pytest.fixture()
def many_parts(spark):
    """Small partitions stay apart, so that keys run over several of them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_latest_as_of_equals_plain_search(spark, many_parts):
    rng = random.Random(3)
    keys = ["hot"] * 8 + ["a", "b", "c"]
    records = [(rng.choice(keys), rng.randrange(200), seq, rng.choice([None, f"v{seq}"])) for seq in range(2000)]
    questions = [(rng.choice([*keys, "none"]), n, rng.randrange(-5, 205)) for n in range(600)]
    got = latest_as_of(
        spark.createDataFrame(questions, "k string, n bigint, at bigint"),
        spark.createDataFrame(records, "k string, at bigint, seq bigint, value string"),
        ["k"], "at", "at", "seq",
    ).collect()
    want = {}
    for key, n, at in questions:
        known = sorted((r[1:] for r in records if r[0] == key and r[1] <= at), key=lambda r: r[:2])
        want[n] = (key, at, len(known), known[-1] if known else None)
    assert {r["n"]: (r["k"], r["at"], r["known"], r["latest"] and tuple(r["latest"])) for r in got} == want
    assert len(got) == len(questions)


def test_listing_page_records_need_the_leads_name(spark):
    base = "https://news.example/list"
    sources = spark.createDataFrame([("n", "primary", base)], "source string, role string, base_url string")
    leads = spark.createDataFrame([("1", "Acme  Foods", base), ("2", "Acme", None), ("3", "Acme", "u")], "id string, startup_name string, article_url string")
    at = [START + dt.timedelta(hours=h) for h in range(5)]
    raw = spark.createDataFrame(
        [(1, base, at[0], "ACME foods "), (1, base, at[0], "ACME foods "), (2, base, at[1], "Other"), (3, "u", at[2], None), (4, "u", at[2], "x"), (5, "u", at[4], "y")],
        "ingest_seq bigint, article_url string, landed_at timestamp_ntz, startup_name string",
    ).selectExpr("*", "'$1' as funding_amount", "'' as funding_round", "null as date_published")
    rows = [(10, "/startups/:id", "1", at[1]), (10, "/startups/:id", "1", at[1]), (11, "/startups/:id", "2", at[3]), (12, "/startups/:id", "3", at[2]),
            (13, "/startups/:id", "3", at[0]), (14, "/startups/:id", "gone", at[3]), (15, "/startups", "3", at[3])]
    requests = spark.createDataFrame(rows, "request_id bigint, route string, lead_id string, requested_at timestamp_ntz")
    got = story_at_request(requests, leads, raw, sources).collect()
    assert {r["request_id"]: (r["landed"], r["ingest_seq"], r["startup_name"]) for r in got} == {
        10: (1, 1, "ACME foods "), 11: (0, None, None), 12: (2, 4, "x"), 13: (0, None, None)
    }


def test_requests_during_overlapping_crawls(spark):
    rng = random.Random(4)

    def minute(m):
        return START + dt.timedelta(minutes=m)

    pages = [(run, minute(run * 200)) for run in range(6)]
    raw = [(seq, rng.randrange(1, 7), minute(rng.randrange(0, 4000))) for seq in range(400)]
    requests = [(n, minute(rng.randrange(0, 4000)), "/stats") for n in range(300)]
    got = requests_during_crawl(
        spark.createDataFrame(requests + requests[:20], "request_id bigint, requested_at timestamp_ntz, route string"),
        spark.createDataFrame(pages, "run_id bigint, fetched_at timestamp_ntz"),
        spark.createDataFrame(raw + raw[:50], "ingest_seq bigint, batch_id bigint, landed_at timestamp_ntz"),
    )
    want = set()
    for run, started in pages:
        landed = [t for _, batch, t in raw if batch == run]
        in_time = [t for t in landed if t <= min(landed) + dt.timedelta(hours=24)]
        for n, asked, _ in requests:
            if landed and started <= asked <= max(in_time):
                done = sum(t <= asked for t in landed)
                want.add((n, run, done, len(landed) - done))
    assert sorted((r["request_id"], r["run_id"], r["landed"], r["pending"]) for r in got.collect()) == sorted(want)
    assert "NestedLoop" not in got._jdf.queryExecution().toString()
