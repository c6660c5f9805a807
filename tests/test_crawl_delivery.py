"""The delivery watch gives the same result however the two streams arrive."""

import datetime as dt

from leadforge.streaming.delivery import crawl_delivery_watch
from leadforge.streaming.ingest import RAW_RECORDS_SCHEMA
from leadforge.streaming.monitors import FETCHED_PAGES_SCHEMA

START = dt.datetime(2024, 5, 1)
PAGES = [(1, 10, "a", 200, 0), (2, 10, "a", 200, 1), (2, 10, "a", 200, 1), (3, 10, "b", 200, 1), (4, 10, "c", 403, 1), (5, 11, "a", 200, 30), (6, 12, "a", 200, 99), (7, 13, "a", 200, 900)]
RECORDS = [(1, 10, "a", 2), (1, 10, "a", 2), (2, 10, "a", 25), (3, 10, "a", 26), (4, 10, None, 3), (5, 11, "b", 31), (6, 11, "a", 80), (7, 12, "a", 100), (9, 12, "a", 101), (8, 13, "a", 901)]
WANT = [(10, "a", 2, 1, 2, False), (10, "b", 1, 1, 0, True), (11, "a", 1, 30, 0, True), (12, "a", 1, 99, 2, False), (13, "a", 1, 900, 1, False)]


def frame(spark, schema, rows):
    full = [dict.fromkeys(schema.fieldNames()) | r for r in rows]
    return spark.createDataFrame([tuple(x[c] for c in schema.fieldNames()) for x in full], schema)


def hour(h):
    return START + dt.timedelta(hours=h)


def run(spark, folder, steps, lateness="30 days"):
    """The result after taking in each step's pages and records in turn."""
    for number, (pages, records) in enumerate(steps):
        made = [dict(zip(("page_id", "run_id", "source", "status"), p), fetched_at=hour(p[-1])) for p in pages]
        frame(spark, FETCHED_PAGES_SCHEMA, made).coalesce(1).write.parquet(f"{folder}/pages/{number}")
        made = [dict(zip(("ingest_seq", "batch_id", "source"), r), landed_at=hour(r[-1])) for r in records]
        frame(spark, RAW_RECORDS_SCHEMA, made).coalesce(1).write.parquet(f"{folder}/records/{number}")
        found = crawl_delivery_watch(spark, f"{folder}/pages/*", f"{folder}/records/*", f"{folder}/run", lateness=lateness)
    rows = [(r["run_id"], r["source"], r["pages"], (r["last_fetched_at"] - START).total_seconds() / 3600, r["records"], r["missing"]) for r in found.collect()]
    return sorted(rows)


def test_split_and_order_do_not_matter(spark, scratch):
    assert run(spark, f"{scratch}/once", [(PAGES, RECORDS)]) == WANT
    assert run(spark, f"{scratch}/records-first", [([], RECORDS), (PAGES[4:], []), (PAGES[:4], RECORDS[:3])]) == WANT
    assert run(spark, f"{scratch}/pages-first", [(PAGES, []), (PAGES[:3], RECORDS[5:]), ([], RECORDS[:5]), ([], [])]) == WANT


def test_finished_crawls_leave_the_state(spark, scratch):
    assert run(spark, scratch, [(PAGES[:6], RECORDS[:7]), (PAGES[6:], RECORDS[7:])], lateness="1 hour") == WANT
    kept = spark.read.format("statestore").load(f"{scratch}/run/checkpoint").select("key.run_id").distinct().collect()
    assert [r["run_id"] for r in kept] == [13]
