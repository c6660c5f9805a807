"""Versions of article records: those gathered in one task and those spread over several."""

import datetime as dt
import os

from leadforge.operators import story_history
from leadforge.schemas import RAW_FIELDS


def folder_bytes(path):
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(path) for name in names)


def test_versions_need_no_stored_copies_of_the_records(spark, monkeypatch):
    start = dt.datetime(2024, 1, 1)
    rows = []
    for k in range(2000):
        url = "often" if k % 4 == 0 else f"u{k % 300}"
        city = [None, "", "Pune", "Delhi"][k // 600]
        values = {"article_url": url, "startup_name": f"name {k // 900}" + " long" * 50, "city": city}
        rows.append((k, start + dt.timedelta(hours=k // 3), *[values.get(f) for f in RAW_FIELDS]))
    rows += rows[::40]  # shipped twice
    raw = spark.createDataFrame(rows, "ingest_seq long, landed_at timestamp_ntz, " + ", ".join(f"{f} string" for f in RAW_FIELDS))
    sources = spark.createDataFrame([("https://news.example/list",)], "base_url string")

    folder = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = folder_bytes(folder)
    gathered = story_history.story_history(raw, sources).collect()
    assert folder_bytes(folder) - before < 20_000
    assert sum(r["records"] for r in gathered) == 2000
    often = sorted((r for r in gathered if r["article_url"] == "often"), key=lambda r: r["version"])
    assert [r["changed"] for r in often] == [[], ["city"], ["startup_name"], ["city"], ["startup_name", "city"]]
    assert [r["valid_to"] for r in often] == [r["valid_from"] for r in often[1:]] + [None]

    monkeypatch.setattr(story_history, "_GATHERED", 100, raising=False)
    assert sorted(map(repr, story_history.story_history(raw, sources).collect())) == sorted(map(repr, gathered))
