"""Queries without expected-result SQL, checked against plain-Python versions on the smallest
sample tables."""

import json
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from leadforge.operators import analytics, crawl


def table(sf, name):
    return pd.read_parquet(os.path.join(sf, name + ".parquet"))


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _objects(docs):
    for seq, body in sorted(zip(docs.ingest_seq, docs.body)):
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if isinstance(obj, dict):
            yield seq, obj


def test_startup_entity_groups(spark, sf_small):
    raw = table(sf_small, "raw_records").drop_duplicates("ingest_seq")
    bases = set(table(sf_small, "news_sources").base_url)
    parent = {s: s for s in raw.ingest_seq}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for seq, name, url in zip(raw.ingest_seq, raw.startup_name, raw.article_url):
        if url is not None and url != "" and url not in bases:
            by_key["u:" + url].append(seq)
        if name is not None:
            folded = re.sub(r"\s+", " ", name.lower()).strip()
            if folded not in ("", "unknown", "unknown startup"):
                by_key["n:" + folded].append(seq)
    for seqs in by_key.values():
        for s in seqs[1:]:
            a, b = find(seqs[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for s in parent:
        groups[find(s)].append(s)
    want = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = analytics.startup_entity_groups(
        spark.read.parquet(os.path.join(sf_small, "raw_records.parquet")),
        spark.read.parquet(os.path.join(sf_small, "news_sources.parquet")),
    ).collect()
    assert {r["ingest_seq"]: (r["group_seq"], r["group_size"]) for r in got} == want


def test_crawl_stats(spark, sf_small):
    pages = table(sf_small, "fetched_pages").drop_duplicates("page_id")
    want = {}
    for (run, src), g in pages.groupby(["run_id", "source"]):
        counted = []
        for row in g.sort_values("page_num").itertuples():
            counted.append(row.status)
            if row.status in (403, 429):
                break
        ok = sum(1 for s in counted if s == 200)
        blocked = sum(1 for s in counted if s in (403, 429))
        failed = len(counted) - ok - blocked
        want[(run, src)] = (len(counted), ok, blocked, failed, failed + blocked)
    got = crawl.crawl_stats(spark.read.parquet(os.path.join(sf_small, "fetched_pages.parquet"))).collect()
    assert {(r["run_id"], r["source"]): (r["attempted"], r["successful"], r["blocked"], r["failed"], r["failed_total"]) for r in got} == want


@pytest.mark.parametrize("share", [0.01])
def test_frequent_investors(spark, sf_small, share):
    raw = table(sf_small, "raw_records").drop_duplicates("ingest_seq")
    counts = defaultdict(int)
    for names in raw.investor_names:
        if names is None:
            continue
        parts = {p.strip() for p in re.split(r",|\band\b", names, flags=re.IGNORECASE)}
        for p in parts - {"", "Unknown"}:
            counts[p] += 1
    want = {k: v for k, v in counts.items() if v >= share * len(raw)}
    got = analytics.approx_frequent_investors(spark.read.parquet(os.path.join(sf_small, "raw_records.parquet")), share).collect()
    assert {r["investor"]: r["mentions"] for r in got} == want
