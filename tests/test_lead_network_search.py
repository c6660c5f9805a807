"""Investor influence, lead search, feature drift and the rebuilt lead table."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadforge.operators import lead_search
from leadforge.operators.drift import feature_drift
from leadforge.operators.influence import investor_influence
from leadforge.operators.lead_search import search_leads
from leadforge.operators.rebuild import archive_leads, merge_rebuilt
from leadforge.schemas import ARCHIVE_SCHEMA, LEAD_SCHEMA
from tests.conftest import AS_OF, RUN_TS


def exact_influence(lists):
    names = sorted({n for own in lists for n in own})
    place = {n: k for k, n in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for own in lists:
        for a in set(own):
            for b in set(own) - {a}:
                weights[place[a], place[b]] += 1
    n, totals = len(names), weights.sum(axis=0)
    move = np.where(totals > 0, weights / np.where(totals > 0, totals, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n)))), {x: int((weights[place[x]] > 0).sum()) for x in names}


@pytest.mark.parametrize(
    "lists",
    [
        [["a", "b"], ["b", "c"], ["c", "d"], ["d", "e"], ["x", "y"], ["alone"], ["apart"]],
        [["hub", f"p{k}"] for k in range(40)] + [["p1", "p2", "p3"], ["alone"]],
        [["a"], ["b"]],
        [["a", "b"]] * 3,
    ],
    ids=["chain", "hub", "unconnected", "pair"],
)
def test_influence_is_the_exact_solution(spark, lists):
    leads = spark.createDataFrame([(str(k), 1.0, ", ".join(own)) for k, own in enumerate(lists)], "id string, funding_amount_usd_mn double, investor_names string")
    got = {r["investor"]: r for r in investor_influence(leads).collect()}
    want, partners = exact_influence(lists)
    assert {k: r["partners"] for k, r in got.items()} == partners
    assert all(abs(got[k]["influence"] / v - 1) < 1e-4 for k, v in want.items())
    assert abs(sum(r["influence"] for r in got.values()) - 1) < 1e-4


def test_influence_without_investors(spark):
    assert investor_influence(spark.createDataFrame([("1", 1.0, None)], "id string, funding_amount_usd_mn double, investor_names string")).count() == 0


def test_search_ignores_case_punctuation_order_and_repeats(spark):
    leads = spark.createDataFrame(
        [("1", "Acme Foods", "Peak", "Pune"), ("2", "Acme", None, "Delhi"), ("3", "Other", "Acme Fund", None), ("4", "Zürich AG", "", "")],
        "id string, startup_name string, investor_names string, city string",
    )
    searches = spark.createDataFrame([("acme pune",), ("PUNE, acme: acme!",), ("zürich",), ("nothing here",), (None,), ("",)], "search string")
    found = {}
    for r in search_leads(searches, leads).orderBy("search", "rank").collect():
        found.setdefault(r["search"], []).append((r["id"], r["score"]))
    assert sorted(found) == ["PUNE, acme: acme!", "acme pune", "zürich"]
    assert found["acme pune"] == found["PUNE, acme: acme!"] and [x[0] for x in found["acme pune"]] == ["1", "2", "3"]
    assert [x[0] for x in found["zürich"]] == ["4"]


def rows_shuffled(df):
    """Rows that the exchanges of an executed query wrote."""
    plans, total = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        if kind == "ShuffleExchangeExec":
            total += plan.metrics().apply("shuffleRecordsWritten").value()
        plans += [plan.children().apply(k) for k in range(plan.children().size())]
    return total


def test_search_shuffles_no_pairs_of_searches_and_leads(spark, monkeypatch):
    monkeypatch.setattr(lead_search, "_BLOCK_WORDS", 3_000, raising=False)
    monkeypatch.setattr(lead_search, "_PART_SEARCHES", 150, raising=False)
    names = [f"first{k % 5} second{k % 7} third{k % 11}" + " more" * (k % 3) for k in range(3000)]
    leads = spark.createDataFrame([(f"{k:05}", n, None, None) for k, n in enumerate(names)], "id string, startup_name string, investor_names string, city string")
    texts = [f"first{a} second{b} other{c}" for a in range(5) for b in range(7) for c in range(10)]
    got = search_leads(spark.createDataFrame([(t,) for t in texts], "search string"), leads)
    rows = got.collect()
    assert len(rows) == 20 * len(texts)
    assert rows_shuffled(got) < 60_000  # the searches share words with about 330,000 leads in all

    words = [n.split() for n in names]
    n = Counter(w for own in words for w in set(own))
    mean = sum(map(len, words)) / len(words)

    def score(terms, own):
        return sum(math.log(1 + (3000 - n[w] + 0.5) / (n[w] + 0.5)) * 2.2 * own.count(w) / (own.count(w) + 0.3 + 0.9 * len(own) / mean) for w in terms if w in own)

    for text in texts[::50]:
        want = sorted((-round(score(text.split(), own), 6), f"{k:05}") for k, own in enumerate(words))[:20]
        assert [(-r["score"], r["id"]) for r in sorted(rows, key=lambda r: r["rank"]) if r["search"] == text] == want


def test_drift_of_equal_and_disjoint_sides(spark):
    schema = "sector string, funding_round string, funding_amount_usd_mn double, days_since_funding int"
    old = spark.createDataFrame([("SaaS", "Seed", 12.0, 5), (None, None, None, None), ("SaaS", "Seed", float("nan"), 31)], schema)
    new = spark.createDataFrame([("Other sector", "seed", 1.0, 90)], schema)
    assert {r["drift"] for r in feature_drift(old, old).collect()} == {0.0}
    moved = feature_drift(old, new).collect()
    assert {r["feature"]: r["drift"] for r in moved}["sector"] == 1.0
    for side in ("stored_share", "batch_share"):
        assert all(abs(sum(r[side] for r in moved if r["feature"] == f) - 1) < 1e-12 for f in {r["feature"] for r in moved})
    assert feature_drift(old, new.limit(0)).filter("batch_share <> 0").count() == 0


def test_rebuilding_again_changes_nothing(spark):
    base, day = "https://news.example/list", dt.datetime(2024, 3, 4, 5)
    story = dict.fromkeys(ARCHIVE_SCHEMA.fieldNames()) | {"loaded_at": day}
    stories = [
        story | {"article_url": "u1", "startup_name": "Acme", "funding_amount": "$5 Mn", "date_published": "2024-02-01"},
        story | {"article_url": "u2", "startup_name": "Acme", "date_published": "2024-02-01"},
        story | {"article_url": "u3", "startup_name": "Beta", "date_published": "soon"},
        story | {"article_url": "", "startup_name": "No page", "date_published": "2024-02-01"},
        story | {"article_url": base, "startup_name": "Several"},
    ]
    archive = spark.createDataFrame([tuple(s[c] for c in ARCHIVE_SCHEMA.fieldNames()) for s in stories], ARCHIVE_SCHEMA)
    sources = spark.createDataFrame([("n", base)], "source string, base_url string")
    lead = dict.fromkeys(LEAD_SCHEMA.fieldNames()) | {"startup_name": "Old", "lead_score": 7, "lead_priority": "High", "scraped_at": day, "date_was_estimated": False}
    old = [lead | {"id": "1", "article_url": "u1"}, lead | {"id": "2", "article_url": "u9"}, lead | {"id": "3"}]
    stored = spark.createDataFrame([tuple(x[c] for c in LEAD_SCHEMA.fieldNames()) for x in old], LEAD_SCHEMA)

    rebuilt = archive_leads(archive, sources, AS_OF, RUN_TS)
    once = merge_rebuilt(stored, rebuilt).cache()
    rows = {r["startup_name"]: r for r in once.filter("change <> 'kept'").collect()}
    assert sorted((k, r["change"]) for k, r in rows.items()) == [("Acme", "refreshed"), ("Beta", "added"), ("No page", "added")]
    assert (rows["Acme"]["id"], rows["Acme"]["lead_score"], rows["Acme"]["funding_amount_usd_mn"]) == ("1", 7, 5.0)
    assert (rows["Beta"]["date_published"], rows["Beta"]["date_was_estimated"]) == (day.date(), True)
    again = merge_rebuilt(once, rebuilt)
    assert again.filter("change = 'added'").count() == 0
    assert again.drop("change").exceptAll(once.drop("change")).count() == 0 == once.drop("change").exceptAll(again.drop("change")).count()
    assert once.filter(F.col("change") == "kept").count() == 2
