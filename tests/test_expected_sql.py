"""Queries against their DuckDB expected-result SQL on the smallest sample tables."""

import math
import os

import duckdb
import pytest

from leadforge.operators import analytics, story_history
from leadforge.plans import jobs
TABLES = ["raw_records", "stored_leads", "api_requests", "archive_snapshot", "fetched_pages", "news_sources"]


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return [(key, _norm(x)) for key, x in v.items()]
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    return str(v) if not isinstance(v, (int, bool, str)) else v


@pytest.fixture(scope="module")
def con(sf_small):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_small, t + '.parquet')}')")
    return c


def test_approximate_distinct_within_bounds(spark, sf_small, con):
    got = {r["sector"]: r for r in jobs.approx_distinct_startups_job(spark, sf_small).collect()}
    for sector, exact, rows in con.execute(analytics.APPROX_DISTINCT_STARTUPS_EXACT_SQL).fetchall():
        r = got[sector]
        assert r["rows"] == rows
        assert abs(r["distinct_names"] - exact) <= (0.05 * exact if exact > 1000 else 2)
