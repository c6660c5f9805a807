"""Rebuilding the lead table from the raw archive with the current cleaning rules."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.operators import clean
from leadforge.operators.analytics import small_dimension
from leadforge.schemas import LEAD_COLUMNS
from leadforge.session import checkpointed

# What a stored lead keeps when its story is cleaned again.
_KEPT = ["id", "lead_score", "lead_priority"]


def archive_leads(archive: DataFrame, sources: DataFrame, as_of: _dt.date, run_ts: _dt.datetime) -> DataFrame:
    """The archived stories as cleaned leads, the earliest loaded first where names and dates repeat.

    Entries under a listing page's URL mix several stories and are left out. A story without
    a readable date gets the day it was loaded.
    """
    bases = small_dimension(sources.select(F.col("base_url").alias("article_url")).distinct())
    stories = archive.join(bases, "article_url", "left_anti").withColumn("ingest_seq", F.struct("loaded_at", "article_url"))
    normalized = clean.normalize(clean.conform_raw(stories, ("loaded_at",)), F.to_date("loaded_at"))
    kept = clean.deduplicate(normalized.drop("loaded_at"))
    return clean.assign_ids(clean.add_features(kept, as_of, run_ts)).select(*LEAD_COLUMNS)


def merge_rebuilt(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """The lead table after a rebuild, with each lead's ``change``.

    A rebuilt lead belongs to all stored ones with its URL or, if it has none, to the one
    with its id. Those are ``refreshed``: they keep id, score and priority and take all else
    from it. Rebuilt leads that belong to none are ``added``, the other stored ones ``kept``.
    """
    rebuilt = rebuilt.select(*LEAD_COLUMNS).transform(checkpointed)
    fresh = F.struct(*[c for c in LEAD_COLUMNS if c not in _KEPT])
    by_url = rebuilt.filter("article_url is not null").select("article_url", fresh.alias("by_url"))
    by_id = rebuilt.filter("article_url is null").select("id", fresh.alias("by_id"))
    matched = stored.select(*LEAD_COLUMNS).join(by_url, "article_url", "left").join(by_id, "id", "left")
    matched = matched.withColumn("fresh", F.coalesce("by_url", "by_id"))
    found = F.col("fresh").isNotNull()
    values = [F.col(c) if c in _KEPT else F.when(found, F.col("fresh")[c]).otherwise(F.col(c)).alias(c) for c in LEAD_COLUMNS]
    merged = matched.select(*values, F.when(found, "refreshed").otherwise("kept").alias("change"))
    new_urls = rebuilt.filter("article_url is not null").join(stored.select("article_url"), "article_url", "left_anti")
    new_ids = rebuilt.filter("article_url is null").join(stored.select("id"), "id", "left_anti")
    added = new_urls.select(*LEAD_COLUMNS).unionByName(new_ids.select(*LEAD_COLUMNS))
    return merged.unionByName(added.withColumn("change", F.lit("added")))


# Expected-result SQL (DuckDB).
_ARCHIVE_CLEANED = clean.cleaning_ctes(
    """(SELECT *, row_number() OVER (ORDER BY loaded_at, article_url) AS ingest_seq FROM archive_snapshot
        WHERE article_url NOT IN (SELECT base_url FROM news_sources))""",
    "loaded_at::DATE",
)
_FRESH = ", ".join(f"CASE WHEN c.id IS NULL THEN s.{name} ELSE c.{name} END AS {name}" for name in LEAD_COLUMNS if name not in _KEPT)
REBUILD_LEADS_SQL = f"""
WITH {_ARCHIVE_CLEANED},
cleaned AS (SELECT *, 0::INT AS lead_score, 'Unknown' AS lead_priority, TIMESTAMP '2024-06-30 00:00:00' AS scraped_at FROM c),
merged AS (SELECT s.id, s.lead_score, s.lead_priority, {_FRESH}, CASE WHEN c.id IS NULL THEN 'kept' ELSE 'refreshed' END AS change
           FROM stored_leads s LEFT JOIN cleaned c ON c.article_url = s.article_url OR (c.article_url IS NULL AND c.id = s.id)),
added AS (SELECT *, 'added' AS change FROM cleaned c WHERE NOT EXISTS (
            SELECT 1 FROM stored_leads s WHERE c.article_url = s.article_url OR (c.article_url IS NULL AND c.id = s.id)))
SELECT {", ".join(LEAD_COLUMNS)}, change FROM merged
UNION ALL SELECT {", ".join(LEAD_COLUMNS)}, change FROM added"""
