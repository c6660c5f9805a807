"""How each article's raw record changed over time, version by version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.operators.analytics import small_dimension
from leadforge.operators.ranking import rank_within_groups
from leadforge.schemas import RAW_FIELDS
from leadforge.session import checkpointed
from leadforge.tables import once_per_key

_FIELDS = [f for f in RAW_FIELDS if f != "article_url"]
_GATHERED = 200_000  # records of one article that one task takes


def story_history(raw: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per version of an article's record: its fields, how many records in a row had
    them, from when to when they held, and which fields changed.

    Listing pages, whose URL many stories share, are left out. The records of an article meet
    in one task, by a single shuffle; those of articles with very many are numbered over all tasks.
    """
    bases = small_dimension(sources.select(F.col("base_url").alias("article_url")).distinct())
    records = raw.select("ingest_seq", "landed_at", *RAW_FIELDS).filter("article_url <> ''").join(bases, "article_url", "left_anti")
    # Counted by a hash, which is short; an article that shares one with a large article may be spread as well.
    article = F.xxhash64("article_url").alias("_article")
    large = records.groupBy(article).count().filter(F.col("count") > _GATHERED).select("_article").transform(checkpointed)
    if large.isEmpty():
        return _gathered_history(records)
    tagged = records.withColumn("_article", article)
    few, many = (tagged.join(F.broadcast(large), "_article", how).drop("_article") for how in ("left_anti", "left_semi"))
    return _gathered_history(few).unionByName(_spread_history(many))


def _changed(earlier: Column) -> Column:
    """Names of the fields that differ from the ``earlier`` record's; none without one."""
    differ = F.filter(F.array(*[F.when(~F.col(f).eqNullSafe(earlier[f]), F.lit(f)) for f in _FIELDS]), lambda name: name.isNotNull())
    return F.when(earlier.isNull(), F.array().cast("array<string>")).otherwise(differ)


def _gathered_history(records: DataFrame) -> DataFrame:
    """The versions, from windows over each article's records; all share one shuffle and sort."""
    in_order = Window.partitionBy("article_url").orderBy("landed_at", "ingest_seq")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.lag("ingest_seq").over(in_order)
    once = records.withColumn("_before", before).filter(F.col("_before").isNull() | (F.col("_before") != F.col("ingest_seq")))
    placed = once.select("*", F.row_number().over(in_order).alias("place"), F.count("*").over(whole).alias("all"), F.lag(F.struct(*_FIELDS)).over(in_order).alias("earlier"))
    starts = placed.withColumn("changed", _changed(F.col("earlier"))).filter(F.col("earlier").isNull() | (F.size("changed") > 0))
    end = F.coalesce(F.lead("place").over(in_order), F.col("all") + 1)
    return starts.select(
        "article_url", F.row_number().over(in_order).cast("bigint").alias("version"), *_FIELDS, (end - F.col("place")).alias("records"),
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_order).alias("valid_to"), "changed",
    )


def _spread_history(records: DataFrame) -> DataFrame:
    """The versions of articles that may have any share of the records: records and versions
    are numbered over all tasks, and neighbours meet by their numbers."""
    once = once_per_key(records, "ingest_seq")
    placed = rank_within_groups(once, "article_url", [F.col("landed_at"), F.col("ingest_seq")], "place").transform(checkpointed)

    earlier = placed.select("article_url", (F.col("place") + 1).alias("place"), F.struct(*_FIELDS).alias("earlier"))
    compared = placed.join(earlier, ["article_url", "place"], "left").withColumn("changed", _changed(F.col("earlier")))
    starts = compared.filter(F.col("earlier").isNull() | (F.size("changed") > 0))
    versions = rank_within_groups(starts.drop("earlier"), "article_url", [F.col("place")], "version").transform(checkpointed)

    following = versions.select("article_url", (F.col("version") - 1).alias("version"), F.col("place").alias("end"), F.col("landed_at").alias("valid_to"))
    totals = placed.groupBy("article_url").agg((F.count("*") + 1).alias("all_end"))
    found = versions.join(following, ["article_url", "version"], "left").join(totals, "article_url")
    return found.select(
        "article_url", "version", *_FIELDS, (F.coalesce("end", "all_end") - F.col("place")).alias("records"), F.col("landed_at").alias("valid_from"), "valid_to", "changed"
    )


# Expected-result SQL (DuckDB).
_SAME = " AND ".join(f"{f} IS NOT DISTINCT FROM lag({f}) OVER w" for f in _FIELDS)
_CHANGED = ", ".join(f"CASE WHEN {f} IS DISTINCT FROM lag({f}) OVER v THEN '{f}' END" for f in _FIELDS)
STORY_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT ingest_seq, landed_at, {", ".join(RAW_FIELDS)} FROM raw_records
           WHERE article_url <> '' AND article_url NOT IN (SELECT base_url FROM news_sources)),
s AS (SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY article_url) AS n,
             row_number() OVER w = 1 OR NOT ({_SAME}) AS starts FROM r
      WINDOW w AS (PARTITION BY article_url ORDER BY landed_at, ingest_seq))
SELECT article_url, row_number() OVER v AS version, {", ".join(_FIELDS)}, coalesce(lead(place) OVER v, n + 1) - place AS records,
       landed_at AS valid_from, lead(landed_at) OVER v AS valid_to,
       CASE WHEN row_number() OVER v = 1 THEN [] ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed
FROM s WHERE starts WINDOW v AS (PARTITION BY article_url ORDER BY place)"""
