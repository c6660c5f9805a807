"""Queries over the lead table: filtered ranked pages, lookups, statistics and facets.

Filters apply to the list and its page summary only; statistics and facets always cover
the whole table. Grouped statistics aggregate first (map-side partial aggregation) and
only then sort and limit, so only small results ever reach a single task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge import rules
from leadforge.operators.ranking import rank_within_groups
from leadforge.schemas import LEAD_COLUMNS
from leadforge.session import checkpointed


def rank_order() -> list[Column]:
    """Lead list order: best score first, newest first, nulls first in both, then id."""
    return [
        F.col("lead_score").desc_nulls_first(),
        F.col("date_published").desc_nulls_first(),
        F.col("id").asc(),
    ]


def lead_filter(
    sector: str | None = None,
    funding_round: str | None = None,
    city: str | None = None,
    lead_priority: str | None = None,
    min_score: int | None = None,
) -> Column:
    """AND of the given exact-match conditions; empty text and None are ignored."""
    cond = F.lit(True)
    for name, value in (
        ("sector", sector),
        ("funding_round", funding_round),
        ("city", city),
        ("lead_priority", lead_priority),
    ):
        if value is not None and value != "":
            cond = cond & (F.col(name) == F.lit(value))
    if min_score is not None:
        # a null score fails the comparison; kept as a plain predicate so it reaches the scan
        cond = cond & (F.col("lead_score") >= F.lit(min_score))
    return cond


def filter_leads(leads: DataFrame, **filters) -> DataFrame:
    return leads.filter(lead_filter(**filters)).select(*LEAD_COLUMNS)


def clamp_page(page: int | None, page_size: int | None) -> tuple[int, int]:
    """Page is at least 1; size defaults to 20 and is clamped to 1..100."""
    p = 1 if page is None else max(1, int(page))
    size = rules.DEFAULT_PAGE_SIZE if page_size is None else int(page_size)
    return p, min(rules.MAX_PAGE_SIZE, max(1, size))


def ranked_page(leads: DataFrame, page: int | None = 1, page_size: int | None = None, **filters) -> DataFrame:
    """One page of the filtered, ranked list with its 1-based overall rank.

    Planned as a top-k (TakeOrderedAndProject with offset): no global sort of the table.
    """
    p, size = clamp_page(page, page_size)
    offset = (p - 1) * size
    top = filter_leads(leads, **filters).orderBy(*rank_order()).offset(offset).limit(size)
    rank = (F.lit(offset) + F.row_number().over(Window.orderBy(*rank_order()))).cast("bigint")
    return top.select(rank.alias("rank"), *LEAD_COLUMNS)


def page_summary(leads: DataFrame, page: int | None = 1, page_size: int | None = None, **filters) -> DataFrame:
    p, size = clamp_page(page, page_size)
    total = filter_leads(leads, **filters).agg(F.count("*").alias("total"))
    return total.select(
        "total",
        F.lit(p).cast("int").alias("page"),
        F.lit(size).cast("int").alias("page_size"),
        F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(size))).cast("bigint").alias("total_pages"),
    )


def lead_by_id(leads: DataFrame, lead_id: str) -> DataFrame:
    return leads.filter(F.col("id") == F.lit(lead_id)).select(*LEAD_COLUMNS)


def _exact_sum(col: str) -> Column:
    """Sum at two decimals, exactly, as a double; 0 when there is nothing to add."""
    return F.coalesce(F.sum(F.col(col).cast("decimal(20,2)")), F.lit(0)).cast("double")


def headline_totals(leads: DataFrame) -> DataFrame:
    """Rows, total funding, mean score and new-this-week count in one pass."""
    return leads.agg(
        F.count("*").alias("total_startups"),
        _exact_sum("funding_amount_usd_mn").alias("total_funding_usd_mn"),
        F.coalesce(F.avg("lead_score"), F.lit(0.0)).cast("double").alias("avg_lead_score"),
        F.count_if(F.col("days_since_funding") <= 7).alias("new_this_week"),
    )


def total_startups(leads: DataFrame) -> DataFrame:
    return headline_totals(leads).select("total_startups")


def total_funding(leads: DataFrame) -> DataFrame:
    return headline_totals(leads).select("total_funding_usd_mn")


def avg_lead_score(leads: DataFrame) -> DataFrame:
    return headline_totals(leads).select("avg_lead_score")


def new_this_week(leads: DataFrame) -> DataFrame:
    return headline_totals(leads).select("new_this_week")


def top_groups(leads: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The k largest groups of ``column`` (null is a group), ranked by count then value."""
    order = [F.col("count").desc(), F.col(column).asc_nulls_first()]
    counts = leads.groupBy(column).agg(F.count("*").alias("count"))
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, "count")


def top_sectors(leads: DataFrame) -> DataFrame:
    return top_groups(leads, "sector")


def top_cities(leads: DataFrame) -> DataFrame:
    return top_groups(leads, "city")


def funding_trend(leads: DataFrame, n: int = 60, latest: bool = False) -> DataFrame:
    """Funding per publication date for the earliest n dates (or the latest with ``latest``)."""
    order = F.col("date_published").desc_nulls_last() if latest else F.col("date_published").asc_nulls_last()
    sums = leads.groupBy("date_published").agg(_exact_sum("funding_amount_usd_mn").alias("total_funding"))
    top = sums.orderBy(order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(order)).cast("int").alias("position"), "date_published", "total_funding"
    )


def priority_distribution(leads: DataFrame) -> DataFrame:
    order = [F.col("count").desc(), F.col("priority").asc_nulls_first()]
    counts = leads.groupBy(F.col("lead_priority").alias("priority")).agg(F.count("*").alias("count"))
    return counts.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "priority", "count")


FACETS = [
    ("sectors", "sector"),
    ("funding_rounds", "funding_round"),
    ("cities", "city"),
    ("lead_priorities", "lead_priority"),
]


def facet_values(leads: DataFrame) -> DataFrame:
    """Distinct non-null values per facet, sorted, with their 1-based position."""
    pairs = F.array(*[F.struct(F.lit(f).alias("facet"), F.col(c).alias("value")) for f, c in FACETS])
    values = (
        leads.select(F.explode(pairs).alias("p"))
        .select("p.facet", "p.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    ranked = rank_within_groups(values, "facet", [F.col("value").asc()], "position")
    return ranked.select("facet", "value", F.col("position").cast("int").alias("position"))


def lead_report(leads: DataFrame) -> DataFrame:
    """Display form: score and priority bands, formatted amount and display defaults."""
    score = F.coalesce(F.col("lead_score"), F.lit(0))
    pri = F.lower(F.col("lead_priority"))

    def shown(c: str, default: str) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(default)).otherwise(F.col(c))

    return leads.select(
        "id",
        "startup_name",
        shown("sector", "Other").alias("sector"),
        shown("funding_round", "Undisclosed").alias("funding_round"),
        F.when(F.col("funding_amount_usd_mn").isNull(), F.lit("-"))
        .otherwise(F.col("funding_amount_usd_mn").cast("decimal(38,2)").cast("string"))
        .alias("amount_display"),
        shown("investor_names", "Unknown").alias("investor_names"),
        shown("city", "Unknown").alias("city"),
        F.coalesce(F.date_format("date_published", "yyyy-MM-dd"), F.lit("-")).alias("date_published"),
        score.cast("int").alias("score_display"),
        F.when(score >= 7, "high").when(score >= 4, "medium").otherwise("low").alias("score_band"),
        shown("lead_priority", "Unknown").alias("lead_priority"),
        F.when(pri.isin("high", "medium", "low"), pri).otherwise("unknown").alias("priority_band"),
    )


def _as_list(df: DataFrame, order_col: str, fields: list[str]) -> Column:
    """A small, already-limited result as one sorted array of structs (scalar subquery)."""
    items = df.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_o"), *[F.col(f) for f in fields]))),
            lambda x: F.struct(*[x[f].alias(f) for f in fields]),
        ).alias("items")
    )
    return F.coalesce(items.scalar(), F.array().cast(items.schema["items"].dataType))


def dashboard_stats(leads: DataFrame) -> DataFrame:
    """The statistics document as one row: totals plus the four ordered lists.

    One grouping-sets aggregation computes the totals and the per-sector, per-city,
    per-date and per-priority groups in a single scan; each list is then a small sort
    and limit over its grouping set, attached as a scalar subquery.
    """
    dims = ["sector", "city", "date_published", "lead_priority"]
    grouped = leads.groupingSets([[d] for d in dims] + [[]], *dims).agg(
        F.grouping_id().alias("_gid"),
        F.count("*").alias("count"),
        _exact_sum("funding_amount_usd_mn").alias("total_funding"),
        F.coalesce(F.avg("lead_score"), F.lit(0.0)).cast("double").alias("avg_lead_score"),
        F.count_if(F.col("days_since_funding") <= 7).alias("new_this_week"),
    )
    # the grouped rows (one per distinct value of each dimension) are written once, so the
    # lead table is scanned once however many lists read them
    grouped = grouped.transform(checkpointed)
    full = (1 << len(dims)) - 1

    def level(dim: str) -> DataFrame:
        return grouped.filter(F.col("_gid") == full - (1 << (len(dims) - 1 - dims.index(dim))))

    def ranked(dim: str, order: list, k: int | None, alias: str, out: str, value: str) -> DataFrame:
        rows = level(dim).select(F.col(dim).alias(out), F.col(value))
        rows = rows.orderBy(*order).limit(k) if k else rows
        return rows.select(F.row_number().over(Window.orderBy(*order)).alias(alias), out, value)

    count_order = lambda c: [F.col("count").desc(), F.col(c).asc_nulls_first()]
    sectors = ranked("sector", count_order("sector"), 10, "rank", "sector", "count")
    cities = ranked("city", count_order("city"), 10, "rank", "city", "count")
    trend = ranked("date_published", [F.col("date_published").asc_nulls_last()], 60, "position", "date_published", "total_funding")
    prio = ranked("lead_priority", count_order("priority"), None, "rank", "priority", "count")
    high = prio.filter(F.lower(F.col("priority")) == "high").agg(F.min_by(F.col("count"), F.col("rank")).alias("h")).scalar()
    totals = grouped.filter(F.col("_gid") == full)

    def total(c: str, zero) -> Column:
        return F.coalesce(totals.select(F.col(c)).scalar(), F.lit(zero))

    # one output row even for an empty table, whose grouping sets yield no rows
    return grouped.sparkSession.range(1).select(
        total("count", 0).cast("bigint").alias("total_startups"),
        total("total_funding", 0.0).cast("double").alias("total_funding_usd_mn"),
        total("avg_lead_score", 0.0).cast("double").alias("avg_lead_score"),
        total("new_this_week", 0).cast("bigint").alias("new_this_week"),
        F.coalesce(high, F.lit(0)).cast("bigint").alias("high_priority"),
        _as_list(sectors, "rank", ["sector", "count"]).alias("top_sectors"),
        _as_list(cities, "rank", ["city", "count"]).alias("top_cities"),
        _as_list(trend, "position", ["date_published", "total_funding"]).alias("funding_trend"),
        _as_list(prio, "rank", ["priority", "count"]).alias("priority_distribution"),
    )


def top_leads_per_sector(leads: DataFrame, k: int = 5) -> DataFrame:
    """The k best-ranked leads of every sector.

    ``row_number() <= k`` over a per-sector window is planned with a group limit before
    the shuffle, so each task forwards at most k rows per sector.
    """
    w = Window.partitionBy("sector").orderBy(*rank_order())
    ranked = leads.select("sector", "id", "startup_name", "lead_score", "date_published", F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= k).select(
        "sector", F.col("rank").cast("int"), "id", "startup_name", "lead_score", "date_published"
    )


def funding_by_sector_round(leads: DataFrame) -> DataFrame:
    """Counts and funding by (sector, round), per sector, and overall (a rollup)."""
    agg = leads.rollup("sector", "funding_round").agg(
        F.grouping_id().alias("gid"),
        F.count("*").alias("leads"),
        F.count("funding_amount_usd_mn").alias("amount_known"),
        _exact_sum("funding_amount_usd_mn").alias("total_funding_usd_mn"),
    )
    level = F.when(F.col("gid") == 0, "sector_round").when(F.col("gid") == 1, "sector").otherwise("all")
    return agg.select(level.alias("level"), "sector", "funding_round", "leads", "amount_known", "total_funding_usd_mn")


def weekly_funding_windows(leads: DataFrame) -> DataFrame:
    """Leads and funding per Monday-to-Sunday week of publication."""
    week = F.to_date(F.date_trunc("week", F.col("date_published")))
    return (
        leads.filter(F.col("date_published").isNotNull())
        .groupBy(week.alias("week_start"))
        .agg(
            F.count("*").alias("leads"),
            F.count("funding_amount_usd_mn").alias("amount_known"),
            _exact_sum("funding_amount_usd_mn").alias("total_funding_usd_mn"),
        )
    )


def sector_week_growth(leads: DataFrame) -> DataFrame:
    """Per sector and Monday-to-Sunday publication week: leads, funding and the change in
    funding from the sector's previous week with leads (null for its first week)."""
    week = F.to_date(F.date_trunc("week", F.col("date_published")))
    weekly = (
        leads.filter(F.col("date_published").isNotNull())
        .groupBy("sector", week.alias("week_start"))
        .agg(F.count("*").alias("leads"), _exact_sum("funding_amount_usd_mn").alias("total_funding_usd_mn"))
    )
    # one row per sector and week after aggregation, so a sector's window is small
    prev = F.lag("total_funding_usd_mn").over(Window.partitionBy("sector").orderBy("week_start"))
    return weekly.select(
        "sector", "week_start", "leads", "total_funding_usd_mn",
        (F.col("total_funding_usd_mn") - prev).alias("change_usd_mn"),
    )


def refresh_recency(leads: DataFrame, as_of: _dt.date) -> DataFrame:
    """The lead table with ``days_since_funding`` recomputed against ``as_of``."""
    days = F.coalesce(F.datediff(F.lit(as_of), F.col("date_published")), F.lit(999)).cast("int")
    return leads.withColumn("days_since_funding", days).select(*LEAD_COLUMNS)


def recency_changes(old: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per lead: stored recency, refreshed recency and whether it now counts as new."""
    days = F.coalesce(F.datediff(F.lit(as_of), F.col("date_published")), F.lit(999)).cast("int")
    return old.select(
        "id",
        F.col("days_since_funding").alias("old_days"),
        days.alias("days_since_funding"),
        (days <= 7).alias("new_this_week"),
    )


def stale_leads(leads: DataFrame, as_of: _dt.date) -> DataFrame:
    """Leads whose new-this-week flag changes when recency is refreshed to ``as_of``."""
    named = leads.select(
        "id",
        "startup_name",
        "date_published",
        F.col("days_since_funding").alias("old_days"),
        F.coalesce(F.datediff(F.lit(as_of), F.col("date_published")), F.lit(999)).cast("int").alias("new_days"),
    )
    flagged = named.withColumns({"was_new": F.coalesce(F.col("old_days") <= 7, F.lit(False)), "is_new": F.col("new_days") <= 7})
    return flagged.filter("was_new <> is_new")


# Expected-result SQL (DuckDB) for the whole-table statistics, over a view named stored_leads.
TOTAL_STARTUPS_SQL = "SELECT count(*)::BIGINT AS total_startups FROM stored_leads"
TOTAL_FUNDING_SQL = (
    "SELECT coalesce(sum(funding_amount_usd_mn::DECIMAL(20,2)), 0)::DOUBLE AS total_funding_usd_mn FROM stored_leads"
)
AVG_LEAD_SCORE_SQL = "SELECT coalesce(avg(lead_score), 0)::DOUBLE AS avg_lead_score FROM stored_leads"
NEW_THIS_WEEK_SQL = (
    "SELECT count(*) FILTER (WHERE days_since_funding <= 7)::BIGINT AS new_this_week FROM stored_leads"
)
TOP_SECTORS_SQL = """
SELECT rank, sector, count FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, sector ASC NULLS FIRST)::INT AS rank,
         sector, count(*)::BIGINT AS count
  FROM stored_leads GROUP BY sector) WHERE rank <= 10
"""
TOP_CITIES_SQL = """
SELECT rank, city, count FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, city ASC NULLS FIRST)::INT AS rank,
         city, count(*)::BIGINT AS count
  FROM stored_leads GROUP BY city) WHERE rank <= 10
"""
FUNDING_TREND_SQL = """
SELECT position, date_published, total_funding FROM (
  SELECT row_number() OVER (ORDER BY date_published ASC NULLS LAST)::INT AS position, date_published,
         coalesce(sum(funding_amount_usd_mn::DECIMAL(20,2)), 0)::DOUBLE AS total_funding
  FROM stored_leads GROUP BY date_published) WHERE position <= 60
"""
PRIORITY_DISTRIBUTION_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, lead_priority ASC NULLS FIRST)::INT AS rank,
       lead_priority AS priority, count(*)::BIGINT AS count
FROM stored_leads GROUP BY lead_priority
"""
FACET_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'sectors' AS facet, sector AS value FROM stored_leads WHERE sector IS NOT NULL
  UNION SELECT DISTINCT 'funding_rounds', funding_round FROM stored_leads WHERE funding_round IS NOT NULL
  UNION SELECT DISTINCT 'cities', city FROM stored_leads WHERE city IS NOT NULL
  UNION SELECT DISTINCT 'lead_priorities', lead_priority FROM stored_leads WHERE lead_priority IS NOT NULL)
SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value COLLATE "C")::INT AS position FROM v
"""
LEAD_COLUMNS_SQL = ", ".join(LEAD_COLUMNS)
FILTER_LEADS_SQL = f"""
SELECT {LEAD_COLUMNS_SQL} FROM stored_leads
WHERE sector = 'Fintech' AND lead_priority = 'High' AND lead_score >= 5
"""
RANKED_PAGE_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY lead_score DESC NULLS FIRST, date_published DESC NULLS FIRST, id)::BIGINT AS rank,
         {LEAD_COLUMNS_SQL}
  FROM stored_leads WHERE sector = 'Fintech' AND lead_priority = 'High' AND lead_score >= 5) WHERE rank <= 20
"""
PAGE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total, 1::INT AS page, 20::INT AS page_size,
       greatest(1, ceil(count(*) / 20.0))::BIGINT AS total_pages
FROM stored_leads WHERE sector = 'Fintech' AND lead_priority = 'High' AND lead_score >= 5
"""
LEAD_BY_ID_SQL = f"SELECT {LEAD_COLUMNS_SQL} FROM stored_leads WHERE id = '00000000-0000-4000-8000-000000000000'"
LEAD_REPORT_SQL = """
SELECT id, startup_name,
  CASE WHEN sector IS NULL OR sector = '' THEN 'Other' ELSE sector END AS sector,
  CASE WHEN funding_round IS NULL OR funding_round = '' THEN 'Undisclosed' ELSE funding_round END AS funding_round,
  CASE WHEN funding_amount_usd_mn IS NULL THEN '-' ELSE funding_amount_usd_mn::DECIMAL(38,2)::VARCHAR END
    AS amount_display,
  CASE WHEN investor_names IS NULL OR investor_names = '' THEN 'Unknown' ELSE investor_names END AS investor_names,
  CASE WHEN city IS NULL OR city = '' THEN 'Unknown' ELSE city END AS city,
  coalesce(strftime(date_published, '%Y-%m-%d'), '-') AS date_published,
  coalesce(lead_score, 0)::INT AS score_display,
  CASE WHEN coalesce(lead_score, 0) >= 7 THEN 'high' WHEN coalesce(lead_score, 0) >= 4 THEN 'medium' ELSE 'low' END
    AS score_band,
  CASE WHEN lead_priority IS NULL OR lead_priority = '' THEN 'Unknown' ELSE lead_priority END AS lead_priority,
  CASE WHEN lower(lead_priority) IN ('high', 'medium', 'low') THEN lower(lead_priority) ELSE 'unknown' END
    AS priority_band
FROM stored_leads
"""
TOP_LEADS_PER_SECTOR_SQL = """
SELECT sector, rank, id, startup_name, lead_score, date_published FROM (
  SELECT sector, row_number() OVER (PARTITION BY sector
           ORDER BY lead_score DESC NULLS FIRST, date_published DESC NULLS FIRST, id)::INT AS rank,
         id, startup_name, lead_score, date_published FROM stored_leads) WHERE rank <= 5
"""
FUNDING_BY_SECTOR_ROUND_SQL = """
SELECT CASE grouping(sector, funding_round) WHEN 0 THEN 'sector_round' WHEN 1 THEN 'sector' ELSE 'all' END AS level,
       sector, funding_round, count(*)::BIGINT AS leads, count(funding_amount_usd_mn)::BIGINT AS amount_known,
       coalesce(sum(funding_amount_usd_mn::DECIMAL(20,2)), 0)::DOUBLE AS total_funding_usd_mn
FROM stored_leads GROUP BY ROLLUP (sector, funding_round)
"""
WEEKLY_FUNDING_WINDOWS_SQL = """
SELECT date_trunc('week', date_published)::DATE AS week_start, count(*)::BIGINT AS leads,
       count(funding_amount_usd_mn)::BIGINT AS amount_known,
       coalesce(sum(funding_amount_usd_mn::DECIMAL(20,2)), 0)::DOUBLE AS total_funding_usd_mn
FROM stored_leads WHERE date_published IS NOT NULL GROUP BY 1
"""
REFRESH_RECENCY_SQL = """
SELECT id, days_since_funding AS old_days,
       coalesce(date_diff('day', date_published, DATE '2024-06-30'), 999)::INT AS days_since_funding,
       coalesce(date_diff('day', date_published, DATE '2024-06-30'), 999) <= 7 AS new_this_week
FROM stored_leads
"""
STALE_LEADS_SQL = """
SELECT * FROM (
  SELECT id, startup_name, date_published, days_since_funding AS old_days,
         coalesce(date_diff('day', date_published, DATE '2024-06-30'), 999)::INT AS new_days,
         coalesce(days_since_funding <= 7, false) AS was_new,
         coalesce(date_diff('day', date_published, DATE '2024-06-30'), 999) <= 7 AS is_new
  FROM stored_leads)
WHERE was_new <> is_new
"""
LATEST_FUNDING_TREND_SQL = """
SELECT position, date_published, total_funding FROM (
  SELECT row_number() OVER (ORDER BY date_published DESC NULLS LAST)::INT AS position, date_published,
         coalesce(sum(funding_amount_usd_mn::DECIMAL(20,2)), 0)::DOUBLE AS total_funding
  FROM stored_leads GROUP BY date_published) WHERE position <= 60
"""
SECTOR_WEEK_GROWTH_SQL = """
WITH w AS (SELECT sector, date_trunc('week', date_published)::DATE AS week_start, count(*)::BIGINT AS leads,
                  coalesce(sum(funding_amount_usd_mn::DECIMAL(20,2)), 0)::DOUBLE AS total_funding_usd_mn
           FROM stored_leads WHERE date_published IS NOT NULL GROUP BY 1, 2)
SELECT sector, week_start, leads, total_funding_usd_mn,
       total_funding_usd_mn - lag(total_funding_usd_mn) OVER (PARTITION BY sector ORDER BY week_start) AS change_usd_mn
FROM w
"""
