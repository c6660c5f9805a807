"""Crawl runs: per-source page statistics, the primary/secondary source choice, the raw
records a run keeps, and the run summary.

Pages of a run and source are taken in page order up to and including the first blocked
page (403 or 429); later pages are ignored. The HTML of a page is parsed only once, and
only pages that can contribute records (status 200, before the block) are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadforge import rules
from leadforge.operators import extract, html_cards
from leadforge.session import checkpointed

_META = ["page_id", "run_id", "source", "base_url", "page_num", "status"]


def distinct_pages(pages: DataFrame, with_html: bool = False) -> DataFrame:
    """Fetch log rows once per ``page_id`` (shipped-twice rows are whole copies)."""
    cols = _META + (["html"] if with_html else [])
    return pages.select(*cols).distinct()


def counted_pages(pages: DataFrame) -> DataFrame:
    """Page metadata with ``counted``: the page lies at or before its run and source's
    first blocked page."""
    meta = distinct_pages(pages)
    blocked = F.col("status").isin(*rules.BLOCKED_STATUSES)
    first_block = F.min(F.when(blocked, F.col("page_num"))).over(Window.partitionBy("run_id", "source"))
    return meta.withColumn("_first_block", first_block).withColumn(
        "counted", F.col("_first_block").isNull() | (F.col("page_num") <= F.col("_first_block"))
    ).drop("_first_block")


def crawl_stats(pages: DataFrame) -> DataFrame:
    counted = counted_pages(pages).filter("counted")
    blocked = F.col("status").isin(*rules.BLOCKED_STATUSES)
    ok = F.col("status") == 200
    stats = counted.groupBy("run_id", "source").agg(
        F.count("*").alias("attempted"),
        F.count_if(ok).alias("successful"),
        F.count_if(blocked).alias("blocked"),
        F.count_if(~F.coalesce(ok | blocked, F.lit(False))).alias("failed"),
    )
    return stats.withColumn("failed_total", F.col("failed") + F.col("blocked"))


def source_roles(sources: DataFrame) -> tuple[str, str]:
    """(primary, secondary) source tags from the source configuration table."""
    named = sources.filter(F.col("role").isin("primary", "secondary")).groupBy("role").agg(F.max("source").alias("source"))
    roles = {r["role"]: r["source"] for r in named.collect()}
    return roles.get("primary"), roles.get("secondary")


def site_names(sources: DataFrame) -> list[str]:
    """All source tags; there is one for each configured site."""
    return sorted(r["source"] for r in sources.select("source").distinct().collect())


def page_cards(pages: DataFrame, sources: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Extracted fields of every card of every status-200 page (once per page): page id,
    card number and the given ``columns``, or all fields.

    Pages are parsed where they are read, so page HTML is never shuffled; pages shipped
    twice are whole copies and give equal card rows, which are de-duplicated after the
    extraction, so only the columns asked for are shuffled. The page's run, source, base URL and number ride along through the parse.
    """
    good = pages.filter((F.col("status") == 200) & F.col("html").isNotNull()).select(
        "page_id", "html", "run_id", "source", "base_url", "page_num"
    )
    parallelism = good.sparkSession.sparkContext.defaultParallelism
    if good.rdd.getNumPartitions() < parallelism:
        # a small input read as few splits: spread it so pages parse on every core
        good = good.repartition(parallelism)
    cards = html_cards.split_cards(good, keep=("run_id", "source", "base_url", "page_num"))
    fields = extract.extract_fields(cards, site_names(sources))
    return (fields if columns is None else fields.select("page_id", "card_pos", *columns)).distinct()


def usable_records(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Raw records of status-200 pages before their source's first block, with run_id.

    The parsed records are checkpointed once: every caller uses them more than once, and
    parsing is the most expensive step of the crawl jobs.
    """
    fields = page_cards(pages, sources, (*extract.RECORD_FIELDS, "run_id"))
    counted = counted_pages(pages).filter("counted").select("page_id")
    usable = fields.join(counted, "page_id", "left_semi")
    return extract.records(usable, keep=("run_id",)).transform(checkpointed)


def source_fallback(pages: DataFrame, sources: DataFrame, recs: DataFrame | None = None) -> DataFrame:
    """Per run: primary record count and block, and the chosen source."""
    primary, secondary = source_roles(sources)
    recs = usable_records(pages, sources) if recs is None else recs
    stats = crawl_stats(pages)
    runs = distinct_pages(pages).select("run_id").distinct()
    prim_records = recs.filter(F.col("source") == primary).groupBy("run_id").agg(F.count("*").alias("primary_records"))
    prim_blocked = stats.filter(F.col("source") == primary).select("run_id", (F.col("blocked") > 0).alias("primary_blocked"))
    out = runs.join(prim_records, "run_id", "left").join(prim_blocked, "run_id", "left")
    n = F.coalesce(F.col("primary_records"), F.lit(0)).cast("bigint")
    blocked = F.coalesce(F.col("primary_blocked"), F.lit(False))
    chosen = F.when(blocked | (n < rules.MIN_PRIMARY_RECORDS), F.lit(secondary)).otherwise(F.lit(primary))
    return out.select("run_id", n.alias("primary_records"), blocked.alias("primary_blocked"), chosen.alias("chosen_source"))


def run_records(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """The records each run keeps: those of its chosen source's usable pages."""
    recs = usable_records(pages, sources)
    chosen = source_fallback(pages, sources, recs).select("run_id", F.col("chosen_source").alias("source"))
    kept = recs.join(chosen, ["run_id", "source"], "left_semi")
    return kept.select(
        "run_id", "page_id", "card_pos", "startup_name", "funding_amount", "funding_round", "sector",
        "investor_names", "city", "date_published", "article_url", "source",
    )


def run_summary(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Per run: source used, pages attempted, succeeded and failed over the sources crawled
    (the primary, plus the secondary when used) and records kept."""
    primary, _secondary = source_roles(sources)
    recs = usable_records(pages, sources)
    choice = source_fallback(pages, sources, recs).select("run_id", F.col("chosen_source").alias("used_source"))
    stats = crawl_stats(pages).join(choice, "run_id")
    crawled = stats.filter((F.col("source") == primary) | (F.col("source") == F.col("used_source")))
    sums = crawled.groupBy("run_id").agg(
        F.sum("attempted").alias("pages_attempted"),
        F.sum("successful").alias("pages_successful"),
        F.sum("failed_total").alias("pages_failed"),
    )
    kept = recs.join(choice, "run_id").filter(F.col("source") == F.col("used_source")).groupBy("run_id").agg(
        F.count("*").alias("records")
    )
    out = choice.join(sums, "run_id", "left").join(kept, "run_id", "left")
    return out.select(
        "run_id",
        "used_source",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["pages_attempted", "pages_successful", "pages_failed", "records"]],
    )


# Expected-result SQL (DuckDB) over a view named fetched_pages.
CRAWL_STATS_SQL = """
WITH p AS (SELECT DISTINCT page_id, run_id, source, page_num, status FROM fetched_pages),
b AS (SELECT *, min(CASE WHEN status IN (403, 429) THEN page_num END) OVER (PARTITION BY run_id, source) AS fb FROM p),
c AS (SELECT * FROM b WHERE fb IS NULL OR page_num <= fb)
SELECT run_id, source, count(*)::BIGINT AS attempted,
       count(*) FILTER (WHERE status = 200)::BIGINT AS successful,
       count(*) FILTER (WHERE status IN (403, 429))::BIGINT AS blocked,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN (200, 403, 429))::BIGINT AS failed,
       (count(*) FILTER (WHERE status IS NULL OR status NOT IN (200, 403, 429))
        + count(*) FILTER (WHERE status IN (403, 429)))::BIGINT AS failed_total
FROM c GROUP BY run_id, source"""
