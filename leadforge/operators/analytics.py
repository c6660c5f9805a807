"""Reports over leads, raw records, the archive and the request log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge import rules
from leadforge.functions.args import given_text, leading_integer
from leadforge.functions.investors import investor_list
from leadforge.functions.text import blank, collapse_ws
from leadforge.operators import clean
from leadforge.operators.components import connected_components
from leadforge.operators.lead_queries import rank_order
from leadforge.operators.ranking import rank_within_groups
from leadforge.session import checkpointed


def _exact_sum(col: str) -> Column:
    return F.coalesce(F.sum(F.col(col).cast("decimal(20,2)")), F.lit(0)).cast("double")


def small_dimension(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Broadcast a configuration table only after checking it is small; otherwise leave
    the join strategy to the planner."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


# ---- investors ---------------------------------------------------------------------------


def lead_investors(leads: DataFrame) -> DataFrame:
    """(id, amount, investor) once per investor named in a lead (split on commas)."""
    return leads.select(
        "id", "funding_amount_usd_mn", F.explode(investor_list(F.col("investor_names"))).alias("investor")
    )


def investor_leaderboard(leads: DataFrame) -> DataFrame:
    # lead ids are unique and each lead lists an investor once, so rows count distinct leads
    per_investor = lead_investors(leads).groupBy("investor").agg(
        F.count("*").alias("deals"), _exact_sum("funding_amount_usd_mn").alias("total_funding_usd_mn")
    )
    # The investor list grows with the data, so it is ranked with a distributed sort rather
    # than a single-partition window.
    ranked = rank_within_groups(
        per_investor.withColumn("_all", F.lit(0)), "_all", [F.col("deals").desc(), F.col("investor").asc()]
    )
    return ranked.select("investor", "deals", "total_funding_usd_mn", "rank")


def co_investor_pairs(leads: DataFrame) -> DataFrame:
    """Pairs of investors named in the same lead, with the number of such leads.

    A lead's pairs are built from its own sorted investor list (bounded by the list), so
    no join is needed.
    """
    names = F.array_sort(investor_list(F.col("investor_names")))
    per_lead = leads.select("id", names.alias("inv")).filter(F.size("inv") >= 2)
    n = F.size("inv")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.sequence(i + 1, n), lambda j: F.struct(F.element_at("inv", i).alias("a"), F.element_at("inv", j).alias("b"))
            ),
        )
    )
    exploded = per_lead.distinct().select(F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.a").alias("investor_a"), F.col("p.b").alias("investor_b")).agg(
        F.count("*").alias("leads")
    )


def approx_frequent_investors(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Investors named in at least ``min_share`` of raw records, with their record counts.

    Counts are exact: one aggregation with map-side combining over the whole table.
    """
    records = raw.select("ingest_seq", "investor_names").distinct()
    n = records.agg(F.count("*")).scalar()
    per = records.select(
        "ingest_seq", F.explode(investor_list(F.col("investor_names"), split_on_and=True, case_insensitive_and=True)).alias("investor")
    )
    counts = per.groupBy("investor").agg(F.count("*").alias("mentions"))
    return counts.filter(F.col("mentions") >= F.lit(min_share) * n)


# ---- approximate statistics ----------------------------------------------------------------


def approx_distinct_startups(leads: DataFrame, lg_k: int = 16) -> DataFrame:
    """Distinct startup names per sector from mergeable HLL sketches (exact below a few
    thousand names, about 0.4% error above)."""
    return leads.groupBy("sector").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("startup_name"), lg_k)).cast("bigint").alias("distinct_names"),
        F.count("*").alias("rows"),
    )


def approx_amount_quantiles(leads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of known amounts per sector (rank error 1/accuracy)."""
    q = F.percentile_approx("funding_amount_usd_mn", [0.5, 0.9], accuracy)
    agg = leads.groupBy("sector").agg(F.count("funding_amount_usd_mn").alias("amount_known"), q.alias("q"))
    return agg.select("sector", "amount_known", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# ---- consistency and feed health -----------------------------------------------------------


def archive_lead_gaps(archive: DataFrame, leads: DataFrame) -> DataFrame:
    a = archive.select("article_url").distinct().withColumn("in_archive", F.lit(True))
    b = leads.select("article_url").filter(F.col("article_url").isNotNull()).distinct().withColumn("in_leads", F.lit(True))
    both = a.join(b, "article_url", "full_outer")
    return both.select(
        "article_url",
        F.coalesce("in_archive", F.lit(False)).alias("in_archive"),
        F.coalesce("in_leads", F.lit(False)).alias("in_leads"),
    ).filter(F.col("in_archive") != F.col("in_leads"))


def data_quality_report(raw: DataFrame, sources: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per (batch, source): records and missing, fallback or unparsable fields."""
    fields = ["ingest_seq", "batch_id", "startup_name", "funding_amount", "date_published", "article_url", "source"]
    records = raw.select(*fields).distinct()
    bases = small_dimension(sources.select(F.col("base_url").alias("_base")).distinct())
    records = records.join(bases, records["article_url"] == bases["_base"], "left")
    records = records.withColumn("_date_raw", F.col("date_published"))
    records = clean.normalize_amounts(records).transform(lambda d: clean.normalize_dates(d, as_of))
    return records.groupBy("batch_id", "source").agg(
        F.count("*").alias("rows"),
        F.count_if(blank(F.col("startup_name"))).alias("missing_startup_name"),
        F.count_if(blank(F.col("funding_amount_raw"))).alias("missing_funding_amount"),
        F.count_if(blank(F.col("_date_raw"))).alias("missing_date_published"),
        F.count_if(blank(F.col("article_url"))).alias("missing_article_url"),
        F.count_if(F.col("_base").isNotNull()).alias("fallback_url"),
        F.count_if(F.col("funding_amount_usd_mn").isNull()).alias("amount_unparsed"),
        F.count_if(F.col("date_was_estimated")).alias("date_estimated"),
    )


def late_arrival_report(raw: DataFrame, tolerance_hours: int = 24) -> DataFrame:
    """Per batch: records, late records (landed over ``tolerance_hours`` after the batch's
    first record), first landing and the largest delay in whole seconds."""
    from leadforge.operators.skew import hot_keys, join_per_key

    rows = raw.select("ingest_seq", "batch_id", "landed_at").distinct()
    firsts = rows.groupBy("batch_id").agg(F.min("landed_at").alias("first_landed"), F.count("*").alias("_n"))
    firsts = firsts.transform(checkpointed)
    # a landing batch can hold a large share of the records: large batches join a broadcast
    joined = join_per_key(rows, firsts.drop("_n"), ["batch_id"], hot_keys(firsts, ["batch_id"], "_n"))
    limit = F.col("first_landed") + F.expr(f"INTERVAL {int(tolerance_hours)} HOURS")
    return joined.groupBy("batch_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("landed_at") > limit).alias("late_rows"),
        F.min("first_landed").alias("first_landed"),
        F.max(F.timestamp_diff("SECOND", F.col("first_landed"), F.col("landed_at"))).cast("bigint").alias("max_delay_seconds"),
    )


# ---- request log replay ----------------------------------------------------------------------


def lead_lookups(requests: DataFrame, leads: DataFrame) -> DataFrame:
    """Every logged single-lead lookup with whether the id exists and its company name."""
    from leadforge.operators.skew import hot_keys, join_per_key

    lookups = requests.filter(F.col("route") == "/startups/:id").select("request_id", "lead_id").distinct()
    names = leads.select(F.col("id").alias("lead_id"), F.col("startup_name"), F.lit(True).alias("found"))
    # one id may be asked for over and over; its lookups join a broadcast copy of its row
    per_id = lookups.filter(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(F.count("*").alias("_n"))
    per_id = per_id.transform(checkpointed)
    out = join_per_key(lookups, names, ["lead_id"], hot_keys(per_id, ["lead_id"], "_n"), "left")
    return out.select("request_id", "lead_id", F.coalesce("found", F.lit(False)).alias("found"), "startup_name")


_FILTER_COLS = ["sector", "funding_round", "city", "lead_priority"]


def parse_list_requests(requests: DataFrame) -> DataFrame:
    """Lead-list requests with typed arguments: text filters, min score, page and size."""
    reqs = requests.filter(F.col("route") == "/startups").select("request_id", *_FILTER_COLS, "min_score", "page", "page_size").distinct()
    page = F.greatest(F.lit(1.0), F.coalesce(leading_integer(F.col("page")), F.lit(1.0)))
    size = F.least(
        F.lit(float(rules.MAX_PAGE_SIZE)),
        F.greatest(F.lit(1.0), F.coalesce(leading_integer(F.col("page_size")), F.lit(float(rules.DEFAULT_PAGE_SIZE)))),
    )
    return reqs.select(
        "request_id",
        *[given_text(F.col(c)).alias(c) for c in _FILTER_COLS],
        leading_integer(F.col("min_score")).alias("min_score"),
        page.alias("page"),
        size.alias("page_size"),
    )


_BLOCK = rules.MAX_PAGE_SIZE


def answer_page_requests(requests: DataFrame, leads: DataFrame) -> DataFrame:
    """The leads on each logged list request's page, with their overall ranks.

    Each distinct filter is ranked once. A lead can match only filters whose given fields
    equal its own, so every lead is expanded to its (at most 16) wildcard patterns and
    equi-joined to the filters. Ranks are computed without gathering a filter's rows into
    one task, and pages are joined through 100-rank blocks so each request touches at
    most two blocks.
    """
    reqs = parse_list_requests(requests)
    spec_cols = _FILTER_COLS + ["min_score"]
    reqs = reqs.withColumn("spec", F.to_json(F.struct(*spec_cols)))
    specs = reqs.select("spec", *spec_cols).distinct()

    expanded = leads.select("id", "lead_score", "date_published", *_FILTER_COLS)
    for c in _FILTER_COLS:
        choices = F.when(F.col(c).isNull(), F.array(F.lit(None).cast("string"))).otherwise(
            F.array(F.lit(None).cast("string"), F.col(c))
        )
        expanded = expanded.withColumn(f"_w_{c}", F.explode(choices))
    cond = [expanded[f"_w_{c}"].eqNullSafe(specs[c]) for c in _FILTER_COLS]
    matched = expanded.join(specs, cond).filter(
        specs["min_score"].isNull() | F.coalesce(expanded["lead_score"] >= specs["min_score"], F.lit(False))
    )
    matched = matched.select("spec", expanded["id"], expanded["lead_score"], expanded["date_published"])
    ranked = rank_within_groups(matched, "spec", rank_order())
    ranked = ranked.select("spec", "rank", "id", F.floor((F.col("rank") - 1) / _BLOCK).cast("bigint").alias("block"))

    first_rank = (F.col("page") - 1) * F.col("page_size") + 1
    last_rank = F.col("page") * F.col("page_size")
    wanted = reqs.select(
        "request_id",
        "spec",
        first_rank.alias("_lo"),
        last_rank.alias("_hi"),
        F.explode(
            F.array_distinct(
                F.array(
                    F.floor((first_rank - 1) / _BLOCK).try_cast("bigint"),
                    F.floor((last_rank - 1) / _BLOCK).try_cast("bigint"),
                )
            )
        ).alias("block"),
    ).filter(F.col("block").isNotNull())
    hits = wanted.join(ranked, ["spec", "block"]).filter((F.col("rank") >= F.col("_lo")) & (F.col("rank") <= F.col("_hi")))
    return hits.select("request_id", "rank", "id")


def lead_engagement(requests: DataFrame, leads: DataFrame) -> DataFrame:
    """Per stored lead: how many list requests showed it, its best rank there, how often it was
    opened and when last."""
    shown = answer_page_requests(requests, leads).groupBy("id").agg(F.count("*").alias("shown"), F.min("rank").alias("best_rank"))
    lookups = requests.filter("route = '/startups/:id'").select("request_id", F.col("lead_id").alias("id"), "requested_at").distinct()
    opened = lookups.groupBy("id").agg(F.count("*").alias("opened"), F.max("requested_at").alias("last_opened_at"))
    found = leads.select("id", "lead_score", "lead_priority").join(shown, "id", "left").join(opened, "id", "left")
    return found.fillna(0, ["shown", "opened"]).select("id", "lead_score", "lead_priority", "shown", "best_rank", "opened", "last_opened_at")


# ---- entity groups -------------------------------------------------------------------------


def folded_name(name: Column) -> Column:
    return F.lower(collapse_ws(name))


def startup_entity_groups(raw: DataFrame, sources: DataFrame) -> DataFrame:
    """Connected components of raw records linked by a shared article URL (not a listing
    page) or an equal folded name (not a placeholder).

    Every record is linked to the first record with the same URL or name, so a key shared
    by many records gives one link for each of them, not one for each pair.
    """
    recs = raw.select("ingest_seq", "startup_name", "article_url").distinct()
    bases = small_dimension(sources.select(F.col("base_url").alias("_base")).distinct())
    url_keys = (
        recs.filter(F.col("article_url").isNotNull() & (F.col("article_url") != ""))
        .join(bases, F.col("article_url") == F.col("_base"), "left_anti")
        .select("ingest_seq", F.concat(F.lit("u:"), F.col("article_url")).alias("key"))
    )
    fname = folded_name(F.col("startup_name"))
    name_keys = (
        recs.select("ingest_seq", fname.alias("f"))
        .filter(F.col("f").isNotNull() & ~F.col("f").isin("", "unknown", "unknown startup"))
        .select("ingest_seq", F.concat(F.lit("n:"), F.col("f")).alias("key"))
    )
    from leadforge.operators.skew import hot_keys, join_per_key

    edges = url_keys.unionByName(name_keys)
    per_key = (
        edges.groupBy("key").agg(F.count("*").alias("_n"), F.min("ingest_seq").alias("first")).filter("_n > 1").transform(checkpointed)
    )
    links = join_per_key(edges, per_key.select("key", "first"), ["key"], hot_keys(per_key, ["key"], "_n"))
    labels = connected_components(links, "ingest_seq", "first").select(F.col("node").alias("ingest_seq"), F.col("component").alias("label"))
    all_recs = recs.select("ingest_seq").distinct().join(labels, "ingest_seq", "left")
    grouped = all_recs.select("ingest_seq", F.coalesce("label", "ingest_seq").alias("group_seq"))
    sizes = grouped.groupBy("group_seq").agg(F.count("*").alias("group_size")).transform(checkpointed)
    big_groups = hot_keys(sizes, ["group_seq"], "group_size")
    return join_per_key(grouped, sizes, ["group_seq"], big_groups).select("ingest_seq", "group_seq", "group_size")


# Expected-result SQL (DuckDB) for the reports that have an exact answer.
_TRIM = (
    r"regexp_replace({x}, '^[\t\n\x{{0B}}\x{{0C}}\r\x{{1C}}-\x{{20}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}"
    r"\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+|[\t\n\x{{0B}}\x{{0C}}\r\x{{1C}}-\x{{20}}\x{{85}}\x{{A0}}"
    r"\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+$', '', 'g')"
)
_LEAD_INVESTORS_SQL = f"""
li AS (SELECT DISTINCT id, funding_amount_usd_mn, inv AS investor FROM (
         SELECT id, funding_amount_usd_mn, {_TRIM.format(x="unnest(string_split(investor_names, ','))")} AS inv
         FROM stored_leads) WHERE inv <> '' AND inv <> 'Unknown')
"""
INVESTOR_LEADERBOARD_SQL = f"""WITH {_LEAD_INVESTORS_SQL}
SELECT investor, count(DISTINCT id)::BIGINT AS deals,
       coalesce(sum(funding_amount_usd_mn::DECIMAL(20,2)), 0)::DOUBLE AS total_funding_usd_mn,
       row_number() OVER (ORDER BY count(DISTINCT id) DESC, investor)::BIGINT AS rank
FROM li GROUP BY investor"""
CO_INVESTOR_PAIRS_SQL = f"""WITH {_LEAD_INVESTORS_SQL}
SELECT a.investor AS investor_a, b.investor AS investor_b, count(DISTINCT a.id)::BIGINT AS leads
FROM li a JOIN li b ON a.id = b.id AND a.investor < b.investor GROUP BY 1, 2"""
ARCHIVE_LEAD_GAPS_SQL = """
SELECT coalesce(a.article_url, l.article_url) AS article_url, a.article_url IS NOT NULL AS in_archive,
       l.article_url IS NOT NULL AS in_leads
FROM (SELECT DISTINCT article_url FROM archive_snapshot) a
FULL OUTER JOIN (SELECT DISTINCT article_url FROM stored_leads WHERE article_url IS NOT NULL) l
  ON a.article_url = l.article_url
WHERE a.article_url IS NULL OR l.article_url IS NULL"""
LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ingest_seq, batch_id, landed_at FROM raw_records),
f AS (SELECT *, min(landed_at) OVER (PARTITION BY batch_id) AS first_landed FROM r)
SELECT batch_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE landed_at > first_landed + INTERVAL 24 HOURS)::BIGINT AS late_rows,
       min(first_landed) AS first_landed,
       max((epoch_us(landed_at) - epoch_us(first_landed)) // 1000000)::BIGINT AS max_delay_seconds
FROM f GROUP BY batch_id"""
RESOLVE_LEAD_LOOKUPS_SQL = """
SELECT r.request_id, r.lead_id, l.id IS NOT NULL AS found, l.startup_name
FROM (SELECT DISTINCT request_id, lead_id FROM api_requests WHERE route = '/startups/:id') r
LEFT JOIN stored_leads l ON r.lead_id = l.id"""
APPROX_DISTINCT_STARTUPS_EXACT_SQL = """
SELECT sector, count(DISTINCT startup_name)::BIGINT AS distinct_names, count(*)::BIGINT AS rows
FROM stored_leads GROUP BY sector"""
ANSWER_PAGE_REQUESTS_SQL = """
WITH q AS (SELECT DISTINCT request_id, sector, funding_round, city, lead_priority, min_score, page, page_size
           FROM api_requests WHERE route = '/startups'),
p AS (SELECT request_id, nullif(sector, '') AS sector, nullif(funding_round, '') AS funding_round,
             nullif(city, '') AS city, nullif(lead_priority, '') AS lead_priority,
             TRY_CAST(nullif(regexp_extract(min_score, '^[\\t\\n\\x{0B}\\x{0C}\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}]*([+-]?[0-9]+)', 1), '') AS DOUBLE) AS ms,
             greatest(1, coalesce(TRY_CAST(nullif(regexp_extract(page, '^[\\t\\n\\x{0B}\\x{0C}\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}]*([+-]?[0-9]+)', 1), '') AS DOUBLE), 1)) AS pg,
             least(100, greatest(1, coalesce(TRY_CAST(nullif(regexp_extract(page_size, '^[\\t\\n\\x{0B}\\x{0C}\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}]*([+-]?[0-9]+)', 1), '') AS DOUBLE), 20))) AS sz
      FROM q),
m AS (SELECT p.request_id, p.pg, p.sz, l.id,
             row_number() OVER (PARTITION BY p.request_id ORDER BY l.lead_score DESC NULLS FIRST,
                                l.date_published DESC NULLS FIRST, l.id) AS rank
      FROM p JOIN stored_leads l
        ON (p.sector IS NULL OR l.sector = p.sector) AND (p.funding_round IS NULL OR l.funding_round = p.funding_round)
       AND (p.city IS NULL OR l.city = p.city) AND (p.lead_priority IS NULL OR l.lead_priority = p.lead_priority)
       AND (p.ms IS NULL OR l.lead_score >= p.ms))
SELECT request_id, rank::BIGINT AS rank, id FROM m WHERE rank > (pg - 1) * sz AND rank <= pg * sz"""
LEAD_ENGAGEMENT_SQL = f"""
WITH a AS ({ANSWER_PAGE_REQUESTS_SQL}),
s AS (SELECT id, count(*) AS shown, min(rank) AS best_rank FROM a GROUP BY id),
o AS (SELECT lead_id AS id, count(*) AS opened, max(requested_at) AS last_opened_at
      FROM (SELECT DISTINCT request_id, lead_id, requested_at FROM api_requests WHERE route = '/startups/:id') GROUP BY lead_id)
SELECT id, lead_score, lead_priority, coalesce(shown, 0) AS shown, best_rank, coalesce(opened, 0) AS opened, last_opened_at
FROM stored_leads LEFT JOIN s USING (id) LEFT JOIN o USING (id)"""
