"""Dashboard requests set against what had been delivered when they were answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.operators.analytics import folded_name, small_dimension
from leadforge.operators.as_of import latest_as_of
from leadforge.session import checkpointed
from leadforge.tables import once_per_key

_STORY = ["ingest_seq", "landed_at", "startup_name", "funding_amount", "funding_round", "date_published"]


def story_at_request(requests: DataFrame, leads: DataFrame, raw: DataFrame, sources: DataFrame) -> DataFrame:
    """For each time a user opened a lead: how many raw records of its article had landed by
    then, and the last of them as it came in (null fields if there was none).

    Many stories share a listing page's URL. There, records count only if their name equals
    the lead's but for case and white space.
    """
    bases = small_dimension(sources.select(F.col("base_url").alias("article_url"), F.lit(True).alias("listing")).distinct())

    def keyed(df: DataFrame) -> DataFrame:
        name = F.when(F.col("listing"), folded_name(F.col("startup_name"))).otherwise("")
        return df.filter("article_url <> ''").join(bases, "article_url", "left").withColumn("name", name).drop("listing").filter("name is not null")

    opened = once_per_key(requests.filter("route = '/startups/:id'").select("request_id", "lead_id", "requested_at"), "request_id")
    lookups = opened.join(leads.select(F.col("id").alias("lead_id"), "article_url", "startup_name"), "lead_id").transform(checkpointed)
    asked = keyed(lookups).drop("startup_name")
    records = keyed(once_per_key(raw.select("article_url", *_STORY), "ingest_seq"))
    records = records.join(asked.select("article_url", "name").distinct(), ["article_url", "name"], "left_semi")
    found = latest_as_of(asked, records, ["article_url", "name"], "requested_at", "landed_at", "ingest_seq")
    seen = found.select("request_id", "latest", "known")
    columns = ["request_id", "lead_id", "requested_at"]
    return lookups.select(*columns).join(seen, "request_id", "left").select(
        *columns, F.coalesce("known", F.lit(0)).alias("landed"), *[F.col("latest")[c].alias(c) for c in _STORY]
    )


def crawl_spans(pages: DataFrame, records: DataFrame, tolerance_hours: int = 24) -> DataFrame:
    """``(run_id, started_at, ended_at, records)`` of each crawl that delivered records.

    A crawl lasts from its first fetched page to its last record that is not late, which is
    one landed over ``tolerance_hours`` after the crawl's first record.
    """
    fetched = pages.groupBy("run_id").agg(F.min("fetched_at").alias("started_at"))
    # Counts per landing time are all that is needed, and they can be combined early.
    landings = records.groupBy("run_id", "landed_at").agg(F.count("*").alias("n")).transform(checkpointed)
    firsts = landings.groupBy("run_id").agg(F.min("landed_at").alias("first_landed"), F.sum("n").alias("records"))
    in_time = F.col("landed_at") <= F.col("first_landed") + F.expr(f"INTERVAL {int(tolerance_hours)} HOURS")
    ends = landings.join(firsts, "run_id").filter(in_time).groupBy("run_id").agg(F.max("landed_at").alias("ended_at"), F.max("records").alias("records"))
    return fetched.join(ends, "run_id")


def requests_during_crawl(requests: DataFrame, pages: DataFrame, raw: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each request answered while a crawl was delivering, with the crawl's records that had
    landed by then and those still pending.

    Crawls are entered under every hour they touch, requests under their own hour, so the
    two meet in an ordinary join on the hour.
    """
    records = once_per_key(raw.select("ingest_seq", F.col("batch_id").alias("run_id"), "landed_at"), "ingest_seq").transform(checkpointed)
    asked = once_per_key(requests.select("request_id", "requested_at", "route"), "request_id")

    def bucket(time: str):
        return F.floor(F.unix_micros(F.col(time).cast("timestamp")) / (bucket_seconds * 1_000_000))

    spans = crawl_spans(pages, records).filter("started_at <= ended_at")
    spans = spans.withColumn("bucket", F.explode(F.sequence(bucket("started_at"), bucket("ended_at"))))
    met = asked.withColumn("bucket", bucket("requested_at")).join(spans, "bucket").filter("requested_at between started_at and ended_at")
    met = met.select("run_id", "request_id", "requested_at", "route", "records")
    found = latest_as_of(met, records, ["run_id"], "requested_at", "landed_at", "ingest_seq")
    return found.select(
        "request_id", "run_id", "requested_at", "route", F.col("known").alias("landed"), (F.col("records") - F.col("known")).alias("pending")
    )


# Expected-result SQL (DuckDB): every pair is compared.
STORY_AT_REQUEST_SQL = r"""
WITH q AS (SELECT DISTINCT request_id, lead_id, requested_at FROM api_requests WHERE route = '/startups/:id'),
l AS (SELECT q.*, s.article_url, s.startup_name AS lead_name FROM q JOIN stored_leads s ON q.lead_id = s.id),
r AS (SELECT DISTINCT ingest_seq, landed_at, startup_name, funding_amount, funding_round, date_published, article_url FROM raw_records
      WHERE article_url <> ''),
m AS (SELECT l.request_id, r.* FROM l JOIN r ON l.article_url = r.article_url AND r.landed_at <= l.requested_at
      WHERE l.article_url NOT IN (SELECT base_url FROM news_sources)
         OR lower(trim(regexp_replace(l.lead_name, '[\s\x{A0}]+', ' ', 'g'))) = lower(trim(regexp_replace(r.startup_name, '[\s\x{A0}]+', ' ', 'g')))),
k AS (SELECT *, count(*) OVER (PARTITION BY request_id) AS landed FROM m
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY landed_at DESC, ingest_seq DESC) = 1)
SELECT l.request_id, l.lead_id, l.requested_at, coalesce(k.landed, 0)::BIGINT AS landed, k.ingest_seq, k.landed_at, k.startup_name,
       k.funding_amount, k.funding_round, k.date_published FROM l LEFT JOIN k USING (request_id)"""
REQUESTS_DURING_CRAWL_SQL = """
WITH r AS (SELECT DISTINCT ingest_seq, batch_id AS run_id, landed_at FROM raw_records),
f AS (SELECT *, min(landed_at) OVER (PARTITION BY run_id) AS first_landed FROM r),
c AS (SELECT f.run_id, min(p.started_at) AS started_at, max(f.landed_at) FILTER (WHERE landed_at <= first_landed + INTERVAL 24 HOURS) AS ended_at
      FROM f JOIN (SELECT run_id, min(fetched_at) AS started_at FROM fetched_pages GROUP BY run_id) p USING (run_id) GROUP BY f.run_id),
q AS (SELECT DISTINCT request_id, requested_at, route FROM api_requests)
SELECT q.request_id, c.run_id, q.requested_at, q.route, count(*) FILTER (WHERE r.landed_at <= q.requested_at)::BIGINT AS landed,
       count(*) FILTER (WHERE r.landed_at > q.requested_at)::BIGINT AS pending
FROM q JOIN c ON q.requested_at BETWEEN c.started_at AND c.ended_at JOIN r USING (run_id) GROUP BY ALL"""
