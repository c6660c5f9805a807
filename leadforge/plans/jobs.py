"""Jobs over a folder of input tables, one per report or pipeline step.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that write (snapshots,
models, lead tables) write under a fresh folder below ``spark.checkpoint.dir``.
Parameters a job needs beyond the tables are the module defaults below.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge import rules
from leadforge.operators import clean, lead_queries as lq
from leadforge.session import checkpointed
from leadforge.tables import read_table

AS_OF = rules.DEFAULT_AS_OF
# Run timestamp stamped on cleaned leads and archive writes by these jobs.
RUN_TS = _dt.datetime(2024, 6, 30, 0, 0, 0)
# Default list request of the dashboard jobs.
DEFAULT_FILTERS = {"sector": "Fintech", "lead_priority": "High", "min_score": 5}
DEFAULT_LEAD_ID = "00000000-0000-4000-8000-000000000000"


def _leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_leads")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_records")


def _normalized(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The raw records once each; of the raw columns only ``columns`` (by default all) are read."""
    return clean.distinct_records(_raw(spark, tables_dir), *([columns] if columns else []))


# ---- cleaning ---------------------------------------------------------------------------


def normalize_amounts_job(spark, tables_dir):
    df = _normalized(spark, tables_dir, "funding_amount").transform(clean.normalize_amounts)
    return df.select("ingest_seq", "funding_amount_raw", "funding_amount_usd_mn")


def normalize_dates_job(spark, tables_dir):
    df = clean.normalize_dates(_normalized(spark, tables_dir, "date_published"), AS_OF)
    return df.select("ingest_seq", "date_published", "date_was_estimated")


def normalize_sectors_job(spark, tables_dir):
    return _normalized(spark, tables_dir, "sector").transform(clean.normalize_sectors).select("ingest_seq", "sector")


def normalize_cities_job(spark, tables_dir):
    return _normalized(spark, tables_dir, "city").transform(clean.normalize_cities).select("ingest_seq", "city")


def fill_missing_job(spark, tables_dir):
    from leadforge.schemas import RAW_FIELDS

    return _normalized(spark, tables_dir).transform(clean.fill_missing).select("ingest_seq", *RAW_FIELDS)


def _kept(spark, tables_dir, *columns):
    return clean.clean_records(_normalized(spark, tables_dir, *columns), AS_OF, RUN_TS)


def deduplicate_job(spark, tables_dir):
    return _kept(spark, tables_dir, "startup_name", "date_published").select("ingest_seq", "startup_name", "date_published")


def add_features_job(spark, tables_dir):
    return _kept(spark, tables_dir, "startup_name", "date_published").select(
        "ingest_seq", "days_since_funding", "scraped_at", "lead_score", "lead_priority"
    )


def assign_ids_job(spark, tables_dir):
    return _kept(spark, tables_dir, "startup_name", "date_published", "article_url").select("ingest_seq", "id")


def raw_to_clean_leads_job(spark, tables_dir):
    """Clean the raw records, write the lead file and print the cleaning counts; the result
    is the cleaned leads. Without any raw record the job fails."""
    from leadforge.session import work_path
    from leadforge.sources import leads_csv
    from leadforge.sources.raw_json import EmptyInputError

    raw = _raw(spark, tables_dir)
    if raw.isEmpty():
        raise EmptyInputError("no raw records to clean")
    leads = clean.clean_leads(raw, AS_OF, RUN_TS).transform(checkpointed)
    leads_csv.write_leads_csv(leads, work_path(spark, "cleaned_leads"))
    _report("cleaning", clean.summary_of(leads, raw.select("ingest_seq").distinct().count()))
    return leads


def _report(title: str, counts: DataFrame) -> None:
    """Print a job's counts, which are a few rows, for whoever runs it."""
    for row in counts.collect():
        print(f"{title}: " + ", ".join(f"{name} {value}" for name, value in row.asDict().items()))


def cleaning_summary_job(spark, tables_dir):
    return clean.cleaning_summary(_raw(spark, tables_dir), AS_OF)


def duplicate_audit_job(spark, tables_dir):
    return clean.duplicate_audit(_raw(spark, tables_dir), AS_OF)


# ---- lead table queries -----------------------------------------------------------------


def filter_leads_job(spark, tables_dir):
    return lq.filter_leads(_leads(spark, tables_dir), **DEFAULT_FILTERS)


def ranked_page_job(spark, tables_dir):
    return lq.ranked_page(_leads(spark, tables_dir), 1, 20, **DEFAULT_FILTERS)


def page_summary_job(spark, tables_dir):
    return lq.page_summary(_leads(spark, tables_dir), 1, 20, **DEFAULT_FILTERS)


def lead_by_id_job(spark, tables_dir):
    return lq.lead_by_id(_leads(spark, tables_dir), DEFAULT_LEAD_ID)


def total_startups_job(spark, tables_dir):
    return lq.total_startups(_leads(spark, tables_dir))


def total_funding_job(spark, tables_dir):
    return lq.total_funding(_leads(spark, tables_dir))


def avg_lead_score_job(spark, tables_dir):
    return lq.avg_lead_score(_leads(spark, tables_dir))


def new_this_week_job(spark, tables_dir):
    return lq.new_this_week(_leads(spark, tables_dir))


def top_sectors_job(spark, tables_dir):
    return lq.top_sectors(_leads(spark, tables_dir))


def top_cities_job(spark, tables_dir):
    return lq.top_cities(_leads(spark, tables_dir))


def funding_trend_job(spark, tables_dir):
    return lq.funding_trend(_leads(spark, tables_dir))


def priority_distribution_job(spark, tables_dir):
    return lq.priority_distribution(_leads(spark, tables_dir))


def facet_values_job(spark, tables_dir):
    return lq.facet_values(_leads(spark, tables_dir))


def lead_report_job(spark, tables_dir):
    return lq.lead_report(_leads(spark, tables_dir))


def dashboard_stats_job(spark, tables_dir):
    return lq.dashboard_stats(_leads(spark, tables_dir))


def latest_funding_trend_job(spark, tables_dir):
    return lq.funding_trend(_leads(spark, tables_dir), latest=True)


def sector_week_growth_job(spark, tables_dir):
    return lq.sector_week_growth(_leads(spark, tables_dir))


def top_leads_per_sector_job(spark, tables_dir):
    return lq.top_leads_per_sector(_leads(spark, tables_dir))


def funding_by_sector_round_job(spark, tables_dir):
    return lq.funding_by_sector_round(_leads(spark, tables_dir))


def weekly_funding_windows_job(spark, tables_dir):
    return lq.weekly_funding_windows(_leads(spark, tables_dir))


# ---- loading ----------------------------------------------------------------------------


def _batch(spark, tables_dir, *columns):
    """raw_records cleaned as one batch: ``ingest_seq`` for load order and the lead ``columns`` (by default all).

    The load jobs read the batch in several branches (first row per URL, anti joins,
    constraint checks), so it is materialized once instead of being cleaned per branch.
    """
    from leadforge.schemas import LEAD_COLUMNS

    return _kept(spark, tables_dir).select("ingest_seq", *(columns or LEAD_COLUMNS)).transform(checkpointed)


def insert_if_absent_job(spark, tables_dir):
    from leadforge.operators import load
    from leadforge.session import work_path

    path = work_path(spark, "lead_table")
    return load.load_leads(spark, _batch(spark, tables_dir), _leads(spark, tables_dir), path, "batch", check=False)


def load_counts_job(spark, tables_dir):
    from leadforge.operators import load

    return load.load_counts(_batch(spark, tables_dir, "id", "article_url"), _leads(spark, tables_dir))


def load_reconciliation_job(spark, tables_dir):
    from leadforge.operators import load

    return load.load_reconciliation(_batch(spark, tables_dir, "id", "article_url", *load.COMPARED), _leads(spark, tables_dir))


def check_constraints_job(spark, tables_dir):
    from leadforge.operators import load

    batch = _batch(spark, tables_dir, *load.CHECKED).select(*load.CHECKED)
    rows = _leads(spark, tables_dir).select(*load.CHECKED).unionByName(batch)
    return load.check_constraints(rows)


def load_leads_store_job(spark, tables_dir):
    """Clean the raw batch, write and re-read it as a CSV lead file, coerce types, check
    constraints and load it; prints the load counts and returns the inserted rows."""
    from leadforge.operators import load
    from leadforge.session import work_path
    from leadforge.sources import leads_csv

    root = work_path(spark, "load_leads_store")
    batch = _batch(spark, tables_dir)
    leads_csv.write_leads_csv(batch, f"{root}/cleaned_csv")
    text = leads_csv.read_leads_csv(spark, f"{root}/cleaned_csv")
    typed = load.coerce_types(text, RUN_TS)
    order = batch.select("id", "ingest_seq")
    typed = typed.join(order, "id")
    inserted = load.load_leads(spark, typed, _leads(spark, tables_dir), f"{root}/lead_table", "csv_batch")
    _report("load", inserted.agg(F.count("*").alias("inserted"), (F.lit(batch.count()) - F.count("*")).alias("skipped")))
    return inserted


def write_leads_csv_job(spark, tables_dir):
    from leadforge.session import work_path
    from leadforge.sources import leads_csv

    path = work_path(spark, "leads_csv")
    leads_csv.write_leads_csv(_leads(spark, tables_dir), path)
    leads_csv.write_leads_csv(_leads(spark, tables_dir), path)
    return leads_csv.read_leads_csv(spark, path)


def read_leads_csv_job(spark, tables_dir):
    from leadforge.session import work_path
    from leadforge.sources import leads_csv

    path = work_path(spark, "leads_csv")
    leads_csv.write_leads_csv(_leads(spark, tables_dir), path)
    return leads_csv.read_leads_csv(spark, path)


def write_raw_json_job(spark, tables_dir):
    from leadforge.schemas import RAW_SCHEMA
    from leadforge.session import work_path
    from leadforge.sources import raw_json

    path = work_path(spark, "raw_snapshot")
    records = _normalized(spark, tables_dir)
    raw_json.write_raw_json(records, path)
    raw_json.write_raw_json(records, path)
    return raw_json.read_raw_json(spark, path, arrays=False).select(*RAW_SCHEMA.fieldNames())


def lead_table_io_job(spark, tables_dir):
    from leadforge.session import work_path
    from leadforge.sources import lead_table

    path = work_path(spark, "lead_table")
    lead_table.create_lead_table(spark, path)
    lead_table.create_lead_table(spark, path)
    lead_table.append_leads(_leads(spark, tables_dir), path, "initial")
    return lead_table.scan_leads(spark, path)


def export_leads_csv_job(spark, tables_dir):
    """The export lines of the default ranked page, also written as startup_funding_<date>.csv."""
    from leadforge.session import work_path
    from leadforge.sources import leads_csv

    page = lq.ranked_page(_leads(spark, tables_dir), 1, 20, **DEFAULT_FILTERS)
    lines = leads_csv.export_lines(page)
    leads_csv.write_export(lines, work_path(spark, "export"), _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d"))
    return lines


# ---- raw archive ------------------------------------------------------------------------


def conform_schema_job(spark, tables_dir):
    from leadforge.operators import archive

    return archive.conform_documents(read_table(spark, tables_dir, "raw_docs"))


def upsert_raw_archive_job(spark, tables_dir):
    """Merge raw_docs into the archive and write the new snapshot (the input stays as is)."""
    from leadforge.operators import archive
    from leadforge.session import work_path

    docs = read_table(spark, tables_dir, "raw_docs")
    merged = archive.upsert_archive(docs, read_table(spark, tables_dir, "archive_snapshot"), RUN_TS)
    path = work_path(spark, "archive_snapshot")
    merged.write.mode("errorifexists").parquet(path)
    _report("archive", archive.processed_count(docs))
    return spark.read.parquet(path)


# ---- reports --------------------------------------------------------------------------------


def investor_leaderboard_job(spark, tables_dir):
    from leadforge.operators import analytics

    return analytics.investor_leaderboard(_leads(spark, tables_dir))


def co_investor_pairs_job(spark, tables_dir):
    from leadforge.operators import analytics

    return analytics.co_investor_pairs(_leads(spark, tables_dir))


def approx_frequent_investors_job(spark, tables_dir):
    from leadforge.operators import analytics

    return analytics.approx_frequent_investors(_raw(spark, tables_dir))


def approx_distinct_startups_job(spark, tables_dir):
    from leadforge.operators import analytics

    return analytics.approx_distinct_startups(_leads(spark, tables_dir))


def approx_amount_quantiles_job(spark, tables_dir):
    from leadforge.operators import analytics

    return analytics.approx_amount_quantiles(_leads(spark, tables_dir))


def archive_lead_gaps_job(spark, tables_dir):
    from leadforge.operators import analytics

    return analytics.archive_lead_gaps(read_table(spark, tables_dir, "archive_snapshot"), _leads(spark, tables_dir))


def data_quality_report_job(spark, tables_dir):
    from leadforge.operators import analytics

    return analytics.data_quality_report(_raw(spark, tables_dir), read_table(spark, tables_dir, "news_sources"), AS_OF)


def late_arrival_report_job(spark, tables_dir):
    from leadforge.operators import analytics

    return analytics.late_arrival_report(_raw(spark, tables_dir))


def resolve_lead_lookups_job(spark, tables_dir):
    from leadforge.operators import analytics

    return analytics.lead_lookups(read_table(spark, tables_dir, "api_requests"), _leads(spark, tables_dir))


def answer_page_requests_job(spark, tables_dir):
    from leadforge.operators import analytics

    return analytics.answer_page_requests(read_table(spark, tables_dir, "api_requests"), _leads(spark, tables_dir))


def startup_entity_groups_job(spark, tables_dir):
    from leadforge.operators import analytics

    return analytics.startup_entity_groups(_raw(spark, tables_dir), read_table(spark, tables_dir, "news_sources"))


def investor_influence_job(spark, tables_dir):
    from leadforge.operators import influence

    return influence.investor_influence(_leads(spark, tables_dir))


def search_leads_job(spark, tables_dir):
    """The 20 leads that fit each archived headline best."""
    from leadforge.operators import lead_search

    headlines = read_table(spark, tables_dir, "archive_snapshot").select(F.col("startup_name").alias("search"))
    return lead_search.search_leads(headlines, _leads(spark, tables_dir))


def story_at_request_job(spark, tables_dir):
    from leadforge.operators import request_times

    requests, sources = read_table(spark, tables_dir, "api_requests"), read_table(spark, tables_dir, "news_sources")
    return request_times.story_at_request(requests, _leads(spark, tables_dir), _raw(spark, tables_dir), sources)


def requests_during_crawl_job(spark, tables_dir):
    from leadforge.operators import request_times

    requests, pages = read_table(spark, tables_dir, "api_requests"), read_table(spark, tables_dir, "fetched_pages")
    return request_times.requests_during_crawl(requests, pages, _raw(spark, tables_dir))


def feature_drift_job(spark, tables_dir):
    from leadforge.operators import drift

    return drift.feature_drift(_leads(spark, tables_dir), _kept(spark, tables_dir))


def rebuild_leads_job(spark, tables_dir):
    """Clean the whole archive anew, merge it into the stored leads and write the rebuilt lead
    table; prints how many leads were refreshed, added and kept."""
    from leadforge.operators import rebuild
    from leadforge.session import work_path

    archive, sources = read_table(spark, tables_dir, "archive_snapshot"), read_table(spark, tables_dir, "news_sources")
    rebuilt = rebuild.archive_leads(archive, sources, AS_OF, RUN_TS)
    path = work_path(spark, "leads_rebuilt")
    rebuild.merge_rebuilt(_leads(spark, tables_dir), rebuilt).write.mode("errorifexists").parquet(path)
    merged = spark.read.parquet(path)
    _report("rebuild", merged.agg(*[F.count_if(F.col("change") == c).alias(c) for c in ("refreshed", "added", "kept")]))
    return merged


def company_accounts_job(spark, tables_dir):
    """One account per company, written as JSON lines for import into a CRM."""
    from leadforge.operators import accounts
    from leadforge.session import work_path

    path = work_path(spark, "company_accounts")
    found = accounts.company_accounts(_leads(spark, tables_dir)).transform(checkpointed)
    found.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return found


def investor_follow_ons_job(spark, tables_dir):
    from leadforge.operators import accounts

    return accounts.investor_follow_ons(_leads(spark, tables_dir))


def funding_events_job(spark, tables_dir):
    from leadforge.operators import accounts

    return accounts.funding_events(_leads(spark, tables_dir))


def story_history_job(spark, tables_dir):
    from leadforge.operators import story_history

    return story_history.story_history(_raw(spark, tables_dir), read_table(spark, tables_dir, "news_sources"))


def lead_engagement_job(spark, tables_dir):
    from leadforge.operators import analytics

    return analytics.lead_engagement(read_table(spark, tables_dir, "api_requests"), _leads(spark, tables_dir))


def refresh_recency_job(spark, tables_dir):
    """Write the refreshed lead table snapshot and report the recency change per lead."""
    from leadforge.session import work_path

    leads = _leads(spark, tables_dir)
    lq.refresh_recency(leads, AS_OF).write.mode("errorifexists").parquet(work_path(spark, "leads_refreshed"))
    return lq.recency_changes(leads, AS_OF)


def stale_lead_report_job(spark, tables_dir):
    return lq.stale_leads(_leads(spark, tables_dir), AS_OF)


# ---- pages and crawl runs -----------------------------------------------------------------


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "fetched_pages")


def _sources(spark, tables_dir):
    return read_table(spark, tables_dir, "news_sources")


def _fields(spark, tables_dir, *columns):
    """Page id, card number and the given fields of every card."""
    from leadforge.operators import crawl

    return crawl.page_cards(_pages(spark, tables_dir), _sources(spark, tables_dir), columns)


def split_cards_job(spark, tables_dir):
    return _fields(spark, tables_dir, "tag")


def card_text_job(spark, tables_dir):
    return _fields(spark, tables_dir, "card_text")


def extract_name_job(spark, tables_dir):
    return _fields(spark, tables_dir, "name_raw")


def normalize_name_job(spark, tables_dir):
    return _fields(spark, tables_dir, "_name").withColumnRenamed("_name", "startup_name")


def extract_amount_job(spark, tables_dir):
    return _fields(spark, tables_dir, "_amount").withColumnRenamed("_amount", "funding_amount")


def extract_round_job(spark, tables_dir):
    return _fields(spark, tables_dir, "_round").withColumnRenamed("_round", "funding_round")


def extract_sector_job(spark, tables_dir):
    return _fields(spark, tables_dir, "_sector").withColumnRenamed("_sector", "sector")


def extract_investors_job(spark, tables_dir):
    return _fields(spark, tables_dir, "_investors").withColumnRenamed("_investors", "investor_names")


def extract_city_job(spark, tables_dir):
    return _fields(spark, tables_dir, "_city").withColumnRenamed("_city", "city")


def extract_date_job(spark, tables_dir):
    return _fields(spark, tables_dir, "_date").withColumnRenamed("_date", "date_published")


def resolve_url_job(spark, tables_dir):
    return _fields(spark, tables_dir, "_url").withColumnRenamed("_url", "article_url")


def extract_records_job(spark, tables_dir):
    from leadforge.operators import extract

    return extract.records(_fields(spark, tables_dir, *extract.RECORD_FIELDS))


def crawl_stats_job(spark, tables_dir):
    from leadforge.operators import crawl

    return crawl.crawl_stats(_pages(spark, tables_dir))


def source_fallback_job(spark, tables_dir):
    from leadforge.operators import crawl

    return crawl.source_fallback(_pages(spark, tables_dir), _sources(spark, tables_dir))


def run_summary_job(spark, tables_dir):
    from leadforge.operators import crawl

    return crawl.run_summary(_pages(spark, tables_dir), _sources(spark, tables_dir))


def pages_to_raw_records_job(spark, tables_dir):
    """Records each crawl run keeps, written as the raw JSON snapshot (crawl statistics are
    written beside it); returns the snapshot's records."""
    from leadforge.operators import crawl
    from leadforge.session import work_path
    root = work_path(spark, "crawl")
    recs = crawl.run_records(_pages(spark, tables_dir), _sources(spark, tables_dir))
    recs.write.mode("errorifexists").option("ignoreNullFields", False).json(f"{root}/raw_snapshot")
    crawl.crawl_stats(_pages(spark, tables_dir)).write.mode("errorifexists").parquet(f"{root}/crawl_stats")
    return spark.read.schema(recs.schema).json(f"{root}/raw_snapshot")


# ---- lead model -----------------------------------------------------------------------------


def _labelled(spark, tables_dir):
    from leadforge.operators import model

    return model.with_rule_labels(_leads(spark, tables_dir))


def rule_labels_job(spark, tables_dir):
    return _labelled(spark, tables_dir).select("id", "points", "label")


def prepare_features_job(spark, tables_dir):
    from leadforge.operators import model

    leads = _leads(spark, tables_dir)
    feats = model.fit_features(leads)
    return model.features_long(leads, feats, model.feature_names(feats))


def train_test_split_job(spark, tables_dir):
    from leadforge.operators import model

    return model.train_test_split(_labelled(spark, tables_dir)).select("id", "label", "holdout")


def class_weights_job(spark, tables_dir):
    from leadforge.operators import model

    return model.class_weights(_labelled(spark, tables_dir))


def train_lead_model(spark, tables_dir, bundle_path: str | None = None):
    """Train on stored_leads: labels, split, weights, forest; save the bundle.
    Returns (model, split rows, predictions)."""
    from leadforge.operators import model
    from leadforge.session import work_path

    leads = _leads(spark, tables_dir)
    split = model.train_test_split(model.with_rule_labels(leads)).transform(checkpointed)
    lead_model = model.train(split, leads)
    lead_model.save(bundle_path or work_path(spark, "lead_model"))
    pred = lead_model.predict(split)
    return lead_model, split, pred


def train_lead_model_job(spark, tables_dir):
    """Train the lead model; prints its report on the holdout rows and the top ten features."""
    from leadforge.operators import model

    lead_model, _split, pred = train_lead_model(spark, tables_dir)
    _report("holdout", model.classification_report(pred.filter("holdout")))
    for name, share in sorted(lead_model.feature_importances(), key=lambda t: (-t[1], t[0]))[:10]:
        print(f"importance: {name} {share:.4f}")
    return pred.select("id", "label", "holdout", "predicted", "p_high")


def classification_report_job(spark, tables_dir):
    from leadforge.operators import model

    _model, _split, pred = train_lead_model(spark, tables_dir)
    return model.classification_report(pred.filter("holdout"))


def feature_importances_job(spark, tables_dir):
    lead_model, _split, _pred = train_lead_model(spark, tables_dir)
    ranked = sorted(lead_model.feature_importances(), key=lambda t: (-t[1], t[0]))[:10]
    rows = [(i + 1, n, float(v)) for i, (n, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def model_persistence_job(spark, tables_dir):
    from leadforge.operators import model
    from leadforge.session import work_path

    path = work_path(spark, "lead_model")
    lead_model, _split, _pred = train_lead_model(spark, tables_dir, path)
    lead_model.save(path)
    loaded = model.LeadModel.load(path)
    leads = _leads(spark, tables_dir).select("id", "funding_amount_usd_mn", "days_since_funding", "sector", "funding_round")
    a = loaded.predict(leads).select("id", "predicted", "p_high")
    b = lead_model.predict(leads).select("id", F.col("predicted").alias("_p"), F.col("p_high").alias("_h"))
    return a.join(b, "id").select(
        "id", "predicted", "p_high", ((F.col("predicted") == F.col("_p")) & (F.col("p_high") == F.col("_h"))).alias("same")
    )


def _cleaned_batch_features(spark, tables_dir):
    from leadforge.schemas import LEAD_COLUMNS

    return _kept(spark, tables_dir).select(*LEAD_COLUMNS)


def align_features_job(spark, tables_dir):
    from leadforge.operators import model

    feats = model.fit_features(_leads(spark, tables_dir))
    return model.features_long(_cleaned_batch_features(spark, tables_dir), feats, model.feature_names(feats))


def score_leads_job(spark, tables_dir):
    from leadforge.operators import model

    lead_model, _split, _pred = train_lead_model(spark, tables_dir)
    scored = model.score(lead_model, _cleaned_batch_features(spark, tables_dir))
    return scored.select("id", "lead_priority", "p_high", "lead_score")


def model_rule_agreement_job(spark, tables_dir):
    from leadforge.operators import model

    lead_model, _split, _pred = train_lead_model(spark, tables_dir)
    pred = lead_model.predict(model.with_rule_labels(_leads(spark, tables_dir)))
    counts = pred.groupBy("label", "predicted").agg(F.count("*").alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.select("label", "predicted", "rows", (F.col("rows") / total).cast("double").alias("share"))


def rescore_stored_leads_job(spark, tables_dir):
    """Score every stored lead with the saved model and write a new lead table snapshot."""
    from leadforge.operators import model
    from leadforge.schemas import LEAD_COLUMNS
    from leadforge.session import work_path

    bundle = work_path(spark, "lead_model")
    train_lead_model(spark, tables_dir, bundle)
    loaded = model.LeadModel.load(bundle)
    scored = model.score(loaded, _leads(spark, tables_dir)).select(*LEAD_COLUMNS)
    path = work_path(spark, "leads_rescored")
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def retrain_on_feedback_job(spark, tables_dir):
    """Retrain the lead model on marks for a few leads and rescore all; saves the last model.

    The lead table holds no marks. Stand-in users call a lead good if it raised 5 million
    dollars or more or belongs to one of three sectors.
    """
    from leadforge.operators import feedback
    from leadforge.session import work_path

    amount = F.coalesce(F.nanvl(F.col("funding_amount_usd_mn"), F.lit(0.0)), F.lit(0.0))
    good = (amount >= 5) | F.coalesce(F.col("sector").isin("Logistics", "Mobility", "Climate"), F.lit(False))
    scored, learned = feedback.learn_from_marks(_leads(spark, tables_dir), good)
    if learned is not None:
        learned.save(work_path(spark, "feedback_model"))
    return scored


# ---- streaming --------------------------------------------------------------------------------


def incremental_raw_ingest_job(spark, tables_dir):
    """Stream raw_records through cleaning, scoring (model trained on stored_leads and
    saved first) and insert-if-absent against stored_leads; returns the appended rows."""
    from leadforge.session import work_path
    from leadforge.streaming.ingest import incremental_ingest

    root = work_path(spark, "ingest")
    train_lead_model(spark, tables_dir, f"{root}/model")
    return incremental_ingest(
        spark,
        f"{tables_dir.rstrip('/')}/raw_records.parquet",
        _leads(spark, tables_dir),
        f"{root}/model",
        f"{root}/lead_table",
        f"{root}/checkpoint",
        AS_OF,
        RUN_TS,
    )


def stream_archive_upsert_job(spark, tables_dir):
    """Apply the landed documents to the archive; prints how many each batch brought."""
    from leadforge.session import work_path
    from leadforge.streaming.archive_stream import processed_per_batch, stream_archive_upsert

    docs, root = f"{tables_dir.rstrip('/')}/raw_docs.parquet", work_path(spark, "archive_stream")
    updated = stream_archive_upsert(spark, docs, read_table(spark, tables_dir, "archive_snapshot"), root)
    _report("archive", processed_per_batch(spark, root))
    return updated


def stream_crawl_health_job(spark, tables_dir):
    from leadforge.session import work_path
    from leadforge.streaming.monitors import stream_crawl_health

    return stream_crawl_health(spark, f"{tables_dir.rstrip('/')}/fetched_pages.parquet", work_path(spark, "crawl_health"))


def stream_source_kpis_job(spark, tables_dir):
    from leadforge.session import work_path
    from leadforge.streaming.monitors import stream_source_kpis

    return stream_source_kpis(spark, f"{tables_dir.rstrip('/')}/raw_records.parquet", work_path(spark, "source_kpis"))


def high_lead_alerts_job(spark, tables_dir):
    from leadforge.session import work_path
    from leadforge.streaming.alerts import high_lead_alerts

    return high_lead_alerts(spark, f"{tables_dir.rstrip('/')}/stored_leads.parquet", work_path(spark, "lead_alerts"))


def crawl_delivery_watch_job(spark, tables_dir):
    from leadforge.session import work_path
    from leadforge.streaming.delivery import crawl_delivery_watch

    folder = tables_dir.rstrip("/")
    return crawl_delivery_watch(spark, f"{folder}/fetched_pages.parquet", f"{folder}/raw_records.parquet", work_path(spark, "crawl_delivery"))


def batch_refresh_run_job(spark, tables_dir):
    """The whole batch over the fetch log; prints its counts and returns the leads this run inserted."""
    from leadforge.plans.batch import batch_refresh
    from leadforge.session import work_path

    root = work_path(spark, "batch_run")
    inserted, counts = batch_refresh(
        spark,
        _pages(spark, tables_dir),
        _sources(spark, tables_dir),
        _leads(spark, tables_dir),
        read_table(spark, tables_dir, "raw_docs"),
        read_table(spark, tables_dir, "archive_snapshot"),
        root,
        f"{root}/lead_table",
        AS_OF,
        RUN_TS,
    )
    print("batch: " + ", ".join(f"{name} {value}" for name, value in counts.items()))
    return inserted
