"""One full batch run: fetched pages to loaded leads and an updated raw archive.

Every file output is a new version folder under ``root`` (nothing is deleted). Steps,
each failing the run on error: extract the records each crawl run keeps and write
them as the raw JSON snapshot; clean them and write the cleaned lead file; train the lead
model on the cleaned rows (10 or more, else use a saved model) and save it; score every
cleaned row and write the scored file; insert leads with new URLs into the lead table;
merge the raw documents into a new archive snapshot; report the counts.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.operators import archive, clean, crawl, load, model
from leadforge.schemas import LEAD_COLUMNS, RAW_FIELDS
from leadforge.sources import lead_table, leads_csv
from leadforge.sources.versions import new_version_path

log = logging.getLogger(__name__)


def batch_refresh(
    spark: SparkSession,
    pages: DataFrame,
    sources: DataFrame,
    stored: DataFrame | None,
    docs: DataFrame,
    archive_snapshot: DataFrame,
    root: str,
    table_path: str,
    as_of: _dt.date,
    run_ts: _dt.datetime,
    saved_model: str | None = None,
    load_id: str | None = None,
) -> tuple[DataFrame, dict]:
    """Run the batch; returns the inserted lead rows and the run's counts.

    Each run loads under an id of its own, so batches add up in the lead table and running
    one again inserts nothing. Give the ``load_id`` of a failed run to replace its rows.
    """
    load_id = load_id or f"batch-{uuid.uuid4().hex}"
    recs = crawl.run_records(pages, sources).withColumn("ingest_seq", F.struct("run_id", "page_id", "card_pos"))
    snapshot_path = new_version_path(f"{root}/raw_snapshot")
    recs.select("ingest_seq", *RAW_FIELDS).write.option("ignoreNullFields", False).json(snapshot_path)
    raw = spark.read.schema(recs.select("ingest_seq", *RAW_FIELDS).schema).json(snapshot_path)

    cleaned = clean.clean_records(raw, as_of, run_ts)
    cleaned = spark.read.parquet(_materialize(cleaned, f"{root}/cleaned_rows"))
    leads_csv.write_leads_csv(cleaned.select(*LEAD_COLUMNS), f"{root}/cleaned_leads")

    n = cleaned.count()
    if n >= model.MIN_TRAINING_ROWS:
        split = model.train_test_split(model.with_rule_labels(cleaned))
        lead_model = model.train(split, cleaned)
        lead_model.save(f"{root}/model")
    elif saved_model is not None:
        lead_model = model.LeadModel.load(saved_model)
    else:
        raise model.ModelError(f"{n} cleaned rows and no saved model to score them with")

    scored = model.score(lead_model, cleaned)
    scored = spark.read.parquet(_materialize(scored.select("ingest_seq", *LEAD_COLUMNS), f"{root}/scored_rows"))
    leads_csv.write_leads_csv(scored.select(*LEAD_COLUMNS), f"{root}/scored_leads")

    lead_table.create_lead_table(spark, table_path)
    loaded = lead_table.scan_leads(spark, table_path, with_load=True)
    target = loaded.filter(F.col(lead_table.LOAD_COLUMN) != load_id).select(*LEAD_COLUMNS)
    if stored is not None:
        target = stored.select(*LEAD_COLUMNS).unionByName(target)
    lead_table.append_leads(load.insert_if_absent(scored, target), table_path, load_id)
    inserted = lead_table.scan_load(spark, table_path, load_id)

    merged = archive.upsert_archive(docs, archive_snapshot, run_ts)
    merged.write.parquet(new_version_path(f"{root}/archive_snapshot"))
    counts = {
        "cleaned": n,
        "inserted": inserted.count(),
        "archived": archive.processed_count(docs).collect()[0]["processed"],
    }
    counts["skipped"] = n - counts["inserted"]
    log.info("batch run %s: %s", load_id, counts)
    return inserted, counts


def _materialize(df: DataFrame, path: str) -> str:
    """Write ``df`` once (as a new version under ``path``) so later steps read it instead
    of recomputing its lineage."""
    target = new_version_path(path)
    df.write.parquet(target)
    return target
