"""Incremental ingest: landed raw records to scored leads appended to the lead table.

Every landing batch (``batch_id``) is cleaned on its own, so name-and-date duplicates are
removed within a batch only; a micro-batch may hold several landing batches, which are
kept apart by adding ``batch_id`` to the de-duplication key and ordering loads by
(batch_id, ingest_seq). New leads go to partition ``load=epoch-<id>`` of the lead table;
the stored rows a micro-batch is checked against exclude that partition, so replaying a
micro-batch after a failure rewrites the same rows.

A landing batch may arrive over several micro-batches. The name-and-date keys each one has
kept are stored beside the lead table, so a later part of the batch can't bring them again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.operators import clean, load, model
from leadforge.schemas import LEAD_COLUMNS, RAW_FIELDS
from leadforge.session import checkpointed
from leadforge.sources import lead_table
from leadforge.streaming.common import file_pattern, file_stream, read_epochs, run_until_done, write_epoch

RAW_RECORDS_SCHEMA = T.StructType(
    [T.StructField("ingest_seq", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
    + [T.StructField("batch_id", T.LongType()), T.StructField("landed_at", T.TimestampNTZType())]
)

_KEPT_KEYS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("startup_name", T.StringType()),
        T.StructField("date_published", T.DateType()),
    ]
)


def _without_kept_keys(cleaned: DataFrame, path: str, epoch_id: int) -> DataFrame:
    """``cleaned`` without the rows whose batch, name and date an earlier micro-batch kept;
    the keys of the rows that stay are added to the table at ``path``."""
    keys = _KEPT_KEYS_SCHEMA.fieldNames()
    earlier = read_epochs(cleaned.sparkSession, path, _KEPT_KEYS_SCHEMA).filter(F.col("epoch") < epoch_id)
    same = [cleaned[k].eqNullSafe(earlier[k]) for k in keys]
    kept = cleaned.join(earlier, same, "left_anti").transform(checkpointed)
    write_epoch(kept.select(*keys), path, epoch_id)
    return kept


def ingest_micro_batch(
    micro: DataFrame,
    lead_model: model.LeadModel,
    stored: DataFrame | None,
    table_path: str,
    epoch_id: int,
    as_of: _dt.date,
    run_ts: _dt.datetime,
) -> None:
    spark = micro.sparkSession
    load_id = f"epoch-{epoch_id}"
    recs = micro.select("ingest_seq", "batch_id", *RAW_FIELDS).distinct()
    cleaned = clean.clean_records(
        recs, as_of, run_ts, dedup_keys=("batch_id", "startup_name", "date_published"), keep=("batch_id",)
    )
    cleaned = _without_kept_keys(cleaned, f"{table_path.rstrip('/')}-kept-keys", epoch_id)
    cleaned = cleaned.withColumn("_order", F.struct("batch_id", "ingest_seq"))
    lead_table.create_lead_table(spark, table_path)
    loaded = lead_table.scan_leads(spark, table_path, with_load=True)
    target = loaded.filter(F.col(lead_table.LOAD_COLUMN) != load_id).select(*LEAD_COLUMNS)
    if stored is not None:
        target = stored.select(*LEAD_COLUMNS).unionByName(target)
    new = load.insert_if_absent(cleaned, target, order_col="_order")
    lead_table.append_leads(model.score(lead_model, new).select(*LEAD_COLUMNS), table_path, load_id)


def incremental_ingest(
    spark: SparkSession,
    raw_path: str,
    stored: DataFrame | None,
    bundle_path: str,
    table_path: str,
    checkpoint: str,
    as_of: _dt.date,
    run_ts: _dt.datetime,
) -> DataFrame:
    """Run the ingest stream over everything landed under ``raw_path`` and return the lead
    rows it appended (all micro-batches so far)."""
    lead_model = model.LeadModel.load(bundle_path)

    def apply(micro: DataFrame, epoch_id: int) -> None:
        ingest_micro_batch(micro, lead_model, stored, table_path, epoch_id, as_of, run_ts)

    stream = file_stream(spark, file_pattern(raw_path), RAW_RECORDS_SCHEMA)
    run_until_done(stream.writeStream.foreachBatch(apply), checkpoint)
    lead_table.create_lead_table(spark, table_path)
    return lead_table.scan_leads(spark, table_path)
