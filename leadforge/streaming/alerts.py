"""Alerts for sales: each High priority funding announcement once, as leads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.schemas import LEAD_SCHEMA
from leadforge.streaming.common import file_pattern, file_stream, run_until_done

ANNOUNCEMENT = ["startup_name", "date_published"]
ALERT_COLUMNS = [*ANNOUNCEMENT, "id", "funding_round", "funding_amount_usd_mn", "sector", "city", "lead_score", "article_url"]


def high_lead_alerts(spark: SparkSession, leads_path: str, root: str) -> DataFrame:
    """Append alerts for all leads that have landed under ``leads_path``; returns every alert so far.

    Leads with the same name and date (a missing date equals a missing date) report one
    announcement. The stream's state remembers announcements for ever, so a later lead raises
    no second alert. The alert table under ``root`` only grows: its log of finished
    micro-batches keeps one that is run again after a failure from being added twice.
    """
    leads = file_stream(spark, file_pattern(leads_path), LEAD_SCHEMA)
    high = leads.filter(F.lower("lead_priority") == "high").select(*ALERT_COLUMNS)
    alerts = high.dropDuplicates(ANNOUNCEMENT)
    run_until_done(alerts.writeStream.format("parquet").option("path", f"{root}/alerts"), f"{root}/checkpoint")
    return spark.read.schema(alerts.schema).parquet(f"{root}/alerts")
