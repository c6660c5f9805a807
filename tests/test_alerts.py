"""Lead alerts: once for each announcement, whatever arrives again or is run again."""

import datetime as dt
import os

from leadforge.schemas import LEAD_SCHEMA
from leadforge.streaming.alerts import ANNOUNCEMENT, high_lead_alerts


def land(spark, folder, number, rows):
    lead = dict.fromkeys(LEAD_SCHEMA.fieldNames())
    full = [lead | dict(zip(("id", "startup_name", "date_published", "lead_priority"), r)) for r in rows]
    frame = spark.createDataFrame([tuple(x[c] for c in LEAD_SCHEMA.fieldNames()) for x in full], LEAD_SCHEMA)
    frame.coalesce(1).write.parquet(f"{folder}/part-{number}")


def test_restart_repeat_and_replay_send_no_second_alert(spark, scratch):
    day = dt.date(2024, 5, 1)
    source, root = f"{scratch}/leads", f"{scratch}/run"

    def alerts():
        return sorted((r["startup_name"], str(r["date_published"]), r["id"]) for r in high_lead_alerts(spark, f"{source}/*", root).collect())

    land(spark, source, 1, [("1", "Acme", day, "HIGH"), ("2", "Beta", None, "High"), ("3", "Low", day, "Low"), ("4", "Space", day, " High")])
    first = alerts()
    assert first == [("Acme", "2024-05-01", "1"), ("Beta", "None", "2")]
    land(spark, source, 2, [("5", "Acme", day, "high"), ("1", "Acme", day, "HIGH"), ("6", "Beta", None, "High"), ("7", "Beta", day, "High"), ("8", "Low", day, "High")])
    second = alerts()
    assert second == sorted([*first, ("Beta", "2024-05-01", "7"), ("Low", "2024-05-01", "8")])
    assert alerts() == second

    # As after a failure between writing the alerts and noting that the micro-batch is done.
    commits = f"{root}/checkpoint/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.rename(f"{commits}/{name}", f"{scratch}/{name}")
    assert alerts() == second


def test_one_run_over_the_sample_leads(spark, sf_small, scratch):
    leads = spark.read.parquet(os.path.join(sf_small, "stored_leads.parquet"))
    found = high_lead_alerts(spark, os.path.join(sf_small, "stored_leads.parquet"), scratch)
    high = leads.filter("lower(lead_priority) = 'high'")
    assert found.count() == high.select(*ANNOUNCEMENT).distinct().count()
    assert found.exceptAll(high.select(*found.columns)).count() == 0
