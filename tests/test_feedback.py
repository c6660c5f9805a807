"""Learning from marks: who is asked, what counts, and how well the rest is predicted."""

import math

from pyspark.sql import functions as F

from leadforge.operators.feedback import learn_from_marks
from leadforge.plans import jobs


def test_marks_teach_the_model_about_other_leads(spark, data_root):
    folder = f"{data_root}/sf0.01"
    leads = spark.read.parquet(f"{folder}/stored_leads.parquet")
    found = {r["id"]: r for r in jobs.retrain_on_feedback_job(spark, folder).collect()}
    n = leads.count()
    assert len(found) == n
    asked = [r["asked_round"] for r in found.values() if r["asked_round"]]
    assert [asked.count(k) for k in range(1, 6)] == [math.ceil(0.04 * n)] * 5
    assert all((r["good"] is None) == (r["asked_round"] is None) for r in found.values())
    big = F.coalesce(F.col("funding_amount_usd_mn") >= 5, F.lit(False)) | F.coalesce(F.col("sector").isin("Logistics", "Mobility", "Climate"), F.lit(False))
    answers = {r["id"]: r["good"] for r in leads.select("id", big.alias("good")).collect()}
    never = [r for r in found.values() if not r["asked_round"]]
    assert sum((r["p_good"] > 0.5) == answers[r["id"]] for r in never) >= 0.9 * len(never)


def test_equal_marks_give_no_model(spark, sf_small):
    leads = spark.read.parquet(f"{sf_small}/stored_leads.parquet")
    scored, learned = learn_from_marks(leads, F.lit(False), rounds=2)
    assert learned is None and {r["p_good"] for r in scored.collect()} == {0.0}
