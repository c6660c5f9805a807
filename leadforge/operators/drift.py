"""How far a new batch of leads has moved from the leads a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge import rules
from leadforge.operators.clean import NORMALIZED_SQL_CTE


def _values(leads: DataFrame) -> DataFrame:
    """``(feature, value)``: one row for each model feature of each lead, numbers in bands."""
    amount, days = F.nanvl(F.col("funding_amount_usd_mn"), F.lit(0.0)), F.col("days_since_funding")
    values = {
        "sector": F.coalesce("sector", F.lit(rules.OTHER_SECTOR)),
        "funding_round": F.coalesce("funding_round", F.lit(rules.DEFAULT_ROUND)),
        "funding_amount_usd_mn": F.when(amount > 10, "over 10").when(amount >= 1, "1 to 10").otherwise("under 1"),
        "days_since_funding": F.when(days <= 30, "up to 30").when(days <= 90, "31 to 90").otherwise("over 90"),
    }
    return leads.select(F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in values.items()])))


def feature_drift(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Each feature's values with their share of the stored leads and of the batch.

    ``drift`` is half the sum of the absolute differences of a feature's shares: 0 if both
    sides are alike, 1 if they have no value in common. The shares of an empty side are 0.
    """
    both = _values(stored).withColumn("is_new", F.lit(False)).unionByName(_values(batch).withColumn("is_new", F.lit(True)))
    counts = both.groupBy("feature", "value").agg(F.count_if(~F.col("is_new")).alias("stored"), F.count_if("is_new").alias("batch"))
    totals = counts.groupBy("feature").agg(F.sum("stored").alias("all_stored"), F.sum("batch").alias("all_batch"))

    def share(side: str):
        return F.coalesce(F.try_divide(F.col(side), F.col(f"all_{side}")), F.lit(0.0)).alias(f"{side}_share")

    shares = counts.join(F.broadcast(totals), "feature").select("feature", "value", share("stored"), share("batch"))
    drift = shares.groupBy("feature").agg((F.sum(F.abs(F.col("stored_share") - F.col("batch_share"))) / 2).alias("drift"))
    return shares.join(F.broadcast(drift), "feature").select("feature", "value", "stored_share", "batch_share", "drift")


# Expected-result SQL (DuckDB).
def _bands(table: str) -> str:
    return f"""
      SELECT unnest(['sector', 'funding_round', 'funding_amount_usd_mn', 'days_since_funding']) AS feature,
             unnest([coalesce(sector, 'Other'), coalesce(funding_round, 'Undisclosed'),
                     CASE WHEN isnan(funding_amount_usd_mn) THEN 'under 1' WHEN funding_amount_usd_mn > 10 THEN 'over 10'
                          WHEN funding_amount_usd_mn >= 1 THEN '1 to 10' ELSE 'under 1' END,
                     CASE WHEN days_since_funding <= 30 THEN 'up to 30' WHEN days_since_funding <= 90 THEN '31 to 90' ELSE 'over 90' END]) AS value
      FROM {table}"""


FEATURE_DRIFT_SQL = f"""WITH {NORMALIZED_SQL_CTE},
s AS (SELECT feature, value, count(*) / (SELECT count(*) FROM stored_leads) AS share FROM ({_bands("stored_leads")}) GROUP BY ALL),
w AS (SELECT feature, value, count(*) / (SELECT count(*) FROM c) AS share FROM ({_bands("c")}) GROUP BY ALL),
j AS (SELECT feature, value, coalesce(s.share, 0)::DOUBLE AS stored_share, coalesce(w.share, 0)::DOUBLE AS batch_share
      FROM s FULL JOIN w USING (feature, value))
SELECT *, sum(abs(stored_share - batch_share)) OVER (PARTITION BY feature) / 2 AS drift FROM j"""
