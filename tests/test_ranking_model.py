"""Exact ranks under a hot key, the stratified split and the model's laws."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from leadforge.operators.ranking import rank_within_groups


def test_rank_within_groups_matches_row_number(spark):
    # one key holds most rows; ties in value are broken by id
    df = spark.range(3000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("k"),
        (F.col("id") % 13).alias("v"),
        F.col("id"),
    ).repartition(6)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = rank_within_groups(df, "k", order).select("id", "rank")
    want = df.select("id", F.row_number().over(Window.partitionBy("k").orderBy(*order)).alias("want"))
    bad = got.join(want, "id").filter(F.col("rank") != F.col("want")).count()
    assert bad == 0 and got.count() == 3000


def test_model_agrees_with_the_rules_on_many_leads(spark, data_root):
    from leadforge.plans import jobs

    shares = jobs.model_rule_agreement_job(spark, f"{data_root}/sf0.1").collect()
    assert sum(r["share"] for r in shares if r["label"] == r["predicted"]) >= 0.85


def test_join_per_key_with_a_hot_key(spark):
    from leadforge.operators.skew import hot_keys, join_per_key

    # a third of the rows share key 0; some keys have no per-key row; one key is null
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") == 7, F.lit(None)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id"),
    )
    per_key = spark.range(40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    counts = big.filter(F.col("k").isNotNull()).groupBy("k").agg(F.count("*").alias("n"))
    hot = hot_keys(counts, ["k"], "n", hot_share=0.1, rows_per_bucket=100)
    assert [r["k"] for r in hot.collect()] == [0]
    for how in ("inner", "left"):
        got = join_per_key(big, per_key, ["k"], hot, how)
        want = big.join(per_key, ["k"], how)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert hot_keys(counts, ["k"], "n", hot_share=0.1).isEmpty()  # no key above the bucket size
