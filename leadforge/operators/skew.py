"""Joins that stay balanced when one key holds a large share of the rows.

A key is "hot" when it holds at least ``hot_share`` of all rows and more rows than one
bucket should (``rows_per_bucket``); there are at most ``1 / hot_share`` hot keys, so
their table has a proven size bound and is broadcast. Without hot keys the join is an
ordinary one. Rows are tagged against it in one map-side pass. A hot key's rows are spread
over several salt buckets (one per ``rows_per_bucket`` rows), and its per-key row is
repeated once per bucket; every other key uses bucket 0. One shuffled join on
(key, bucket) then handles hot and ordinary keys alike, reading the big side once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.00001  # at most 100,000 hot keys
DEFAULT_ROWS_PER_BUCKET = 200_000


def hot_keys(
    counts: DataFrame,
    keys: list[str],
    count_col: str,
    hot_share: float = DEFAULT_HOT_SHARE,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Hot keys of ``counts`` (``count_col`` at least ``hot_share`` of the total and above
    ``rows_per_bucket``) with the number of salt buckets each gets."""
    total = counts.agg(F.sum(count_col).alias("_total")).scalar()
    hot = counts.filter((F.col(count_col) >= total * F.lit(hot_share)) & (F.col(count_col) > F.lit(rows_per_bucket)))
    buckets = F.greatest(F.lit(2), F.ceil(F.col(count_col) / F.lit(rows_per_bucket))).cast("int")
    return hot.select(*keys, buckets.alias("_buckets"))


def join_per_key(
    big: DataFrame, per_key: DataFrame, keys: list[str], hot: DataFrame | None, how: str = "inner"
) -> DataFrame:
    """``big`` joined to ``per_key`` (at most one row per key) on ``keys``, with the rows of
    hot keys spread over their salt buckets. ``hot`` should be cheap to evaluate (built
    from a materialized count table): it is checked for emptiness first; None means
    already known to be empty."""
    if hot is None or hot.isEmpty():
        return big.join(per_key, keys, how)
    tags = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    tagged = big.join(tags, keys, "left").withColumn(
        "_bucket", F.when(F.col("_buckets").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_buckets")).cast("int"))
    ).drop("_buckets")
    copies = F.when(F.col("_buckets").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_buckets") - 1))
    repeated = per_key.join(tags, keys, "left").withColumn("_bucket", F.explode(copies)).drop("_buckets")
    return tagged.join(repeated, keys + ["_bucket"], how).drop("_bucket")
