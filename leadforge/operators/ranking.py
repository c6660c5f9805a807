"""Exact ranks within groups without gathering a group into one task.

``row_number()`` over ``PARTITION BY key`` sends a whole group to one task, which breaks
when one key holds a large share of the rows. Here the rows are range-partitioned and
sorted by (key, order) instead, so a large group spreads over many partitions; each row
gets a partition-local position, and the rows of the same group in earlier partitions
are added from a small (groups x partitions) count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.session import checkpointed

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_within_groups(df: DataFrame, key: str, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with a 1-based ``rank_col`` per ``key`` value under the total ``order``.

    ``key`` must be a non-null column; ``order`` must break all ties. The sorted, numbered
    rows are checkpointed once so the numbering is fixed before it is used twice.
    """
    numbered = df.orderBy(F.col(key).asc(), *order).withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.withColumn("_part", F.shiftright(F.col("_mid"), _PART_SHIFT)).transform(checkpointed)
    counts = numbered.groupBy(key, "_part").agg(F.min("_mid").alias("_first"), F.count("*").alias("_n"))
    before = F.coalesce(
        F.sum("_n").over(Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = counts.select(key, "_part", "_first", before.alias("_before"))
    ranked = numbered.join(offsets, [key, "_part"])
    rank = (F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("bigint")
    return ranked.withColumn(rank_col, rank).drop("_mid", "_part", "_first", "_before")
