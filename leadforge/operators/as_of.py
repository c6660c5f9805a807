"""As-of joins: what was known at a point in time, and how much of it there was.

Questions and records are sorted together by key and time over all tasks, so one key may hold
any share of the rows. A question then looks back within its own part of the sorted rows;
what earlier parts hold of its key comes from a small table with one row per key and part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadforge.session import checkpointed

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition's number above this bit


def latest_as_of(questions: DataFrame, records: DataFrame, keys: list[str], asked_at: str, known_at: str, tie: str) -> DataFrame:
    """``questions`` with ``latest``, the last record of their key known by ``asked_at``, and
    ``known``, the number of such records.

    ``latest`` is a struct of all other columns of ``records``, null if there is none. Of
    records known at the same time the one with the larger ``tie`` is later. A record known
    exactly at ``asked_at`` counts.
    """
    fields = [c for c in records.columns if c not in keys]
    asked = F.struct(*[c for c in questions.columns if c not in keys])
    rows = records.select(*keys, F.col(known_at).alias("_at"), F.lit(0).alias("_side"), F.col(tie).alias("_tie"), F.struct(*fields).alias("_record"))
    rows = rows.unionByName(
        questions.select(*keys, F.col(asked_at).alias("_at"), F.lit(1).alias("_side"), asked.alias("_question")), allowMissingColumns=True
    )
    placed = rows.orderBy(*keys, "_at", "_side", "_tie").withColumn("_place", F.monotonically_increasing_id())
    placed = placed.withColumn("_part", F.shiftright("_place", _PART_SHIFT)).transform(checkpointed)

    here = Window.partitionBy(*keys, "_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    looked = placed.withColumns({"_latest": F.last("_record", ignorenulls=True).over(here), "_known": F.count("_record").over(here)})
    found = placed.filter("_side = 0").groupBy(*keys, "_part").agg(F.max("_place").alias("_last"), F.count("*").alias("_n"))
    last = found.join(placed.select(F.col("_place").alias("_last"), "_record"), "_last")
    # A key's rows lie in neighbouring parts, few of which hold the end of one key and the start of the next.
    spread = placed.groupBy(*keys, "_part").agg(F.lit(1).alias("_any")).join(last, [*keys, "_part"], "left")
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = spread.select(
        *keys, "_part", F.last("_record", ignorenulls=True).over(before).alias("_earlier"), F.sum("_n").over(before).alias("_before")
    ).filter("_before > 0")
    joined = looked.filter("_side = 1").join(earlier, [*keys, "_part"], "left")
    return joined.select(
        *keys,
        "_question.*",
        F.coalesce("_latest", "_earlier").alias("latest"),
        (F.col("_known") + F.coalesce("_before", F.lit(0))).alias("known"),
    )
