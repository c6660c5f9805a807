"""How central each investor is in the network of co-investments.

Investors are nodes; two are partners if they appear in the same leads, and the number of
those leads weighs the link. Influence is PageRank: a partner passes on its own influence in
proportion to the links' weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.operators.analytics import co_investor_pairs, lead_investors
from leadforge.operators.skew import hot_keys, join_per_key
from leadforge.session import checkpointed

DAMPING = 0.85


def investor_influence(leads: DataFrame, damping: float = DAMPING, tolerance: float = 1e-5) -> DataFrame:
    """``investor``, its number of ``partners`` and its ``influence``; influences sum to 1.

    Every influence is within ``tolerance`` (a share of itself) of the exact one. Investors
    without partners all have the same, smallest influence.
    """
    pairs = co_investor_pairs(leads)
    ways = [F.struct(F.col(a).alias("investor"), F.col(b).alias("partner"), F.col("leads").alias("weight")) for a, b in (pairs.columns[:2], pairs.columns[1::-1])]
    links = pairs.select(F.inline(F.array(*ways))).transform(checkpointed)
    nodes = links.groupBy("investor").agg(F.count("*").alias("partners"), F.sum("weight").alias("total")).transform(checkpointed)
    investors = lead_investors(leads).select("investor").distinct().transform(checkpointed)
    n, connected = investors.count(), nodes.count()
    if n == 0:
        return investors.select("investor", F.lit(0).cast("bigint").alias("partners"), F.lit(0.0).alias("influence"))
    # What an investor has without partners: its even share, and its part of what those without partners pass on to all.
    least = (1 - damping) / (n - damping * (n - connected))
    ranked = _ranked(links, nodes, least, damping, tolerance) if connected else nodes.withColumn("influence", F.lit(least))
    found = investors.join(ranked.select("investor", "partners", "influence"), "investor", "left")
    return found.select("investor", F.coalesce("partners", F.lit(0)).alias("partners"), F.coalesce("influence", F.lit(least)).alias("influence"))


def _ranked(links: DataFrame, nodes: DataFrame, least: float, damping: float, tolerance: float) -> DataFrame:
    """``nodes`` with their ``influence``, found by Chebyshev iteration.

    The unknown is influence per unit of link weight. As links count both ways, one step
    shrinks its largest error at least by ``damping``, so the largest change of a step bounds
    the error left, however many investors there are. Weighing each step against the one
    before takes about a quarter of the steps that plain repetition needs.
    """
    hot = hot_keys(nodes, ["investor"], "partners").withColumnRenamed("investor", "partner").transform(checkpointed)
    hot = None if hot.isEmpty() else hot
    start = F.lit(1.0) / nodes.agg(F.sum("total")).first()[0]
    state = nodes.withColumns({"now": start, "before": start}).transform(checkpointed)
    weight = 1.0
    while True:
        known = state.select(F.col("investor").alias("partner"), "now")
        passed = join_per_key(links, known, ["partner"], hot).groupBy("investor").agg(F.sum(F.col("weight") * F.col("now")).alias("passed"))
        step = (F.lit(least) + damping * F.col("passed")) / F.col("total")
        state = state.join(passed, "investor").withColumn("step", step).drop("passed").transform(checkpointed)
        change, thinnest = state.agg(F.max(F.abs(F.col("step") - F.col("now"))), F.min("step")).first()
        if change * damping / (1 - damping) <= tolerance * thinnest:
            return state.withColumn("influence", F.col("step") * F.col("total"))
        ahead = F.lit(weight) * (F.col("step") - F.col("before")) + F.col("before")
        state = state.select("investor", "partners", "total", ahead.alias("now"), F.col("now").alias("before"))
        weight = 1 / (1 - damping**2 / 2) if weight == 1.0 else 1 / (1 - damping**2 * weight / 4)
