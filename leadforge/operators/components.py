"""Connected components of a graph given as a table of links.

Each round replaces every link by links to smaller nodes: first a node's links are moved
to the smallest node its neighbour knows, then all parents of a node are linked to the
smallest of them. Long chains shrink by more than half per round, so the number of rounds
grows with the logarithm of the longest chain, not with its length.

The smallest parent of a node comes from an aggregate that starts before the shuffle, and
is joined to the links, so the links of a node that holds most of them can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.session import checkpointed


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another one.

    ``component`` is the smallest node reachable, the node itself included. Links with a
    null end and links from a node to itself are ignored. Every round is checkpointed, so
    a lost executor costs one round at most.
    """
    parents = (
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("parent"))
        .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct()
        .transform(checkpointed)
    )
    before = None
    while (now := _checksum(parents)) != before:
        before = now
        tops = parents.groupBy("node").agg(F.min("parent").alias("top"))
        raised = (
            parents.join(tops.withColumnRenamed("node", "parent"), "parent", "left")
            .select("node", F.coalesce("top", "parent").alias("parent"))
            .distinct()
        )
        lowest = raised.groupBy("node").agg(F.min("parent").alias("top"))
        star = F.array(
            F.struct("node", F.col("top").alias("parent")),
            F.struct(F.col("parent").alias("node"), F.col("top").alias("parent")),
        )
        parents = (
            raised.join(lowest, "node").select(F.inline(star)).filter("node <> parent").distinct().transform(checkpointed)
        )
    return parents.select("node", F.col("parent").alias("component"))


def _checksum(parents: DataFrame) -> tuple:
    """Equal for equal sets of links; different for different ones but for chance."""
    hashed = F.xxhash64("node", "parent").cast("decimal(38,0)")
    return tuple(parents.agg(F.count("*"), F.sum(hashed)).first())
