"""Connected components of a graph given as links.

Every round rewires each node to the smallest node among its neighbours, first
for its larger neighbours and then for its smaller ones, until each component
is a star around its smallest node. The number of rounds grows with the
logarithm of the longest chain. A round is grouped minimums, which combine before
the shuffle, and joins that adaptive execution can split, so a node with very
many links is never gathered in one task. Links are written to the session's
checkpoint folder after each round, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (node, near) with the smallest of each node and its neighbours."""
    nearest = links.groupBy("node").agg(F.min("near").alias("least"))
    return links.join(nearest, "node").withColumn("least", F.least("least", "node"))


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none: all components are stars."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("near", F.lit(0), F.lit(1))
    )
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every id in ``links`` to the smallest id it reaches.

    ``links`` has two columns of one orderable type; direction, repeats and
    links from an id to itself do not matter, and links with a NULL end are
    ignored. Returns ``id`` and ``component``, one row per id; no links give no
    rows.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    ends = links.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
    links = ends.distinct().checkpoint()
    selves = links.where("node = near").select(F.col("node").alias("id"), F.col("near").alias("component"))
    edges = links.where("node != near")
    while not _settled(edges):
        both = edges.union(edges.select("near", "node"))
        large = _to_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        small = _to_smallest(large.distinct())
        edges = (
            small.select(F.explode(F.array("node", "near")).alias("node"), F.col("least").alias("near"))
            .where("node != near")
            .distinct()
            .checkpoint()
        )
    stars = edges.select(F.explode(F.array("node", "near")).alias("id"), F.col("near").alias("component"))
    return stars.union(selves).groupBy("id").agg(F.min("component").alias("component"))
