"""Connected components of a link table, by alternating star contractions.

Each round joins links with the smallest neighbour of their nodes, so a node with
very many links is an ordinary skewed join key, never a group held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwarden.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with ``root``: the smallest of the node and all its others."""
    smallest = links.groupBy("node").agg(F.min("other").alias("root")).select("node", F.least("node", "root").alias("root"))
    return links.join(smallest, "node")


def _round(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    large = _to_smallest(both).filter("other > node").select(F.col("other").alias("node"), F.col("root").alias("other")).distinct()
    small = _to_smallest(large)
    return small.select(F.explode(F.array("node", "other")).alias("node"), F.col("root").alias("other")).filter("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links``: pairs (``node``, ``other``) of numbers.  Returns each linked ``node`` with its ``component``, the smallest number reachable.

    Nodes without a link to another node are not returned.
    """
    stars = materialize(links.filter("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "component-links")
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if tuple(state) == before or not state[0]:
            break
        before = tuple(state)
        stars = materialize(_round(stars), "component-round")
    roots = stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return stars.select("node", F.col("other").alias("component")).unionByName(roots)
