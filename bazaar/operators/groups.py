"""Groups of rows that are linked over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import cut_lineage


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group_id) for every node of the links (a, b); group_id is the smallest node that can be reached.

    In each round all larger neighbours of a node move over to its smallest neighbour, then the node and its
    smaller neighbours do. Long chains shorten by half or more, so the rounds grow with the logarithm of the
    longest chain. Only minima are gathered by node, which Spark reduces before it shuffles, and the joins
    have one row per node on one side, so a node with very many links can be split.
    """
    def towards_smallest(pairs: DataFrame, include_self: bool) -> DataFrame:
        """Pairs (node, near) with each near replaced by the node's smallest."""
        least = pairs.groupBy("node").agg(F.min("near").alias("least"))
        if include_self:
            least = least.select("node", F.least("node", "least").alias("least"))
        return pairs.join(least, "node")

    links = links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    links, before = cut_lineage(links.distinct()), None
    while True:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        up = towards_smallest(both, True).filter("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        down = towards_smallest(up, False)
        moved = down.filter("near != least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        links = cut_lineage(moved.unionByName(down.select("node", F.col("least").alias("near"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = links.select(F.col("near").alias("node"), F.col("near").alias("group_id")).distinct()
    return links.select("node", F.col("near").alias("group_id")).unionByName(tops)
