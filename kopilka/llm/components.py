"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kopilka.plans.common import materialize


def _contract(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (a, b) with a > b.

    Either step joins links to the smallest neighbour of one end.  The smallest
    neighbour comes from an aggregation that combines before it shuffles, and
    only that join sees a node with very many links, which adaptive execution
    can split.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    root = large.groupBy("a").agg(F.min("b").alias("m"))
    moved = large.join(root, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(root.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; component is the smallest node reachable.

    ``links`` has two long columns ``a`` and ``b``; direction, repeated links,
    links of a node to itself and nulls don't matter.  Each step is written to
    the shared folder, so a lost executor never repeats earlier steps.
    """
    now = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct())
    mark = None
    while True:
        # equal sums of hashes over the same number of links mean that nothing moved
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == mark or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark, now = state, materialize(_contract(now))
