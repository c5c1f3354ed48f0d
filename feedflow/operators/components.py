"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: for each linked node the least node it is connected with.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of a node
    to itself don't matter. Each turn hangs the larger neighbours of every node on its
    least neighbour, then does so with the smaller ones, until nothing moves. Paths
    get shorter by a factor each turn, so a long chain takes a number of turns that
    grows with the logarithm of its length. Every turn starts from written files.
    """
    tree = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    tree, before = stored(tree, "components"), None
    while True:
        both = tree.unionAll(tree.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a and b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        root = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(root, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        tree = stored(smaller.unionAll(root.select("a", F.col("m").alias("b"))).distinct(), "components")
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = tree.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(tree.select("b", "b").distinct())
