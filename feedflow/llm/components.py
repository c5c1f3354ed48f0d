"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.blocks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The least node of its component for each linked node: ``node``, ``root``.

    ``links`` has two columns, ``a`` and ``b``. Every step hangs the larger
    neighbours of each node on its least neighbour, then the smaller ones, until
    all hang on the least node of all. The steps grow with the logarithm of the
    longest path, and a node with very many links is reduced to its least
    neighbour before any of them is moved.
    """
    tree = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    tree = stored(tree, "components")
    before = None
    while True:
        both = tree.union(tree.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a > b").distinct()
        root = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(root, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        tree = stored(smaller.where("a > b").union(root.select("a", "m")).distinct(), "components")
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = tree.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(tree.select("b", "b").distinct())
