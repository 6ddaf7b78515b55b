"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """Give each linked node its component: the smallest node reachable from it.

    `links` has two columns of comparable type, ``a`` and ``b``; the result has
    ``node`` and ``component``.  Each pass hangs every node below its smallest
    known neighbour and then below that neighbour's own label, so that chains
    shorten by more than half; passes end when no label changes.
    Links are aggregated before they are shuffled, so a node with very many
    links is no hot key.
    """
    both = written(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                   .where("a != b").distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                     .select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("parent"))
        above = labels.select(F.col("node").alias("parent"), F.col("component").alias("grandparent"))
        stepped = written(lower.join(above, "parent").select(
            "node", "before", F.least("parent", "grandparent").alias("component")), "labels")
        labels = stepped.select("node", "component")
        if stepped.where("component != before").isEmpty():
            return labels
