"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round hangs every node's larger neighbours, and then every node's smaller ones, on the
    smallest node known among them, until nothing changes. The number of rounds grows with the
    logarithm of a component's size. Each round is written, so lost executors cost one round.
    Only minima are gathered by node, so nodes with very many links are no burden to one task.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        hung = saved(hung, "links")
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = saved(least.select("a", F.col("low").alias("b")).unionByName(moved).distinct(), "links")
        if after.count() == links.count() and after.join(links, ["a", "b"], "left_anti").isEmpty():
            break
        links = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
