"""Connected components of a table of links, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satscope.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in a (a, b) table; component is the smallest node reachable.

    Every node takes the smallest label among its neighbours, then the label of
    that label's node, so labels travel in doubling steps.  Each step is saved,
    and the loop ends when a step changes nothing, which is when all ends of
    all links agree.  Both joins are plain equi-joins, so Spark can split a
    node with very many links.
    """
    both = links.select("a", "b").where("a <> b")
    edges = saved(both.union(both.select("b", "a")).distinct(), "links")
    labels = saved(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            edges.join(labels, edges["b"] == labels["node"])
            .groupBy("a").agg(F.min("component").alias("near"))
        )
        step = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("now")
        )
        target = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        moved = step.join(target, F.col("now") == F.col("via")).select(
            "node", F.least("now", "far").alias("component"), (F.least("now", "far") != F.col("before")).alias("changed")
        )
        moved = saved(moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
