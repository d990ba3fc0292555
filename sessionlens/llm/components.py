"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.context import stored


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest of them and itself.

    Minimum per node is combined before the shuffle and joined back, so a node
    with very many neighbours never meets them in one task.
    """
    if larger_only:
        around = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    # Merged, since the driver would have to build a broadcast table of all nodes.
    hung = around.join(lowest.hint("merge"), "a")
    if larger_only:
        hung = hung.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
    return hung.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; a component is named by its smallest node.

    ``edges`` has the columns ``a`` and ``b``, neither null.  Large and small
    star steps alternate until each node hangs on its component's smallest
    node, which takes a number of steps that grows with the logarithm of the
    component's size.  Each pair of steps is stored, so that lost executors
    cost one step only.
    """
    edges = stored(edges.select("a", "b").filter("a != b"), "component-edges")
    before = None
    while True:
        edges = stored(_stars(_stars(edges, larger_only=True), larger_only=False), "component-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        before = state
