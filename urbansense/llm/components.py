"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbansense.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id that each vertex reaches.

    ``edges`` has the columns ``a`` and ``b``; the result has a row (``id``,
    ``component``) for each vertex on an edge. Each pass lets every vertex point
    to its smallest neighbour, follows these pointers to their ends by doubling,
    and merges each tree into its end. So at most half of the vertices are left
    after a pass. No edges give no rows.
    """
    edges, labels = saved(edges.select("a", "b").where("a <> b")), None
    while labels is None or not edges.isEmpty():
        parent = _roots(edges)
        if labels is None:
            labels = parent.select(F.col("a").alias("id"), F.col("root").alias("component"))
        else:
            step = parent.select(F.col("a").alias("component"), "root")
            labels = saved(labels.join(step, "component", "left").select("id", F.coalesce("root", "component").alias("component")))
        left = parent.select("a", F.col("root").alias("x"))
        right = parent.select(F.col("a").alias("b"), F.col("root").alias("y"))
        edges = saved(edges.join(left, "a").join(right, "b").where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return labels


def _roots(edges: DataFrame) -> DataFrame:
    """Where each vertex ends when it moves to its smallest neighbour as long as that is smaller."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    parent = saved(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root")))
    while True:
        onward = parent.select(F.col("a").alias("root"), F.col("root").alias("next")).where("root <> next")
        moved = saved(parent.join(onward, "root", "left").select("a", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if moved.where("moved").isEmpty():
            return parent
        parent = moved.drop("moved")
