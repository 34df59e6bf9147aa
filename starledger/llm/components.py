"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.session import new_work_path

# Nodes are put into a new order after so many rounds, so that no graph stays awkward for long.
ROUNDS_IN_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges`` (two columns); the component is its smallest node.

    Every round merges each node into the first of its neighbours by a hashed
    order, then keeps only the edges between what is left.  So the edges shrink
    from round to round, and a large group around one node is gone after two.
    """
    spark, path = edges.sparkSession, new_work_path(edges.sparkSession, "components")

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    left = stored("edges", edges.toDF("a", "b").distinct())
    labels, turn = None, 0
    while labels is None or not left.isEmpty():
        order = turn // ROUNDS_IN_ORDER
        ranked: Column = F.struct(F.xxhash64(F.lit(order), "other").alias("rank"), F.col("other").alias("node"))
        own: Column = F.struct(F.xxhash64(F.lit(order), "node").alias("rank"), "node")
        both = left.toDF("node", "other").union(left.select("b", "a"))
        first = both.groupBy("node").agg(F.min(ranked).alias("near"))
        merged = stored(f"merged-{turn}", first.select("node", F.least(own, "near")["node"].alias("into")))
        if labels is None:
            labels = merged.toDF("node", "label")
        else:
            moved = labels.join(merged.toDF("label", "into"), "label", "left")
            labels = stored(f"labels-{turn}", moved.select("node", F.coalesce("into", "label").alias("label")))
        ends = left.join(merged.toDF("a", "to_a"), "a").join(merged.toDF("b", "to_b"), "b").where("to_a != to_b")
        left = stored(f"edges-{turn}", ends.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        turn += 1
    names = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(names, "label").select("node", "component")
