"""Connected components of an edge list, by iterated minimum-label propagation.

Every node starts labelled with the smallest node among itself and its
neighbours.  Each round, a node takes the smallest label among its neighbours'
and the label of its own label (pointer jumping), which shortens long chains
geometrically.  Both come from one join and one aggregation.  The labels are
checkpointed every round so the lineage stays short, and the loop stops when a
round changes no label.  The result labels each node with the smallest node of
its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vectorlane.session import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node touched by an edge; component = smallest node."""
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    links = materialize(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(
        links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed("a", "node")
    )
    while True:
        # A label is never larger than its node, so a node's own row already offers the label it has or a smaller one.
        asked = links.select("a", "b", F.lit(None).cast(labels.schema["label"].dataType).alias("old")).unionByName(
            labels.select(F.col("node").alias("a"), F.col("label").alias("b"), F.col("label").alias("old"))
        )
        offered = asked.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        stepped = materialize(offered.withColumnRenamed("a", "node"))
        labels = stepped.select("node", "label")
        if stepped.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
