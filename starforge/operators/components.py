"""Connected components of a membership graph, by min-label propagation with pointer jumping.

Nodes that share a group are connected. Instead of emitting every pair of nodes in a group,
labels alternate between the two sides: each group takes the smallest label of its nodes, then
each node the smallest label of its groups. Both steps are aggregations with map-side partial
combine, so a group holding a third of all nodes costs no pair explosion. A label is itself a node,
so each round then lets every node follow its label's own label: long chains shrink by half or more
a round instead of by one link. Lineage is cut with a table in the checkpoint folder on every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources.tables import materialize


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """(node, label) where label is the smallest node of the node's connected component.

    ``memberships`` holds (node, group) pairs; a node without any group is its own component
    when listed with a NULL group. Runs until nothing changes, however long the chains are.
    """
    edges = materialize(memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).where(F.col("n").isNotNull()).distinct())
    labels = edges.groupBy("n").agg(F.first("n").alias("label"))
    edges = edges.where(F.col("g").isNotNull())
    while True:
        group_label = edges.join(labels, "n").groupBy("g").agg(F.min("label").alias("gl"))
        node_label = edges.join(group_label, "g").groupBy("n").agg(F.min("gl").alias("nl"))
        near = materialize(labels.join(node_label, "n", "left").select(
            "n", F.least("label", F.coalesce("nl", "label")).alias("label"), (F.col("nl") < F.col("label")).alias("moved"),
        ))
        if near.where("moved").isEmpty():
            return near.select(F.col("n").alias(node), "label")
        ahead = near.select(F.col("n").alias("label"), F.col("label").alias("next"))
        labels = materialize(near.drop("moved").join(ahead, "label").select("n", F.col("next").alias("label")))
