"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component`` for every row of ``nodes`` (``node``): the smallest node reachable by ``links`` (``a``, ``b``).

    Each round gives a node the smallest label among its neighbours, and then that label's own, so the
    rounds follow the logarithm of the longest path. Labels are checkpointed every round.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("component")).distinct()
    while True:
        around = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("_near"))
        lowered = labels.join(around, labels.node == around.a, "left").select(
            "node", F.least("component", "_near").alias("_next"), F.col("component").alias("_old")
        )
        ahead = lowered.select(F.col("node").alias("_at"), F.col("_next").alias("_ahead"))
        moved = lowered.join(ahead, lowered._next == ahead._at).select(
            "node", F.col("_ahead").alias("component"), (F.col("_ahead") != F.col("_old")).alias("_moved")
        ).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("_moved").isEmpty():
            return labels
