"""Connected components of many small graphs at once, by iterative minimum-label propagation.

Each round every node takes the smallest label among itself and its
neighbours and passes it on to the node that its old label names, so that whole
groups move at once. Then it jumps to its label's label (pointer jumping), which
roughly halves the remaining distance per round. Rounds are joins and aggregates over
the edge and label tables, and go on until no label changes. Each round's
labels go to the reliable checkpoint folder, so a lost executor never replays
the whole iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import cut_lineage, merged


def connected_components(
    edges: DataFrame,
    graph: Sequence[str],
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``edges`` holds one graph per value of the ``graph`` key columns (none: one
    graph); direction is ignored. Returns ``(*graph, node, component)``.
    """
    g = list(graph)
    und = edges.select(*g, F.col(src).alias("a"), F.col(dst).alias("b"))
    und = cut_lineage(und.unionByName(und.select(*g, F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = und.groupBy(*g, F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label"))
    labels = cut_lineage(labels)
    while True:
        # Neighbour minimum: each node takes the smallest label seen across its edges.
        near = (
            merged(und, labels.select(*g, F.col("node").alias("b"), "label"), [*g, "b"])
            .groupBy(*g, F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        step = merged(labels, near, [*g, "node"]).select(*g, "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        # The node that a label names takes the smallest label that its followers have found.
        found = F.explode(F.array(F.struct("node", "old", "label"), F.struct(F.col("old").alias("node"), F.lit(None).alias("old"), "label")))
        step = step.select(*g, found.alias("found")).groupBy(*g, F.col("found.node").alias("node")).agg(
            F.max("found.old").alias("old"), F.min("found.label").alias("label")
        )
        # Pointer jumping: follow the label to the label it had itself.
        own = labels.select(*g, F.col("node").alias("label"), F.col("label").alias("next"))
        step = merged(step, own, [*g, "label"]).select(*g, "node", "old", F.least("label", "next").alias("label"))
        step = cut_lineage(step)
        labels = step.drop("old")
        if step.where("label != old").isEmpty():
            return labels.select(*g, "node", F.col("label").alias("component"))
