"""Connected components of an undirected graph held as an edge DataFrame.

Minimum-label propagation: every node starts labelled with the least node
among itself and its neighbours, and each round takes the least label among
its neighbours' labels, until no label changes.  Rounds are bounded by the
graph's diameter.  Each round's labels are written as Parquet to the shared
checkpoint folder, so lineage stays one round long and a lost executor
recomputes at most one round.  A checkpoint would do that too, but it keeps the
plan's size estimate, a product over the joins whose digits double every round
until they fill the driver's memory; files are estimated by their size.  That
size is the compressed one, a small part of what a broadcast takes on the driver,
so all joins are sort-merge joins, whatever the estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Columns ``node`` and ``component``: the least node (in column order) reachable from it.

    Only nodes with at least one edge appear.  Nodes may be of any orderable
    type; self-loops are allowed.
    """
    ends = F.array(*(F.struct(F.col(a).alias("node"), F.col(b).alias("nbr")) for a, b in ((src, dst), (dst, src))))
    both = stored(edges.select(F.inline(ends)).distinct(), "edges")
    labels = both.groupBy("node").agg(F.min("nbr").alias("_least_nbr"))
    labels = stored(labels.select("node", F.least("node", "_least_nbr").alias("component")), "labels")
    while True:
        offered = both.join(labels.withColumnRenamed("node", "nbr").hint("merge"), "nbr").groupBy("node").agg(
            F.min("component").alias("offer")
        )
        stepped = labels.join(offered.hint("merge"), "node", "left").select(
            "node", "component", F.least("component", F.coalesce("offer", "component")).alias("step")
        )
        # Pointer jumping: a node also takes the label of the node its new label names.
        of_step = labels.select(F.col("node").alias("step"), F.col("component").alias("jump"))
        updated = stepped.join(of_step.hint("merge"), "step", "left").select(
            "node",
            F.least("step", F.coalesce("jump", "step")).alias("new"),
            "component",
        ).select(
            "node", F.col("new").alias("component"), (F.col("new") < F.col("component")).alias("_changed")
        )
        updated = stored(updated, "labels")
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels
