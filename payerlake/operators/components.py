"""Connected components of a node-attribute graph, for clustering records that share values.

Records are nodes; each shared value (an NPI, an e-mail, a phone, an
address) is an attribute node, so no pairs of records are ever formed.  The
component label of a record is the smallest record id reachable through
shared attributes, found by alternating min-label propagation (record ->
attribute -> record) with a pointer-jumping step (a label takes its own
label's label), which shortens long chains geometrically.

Every round is a few aggregations and joins keyed by node or attribute; a hot
attribute shared by a large share of records is a partial ``min`` aggregate
and a many-to-one join that adaptive execution splits.  All joins are merge
joins: labels are as many as records, and a broadcast would gather them on
the driver several times a round.  Labels are
checkpointed each round to the session's checkpoint folder, which bounds the
plan and makes a lost executor cost one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, node: str = "node", attr: str = "attr") -> DataFrame:
    """Component label (smallest node id in the component) for every node of ``links``.

    ``links`` holds (node, attribute) pairs; nodes sharing an attribute are
    connected, transitively.  Returns ``node`` and ``component``.  Nodes with
    no links do not appear; callers give them their own id.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    edges = (links.select(F.col(node).alias("n"), F.col(attr).alias("a"))
             .where(F.col("n").isNotNull() & F.col("a").isNotNull())
             .distinct()
             .checkpoint())
    labels = edges.select("n").distinct().withColumn("label", F.col("n")).checkpoint()
    while True:
        attr_label = (edges.join(labels.hint("merge"), "n").groupBy("a").agg(F.min("label").alias("alabel")))
        node_label = (edges.join(attr_label.hint("merge"), "a").groupBy("n").agg(F.min("alabel").alias("nlabel")))
        spread = (labels.withColumnRenamed("label", "old").join(node_label.hint("merge"), "n", "left")
                  .select("n", "old", F.least("old", F.coalesce("nlabel", "old")).alias("label")))
        target = spread.select(F.col("n").alias("t"), F.col("label").alias("tlabel"))
        jumped = (spread.join(target.hint("merge"), spread["label"] == target["t"], "left")
                  .select("n", "old", F.least("label", F.coalesce("tlabel", "label")).alias("label"))
                  .checkpoint())
        labels = jumped.select("n", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def clusters(nodes: DataFrame, links: DataFrame, node: str, attr: str = "attr") -> DataFrame:
    """Every node of ``nodes`` with its cluster id (smallest node id) and cluster size."""
    comp = connected_components(links, node, attr)
    labelled = (nodes.select(node).distinct()
                .join(comp.hint("merge"), node, "left")
                .select(node, F.coalesce("component", F.col(node)).alias("cluster_id")))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes.hint("merge"), "cluster_id").select(node, "cluster_id", "cluster_size")
