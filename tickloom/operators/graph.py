"""Connected components computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import join_lookup
from tickloom.runtime import materialize_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` with the smallest node in its ``component``.

    ``edges`` has columns ``node`` and ``neighbour``, lists each edge in both directions, and should
    be materialized. In each iteration a node adopts its grandparent label (pointer jumping) and
    propagates it to its neighbours and their parents (Zhang, Azad and Hu, "FastSV", 2020), so a
    chain converges in O(log n) iterations. A single component or high-degree node can dominate the
    graph, so the joins are salted when the lookup side is too large to broadcast.
    """
    labels = edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("component")
    )
    while True:
        parents = labels.select(
            F.col("node").alias("component"), F.col("component").alias("offer")
        )
        grandparents = join_lookup(labels, parents, ["component"])
        candidate_labels = grandparents.select(
            F.col("node").alias("neighbour"), "offer"
        )
        propagated_labels = (
            join_lookup(edges, candidate_labels, ["neighbour"])
            .groupBy("node")
            .agg(F.min("offer").alias("offer"))
            .join(labels, "node")
            .select(F.explode(F.array("node", "component")).alias("node"), "offer")
        )
        updated_labels = (
            grandparents.unionByName(propagated_labels, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("component").alias("before"), F.min("offer").alias("component"))
        )
        updated_labels, changed_count = materialize_and_measure(
            updated_labels, F.count_if(F.col("component") != F.col("before"))
        )
        labels = updated_labels.drop("before")
        if not changed_count:
            return labels
