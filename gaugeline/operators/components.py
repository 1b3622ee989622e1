"""Distributed connected components by iterative graph contraction.

In each iteration, a node merges into the node with the lowest hash among itself and its neighbours.
Edges are relabelled accordingly and self-loops are dropped. Reseeding the hash in every iteration removes
a roughly constant fraction of the nodes, so even a long chain needs only O(log n) iterations, each on a
smaller graph than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.skew import HeavyKeys
from gaugeline.workspace import ScratchSpace, reduce_partitions, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another node with its `component`, a representative node.

    Edges are undirected and may be duplicated. Edges with a null endpoint are ignored.
    """
    with ScratchSpace() as scratch:
        edges = scratch.materialize(input_edges.select("a", "b").filter("a != b"))
        iterations: list[tuple[DataFrame, HeavyKeys]] = []
        while n_edges := edges.count():
            merges = scratch.materialize(
                reduce_partitions(
                    _choose_merge_targets(edges, seed=len(iterations)), n_edges
                )
            )
            hubs = HeavyKeys.of(merges, "node", "degree")
            edges = scratch.materialize(
                reduce_partitions(_contract_edges(edges, merges, hubs), n_edges),
                replacing=edges,
            )
            iterations.append((merges, hubs))

        if not iterations:
            return input_edges.select(
                F.col("a").alias("node"), F.col("a").alias("component")
            ).limit(0)
        components = iterations.pop()[0].select("node", "target")
        for merges, hubs in reversed(iterations):
            # A skew join reads its right side twice, so materialize it to stop recomputation compounding per iteration.
            components = _propagate_components(
                merges,
                scratch.materialize(components) if hubs.hashes else components,
                hubs,
            )
        return materialize(components.toDF("node", "component"), "components")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its merge `target` and `degree`."""
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    candidates = neighbours.groupBy("node").agg(
        F.min_by("other", F.xxhash64(F.lit(seed), "other")).alias("other"),
        F.count("*").alias("degree"),
    )
    should_merge = F.xxhash64(F.lit(seed), "other") < F.xxhash64(F.lit(seed), "node")
    return candidates.select(
        "node",
        F.when(should_merge, F.col("other")).otherwise(F.col("node")).alias("target"),
        "degree",
    )


def _contract_edges(edges: DataFrame, merges: DataFrame, hubs: HeavyKeys) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = hubs.join(
            edges, merges.select(F.col("node").alias(endpoint), "target"), [endpoint]
        )
        edges = joined.withColumn(endpoint, F.col("target")).drop("target")
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _propagate_components(
    merges: DataFrame, next_components: DataFrame, hubs: HeavyKeys
) -> DataFrame:
    """Map one iteration's nodes to their final components, given the components of the next iteration's nodes."""
    joined = hubs.join(
        merges, next_components.toDF("target", "final"), ["target"], "left"
    )
    return joined.select("node", F.coalesce("final", "target").alias("target"))
