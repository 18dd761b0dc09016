"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Label propagation needs as many iterations as the graph's diameter. Contraction instead merges each node with a
neighbour chosen by hash, which shrinks both path and star graphs by a constant factor per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.operators.lookup import lookup_join, salted_lookup_join
from carestrata.operators.shape import project
from carestrata.storage.scratch import stage


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per `node` with its `component` (the component's minimum node ID) and `component_size`.

    Each row of `edges` connects `src_col` to `dst_col`. Represent isolated nodes as self-loops.
    """
    labels = component_labels(edges, src_col, dst_col)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return salted_lookup_join(labels, components, ["label"], "inner").drop("label")


def component_labels(input_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per `node`, with its component's representative node as `label`."""
    edges = stage(
        _to_undirected_edges(
            input_edges.dropna(subset=[src_col, dst_col]), src_col, dst_col
        )
    )
    merges: list[DataFrame] = []
    while not merges or not edges.isEmpty():
        merges.append(stage(_select_merge_targets(edges, seed=len(merges))))
        edges = stage(_contract_edges(edges, merges[-1]))

    # Compose the merges in reverse order, smallest first, to keep the total work linear.
    labels = merges.pop()
    while merges:
        labels = _compose_merges(merges.pop(), labels)
    return stage(project(labels, "node", label="target"))


def _to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return project(
        edges, low=F.least(src_col, dst_col), high=F.greatest(src_col, dst_col)
    ).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    adjacency = edges.selectExpr("stack(2, low, high, high, low) AS (node, neighbour)")
    node_priority, neighbour_priority = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("priority"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("node", "neighbour")
    )
    return adjacency.groupBy("node").agg(
        F.min(F.least(node_priority, neighbour_priority))["name"].alias("target")
    )


def _compose_merges(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two node-to-target mappings, applying `first` and then `second`."""
    joined = lookup_join(
        first, second.withColumnRenamed("target", "onward"), {"node": "target"}
    )
    return project(joined, "node", target=F.coalesce("onward", "target"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        edges = lookup_join(
            edges,
            targets.withColumnRenamed("target", f"new_{endpoint}"),
            {"node": endpoint},
            "inner",
        )
    return _to_undirected_edges(
        edges.filter("new_low != new_high"), "new_low", "new_high"
    )
