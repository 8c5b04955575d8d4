"""Find the connected components of an edge table.

Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each pass removes a constant fraction of the nodes in expectation, so the
number of passes is logarithmic regardless of graph diameter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyframe.cluster import materialize

# Reusing a seed keeps priorities and representatives stable, so dense clusters merge in two passes.
_PASSES_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the ``bigint`` edges ``(a, b)``.

    Each component is labelled with the ID of one of its nodes.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        seed = len(mappings) // _PASSES_PER_SEED
        mappings.append(materialize(_choose_representatives(edges, seed)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    labels = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            labels.toDF("representative", "component"), "representative", "left"
        )
        component = coalesce("component", "representative").alias("component")
        labels = joined.select("node", component)
    return materialize(labels) if mappings else labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""

    def priority(column: str):
        return xxhash64(lit(seed), column)

    min_hash_node = when(priority("a") <= priority("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", priority("offer")).alias("representative")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return (
        remapped.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node in ``0..n_nodes-1`` with the lowest node ID in its component."""
    parents = np.arange(n_nodes)
    while a.size:
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_unmerged = parents[a] != parents[b]
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
    return parents
