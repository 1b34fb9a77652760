"""Find connected components, labelling each with its smallest node ID."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.workers import ship_library
from txnwatch.operators.graph import contract_edges, min_hash_neighbours
from txnwatch.operators.skew import lookup_join
from txnwatch.runtime.workspace import materialize


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given undirected edges (`src`, `dst`)."""
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def connected_components(edges: DataFrame, task_links: int = 1_000_000) -> DataFrame:
    """Return each node `id` in the edges (`a`, `b`) with the smallest ID in its `component`.

    Distributed contraction shrinks the graph by a constant factor per iteration until at most
    `task_links` edges remain, which a single task then resolves. Materialize `edges` before
    calling, because it is read more than once.
    """
    ship_library(edges.sparkSession)
    mappings = []
    while edges.count() > task_links:
        mappings.append(materialize(_contract_neighbours(edges, len(mappings))))
        edges = materialize(contract_edges(edges, mappings[-1]))
    components = edges.groupBy().applyInArrow(
        _resolve_components_locally, "id bigint, component bigint"
    )
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "later"), ["component"]
        )
        components = joined.select(
            "id", F.coalesce("later", "component").alias("component")
        )
    return components


def _contract_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    assignments = min_hash_neighbours(edges, iteration)
    labels = assignments.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled = lookup_join(assignments, labels, ["component"], "inner")
    return labelled.select("node", "smallest").toDF("id", "component")


def _resolve_components_locally(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ids, node_indices = np.unique(endpoints, return_inverse=True)
    root = local_connected_components(len(ids), *node_indices.reshape(2, -1))
    return pa.table({"id": ids, "component": ids[root]})
