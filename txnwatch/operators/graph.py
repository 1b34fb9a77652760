"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import explode_structs, named_struct
from txnwatch.functions.hashing import KeyedRandom
from txnwatch.operators.skew import lookup_join
from txnwatch.runtime.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a `component`, the id of an arbitrary member.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node takes the label of its minimum-hash neighbour. The graph shrinks by
    a constant factor per iteration, so even a long chain converges in O(log n) iterations.
    """
    label_mappings = []
    for iteration in count():
        label_mappings.append(min_hash_neighbours(edges, iteration))
        edges = materialize(contract_edges(edges, label_mappings[-1]))
        if edges.isEmpty():
            break
    components = label_mappings.pop()
    for mapping in reversed(label_mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "later"), ["component"]
        )
        components = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def min_hash_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` to a `component`: the minimum-hash node among itself and its neighbours."""
    a, b = (
        named_struct(
            lot=KeyedRandom(endpoint, iteration).lot("contraction"),
            name=F.col(endpoint),
        )
        for endpoint in "ab"
    )
    endpoints = (
        named_struct(node=F.col(endpoint), lowest=F.least(a, b)) for endpoint in "ab"
    )
    min_hash_node = F.min("lowest")["name"]
    return (
        edges.select(explode_structs(endpoints))
        .groupBy("node")
        .agg(min_hash_node.alias("component"))
    )


def contract_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Relabel edge endpoints, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = lookup_join(
            edges, label_mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    return (
        edges.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
