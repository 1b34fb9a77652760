"""Near-duplicate embedding detection using multi-probe cross-polytope LSH and exact cosines.

By the triangle inequality, vectors within half the threshold angle of the same leader all match
each other. Matches in such a leader group are counted without pairwise comparisons, so a large
cluster of duplicates has linear cost. All other vectors that share a bucket are compared in tiles
(pairs of blocks). Each tile emits match counts and a spanning forest instead of the matching pairs.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import sum_or_zero
from txnwatch.llm.components import connected_components, local_connected_components
from txnwatch.llm.cross_polytope import CrossPolytopeLSH, first_collision_bucket
from txnwatch.llm.tiles import compare_blocks, assign_blocks, get_pair_indices
from txnwatch.llm.workers import apply_batched
from txnwatch.operators.skew import lookup_join
from txnwatch.runtime.workspace import materialize

# Each hash table has 2 ** _SPARE_BITS buckets per vector, because a random collision costs far
# more than a table entry.
_SPARE_BITS = 11
_NUM_PROBES = 6
# Prevents rounding errors from making a leader group wider than the threshold angle.
_MARGIN = 1e-9
_PAIRS_PER_BATCH = 2**12


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    block_vectors: int = 512,
) -> DataFrame:
    """Return `n_links`, `component_id` (the component's smallest id) and `kept` per `vec_id`.

    Pairs with a double-precision cosine similarity below `min_cosine` are never linked. A pair
    exactly at the threshold is found with probability `recall`, and closer pairs with higher
    probability. Vectors that are null, empty or all zero, or contain a null or non-finite value,
    have no links. Vectors of different dimensions are never linked.

    Rows are deduplicated by id, keeping the maximum valid vector. Rows with a null id are dropped
    and other columns are ignored. Each task compares two blocks of about `block_vectors` vectors.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("cosine and recall must lie strictly between 0 and 1")
    vectors = materialize(
        embeddings.groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(F.max(_valid_vector_or_null(F.col("embedding"))).alias("vector"))
        .dropna(subset="id")
    )
    hashing = CrossPolytopeLSH(
        vectors.count().bit_length() + _SPARE_BITS, min_cosine, recall, _NUM_PROBES
    )
    bucket_members = materialize(
        _find_candidate_buckets(vectors.dropna(subset="vector"), hashing)
    )
    leader_groups = materialize(
        _assign_leader_groups(bucket_members, vectors, min_cosine)
    )
    grouped_members = bucket_members.join(leader_groups, "id").select(
        "bucket", "id", "group", F.lit(1).alias("weight")
    )
    cross_group_links = compare_blocks(
        assign_blocks(grouped_members, block_vectors),
        vectors,
        partial(_compare_tile, hashing=hashing),
        "id bigint, n_links bigint, joins bigint",
    )
    group_stats = leader_groups.groupBy("group").agg(
        (F.count("*") - 1).alias("n_links"), F.min("id").alias("joins")
    )
    within_group_links = lookup_join(
        leader_groups, group_stats.filter("n_links > 0"), ["group"], "inner"
    ).drop("group")
    links = materialize(cross_group_links.unionByName(within_group_links))

    components = connected_components(
        links.filter("id != joins").select("id", "joins").toDF("a", "b")
    )
    ids_and_links = vectors.select("id").unionByName(links, allowMissingColumns=True)
    link_counts = ids_and_links.groupBy("id").agg(
        sum_or_zero("n_links").alias("n_links")
    )
    component_id = F.coalesce("component", "id")
    return link_counts.join(components, "id", "left").select(
        F.col("id").alias("vec_id"),
        "n_links",
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), vector)


def _find_candidate_buckets(vectors: DataFrame, hashing: CrossPolytopeLSH) -> DataFrame:
    """Return the members and `leader` of each candidate `bucket`.

    A candidate bucket has multiple members and is the primary (home) bucket of at least one.
    """

    def hash_batch(batch: pa.Array) -> pa.Array:
        bucket_keys = np.empty(len(batch), object)
        for row_indices, matrix in _group_by_dimension(batch):
            for row_index, buckets in zip(row_indices, hashing.buckets(matrix)):
                bucket_keys[row_index] = {
                    "homes": buckets[:, 0],
                    "probes": buckets[:, 1:].ravel(),
                }
        return pa.array(bucket_keys.tolist(), return_type)

    return_type = pa.struct(
        {"homes": pa.list_(pa.int64()), "probes": pa.list_(pa.int64())}
    )
    bucket_keys = apply_batched(
        vectors.sparkSession, hash_batch, F.col("vector"), return_type, 2**20
    )
    bucket_members = (
        materialize(vectors.select("id", bucket_keys.alias("keys")))
        .select(
            "id",
            F.size("keys.homes").alias("homes"),
            F.posexplode_outer(F.concat("keys.homes", "keys.probes")).alias(
                "number", "bucket"
            ),
        )
        .select("bucket", "id", (F.col("number") < F.col("homes")).alias("is_home"))
    )
    leader = F.min_by("id", F.when(F.col("is_home"), F.xxhash64("id")))
    candidate_buckets = (
        bucket_members.groupBy("bucket")
        .agg(F.count("*").alias("visitors"), leader.alias("leader"))
        .filter("visitors > 1 AND leader IS NOT NULL")
    )
    return lookup_join(bucket_members, candidate_buckets, ["bucket"], "inner").select(
        "bucket", "id", "leader"
    )


def _assign_leader_groups(
    bucket_members: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Set each member's `group` to its lowest-hash leader if close enough, else to its own id."""

    def dot(a: str, b: str) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    leaders = bucket_members.groupBy("id").agg(
        F.min_by("leader", F.xxhash64("leader")).alias("leader")
    )
    leader_pairs = lookup_join(
        leaders.join(vectors, "id"), vectors.toDF("leader", "centre"), ["leader"]
    )
    squared_norms = dot("vector", "vector"), dot("centre", "centre")
    in_safe_range = squared_norms[0].between(1e-150, 1e150) & squared_norms[1].between(
        1e-150, 1e150
    )
    min_dot_product = (math.cos(math.acos(min_cosine) / 2) + _MARGIN) * F.sqrt(
        squared_norms[0] * squared_norms[1]
    )
    group = F.when(
        in_safe_range & (dot("vector", "centre") >= min_dot_product), F.col("leader")
    )
    return leader_pairs.select("id", group.otherwise(F.col("id")).alias("group"))


def _group_by_dimension(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and the matrix of vectors for each distinct dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    index_groups = (
        np.flatnonzero(lengths == length) for length in set(lengths.tolist())
    )
    return [
        (
            row_indices,
            np.array(vectors.take(row_indices).flatten(), np.float64).reshape(
                len(row_indices), -1
            ),
        )
        for row_indices in index_groups
    ]


def _compare_tile(tile: pa.Table, hashing: CrossPolytopeLSH) -> pa.Table:
    """Count the links in a tile. Each pair is counted only in the first bucket it collides in."""
    ids = tile["id"].to_numpy()
    bucket = tile["bucket"][0].as_py()
    is_candidate = np.zeros((len(ids), len(ids)), bool)
    is_candidate[get_pair_indices(tile)] = True
    edge_batches = [np.empty((2, 0), int)]
    for row_indices, matrix in _group_by_dimension(tile["vector"].combine_chunks()):
        scaled = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        norms = np.linalg.norm(scaled, axis=1)
        is_similar = scaled @ scaled.T / np.outer(norms, norms) >= hashing.cosine
        pairs = np.array(
            np.nonzero(is_similar & is_candidate[np.ix_(row_indices, row_indices)])
        )
        bucket_keys = hashing.buckets(matrix) if pairs.size else None
        for offset in range(0, pairs.shape[1], _PAIRS_PER_BATCH):
            batch = pairs[:, offset : offset + _PAIRS_PER_BATCH]
            edge_batches.append(
                row_indices[
                    batch[:, first_collision_bucket(*bucket_keys[batch]) == bucket]
                ]
            )
    edges = np.concatenate(edge_batches, axis=1)
    link_counts = np.bincount(edges.ravel(), minlength=len(ids))
    root_ids = ids[local_connected_components(len(ids), *edges)]
    has_links = link_counts > 0
    return pa.table(
        {
            "id": ids[has_links],
            "n_links": link_counts[has_links],
            "joins": root_ids[has_links],
        }
    )
