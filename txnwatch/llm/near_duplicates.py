"""Near-duplicate detection using LSH banding of SetSketch registers and exact verification.

1. Sketch each text's set of word shingles in one scan. Identical sets share one representative.
2. Bucket together representatives that match on an entire band of registers.
3. Compare each one with the most central representative it shares a bucket with. This connects
   most of a near-duplicate cluster at linear cost.
4. Compare the remaining unconnected pairs that share a bucket, in tiles. Buckets with the same
   centre overlap, so they are merged to shuffle a text once rather than once per band.

Candidate pairs are prefiltered on their sketches, then verified by the exact Jaccard similarity
of the full sets. Bucket sizes are not capped, and only edges that merge two components are written.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import explode_structs, named_struct
from txnwatch.llm import setsketch
from txnwatch.llm.arrays import (
    GOLDEN_GAMMA,
    WHITESPACE,
    WordBatch,
    lengths_to_offsets,
    mix64,
    sorted_distinct,
)
from txnwatch.llm.components import connected_components
from txnwatch.llm.tiles import compare_blocks, assign_blocks, get_pair_indices
from txnwatch.llm.workers import annotate, as_struct
from txnwatch.operators.skew import lookup_join, prefilter_by_keys
from txnwatch.runtime.workspace import materialize

_SKETCH_SCHEMA = pa.struct(
    {"digest": pa.binary(), "n_shingles": pa.int64(), "registers": pa.binary()}
)
_SHINGLE_SET_SCHEMA = pa.struct([*_SKETCH_SCHEMA, pa.field("shingles", pa.binary())])

# Fixed block weight per text, added to its shingle count. Bounds the number of pairs per tile.
_TEXT_WEIGHT = 1024
# A bucket with more blocks than this outside its largest group is searched for another centre.
_HOT_BUCKET_BLOCKS = 4
_PREFILTER_MISS_RATE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings. Texts match if their shingle sets' Jaccard similarity is at least `threshold`.

    A pair with similarity s shares no bucket with probability below (1 - s ** band_width) ** bands.
    With the defaults, that is one in 80,000 at 0.8 and one in 100 million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_width: int = 7

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_width) < 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 2**18,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, `component_id` (its cluster's minimum id) and `kept`.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle yields one shingle. A null or blank text yields none and never matches.
    Texts are never truncated, and shingles are compared by 64-bit hash. Rows are deduplicated by
    id, keeping the text with the greatest digest. Rows with a null id are dropped, and other
    columns are ignored. Each task compares two blocks of about `block_shingles` at a time.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("id"), "text").dropna(
        subset="id"
    )
    sketches = materialize(_sketch_texts(texts, similarity, _SKETCH_SCHEMA))
    distinct_sets = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            *(F.first(name).alias(name) for name in _SKETCH_SCHEMA.names[1:]),
        )
    )
    members = materialize(_find_candidate_buckets(distinct_sets, similarity))
    candidates = materialize(members.select("id").distinct())
    candidate_texts = prefilter_by_keys(
        texts, candidates, "id", candidates.count()
    ).join(candidates, "id")
    shingle_sets = materialize(
        _sketch_texts(candidate_texts, similarity, _SHINGLE_SET_SCHEMA).drop("digest")
    )
    components = connected_components(
        _find_similarity_edges(members, shingle_sets, similarity, block_shingles)
    )

    representatives = distinct_sets.select("digest", "id").join(
        components, "id", "left"
    )
    digest_components = representatives.select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "id")
    return lookup_join(sketches, digest_components, ["digest"]).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` marks as `kept`, with all their columns.

    Rows are deduplicated by id. Rows with a null id cannot be compared, so all are retained.
    """
    doc_id = F.col("doc_id")
    retained_ids = (
        find_near_duplicates(documents, similarity).filter("kept").select("doc_id")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        retained_ids, "doc_id", "left_semi"
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated = rows.withColumn("repeat", F.row_number().over(dedup_window)).filter(
        "repeat = 1"
    )
    return deduplicated.select("row.*").union(documents.filter(doc_id.isNull()))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = WordBatch.split(texts, WHITESPACE)
    lowercase_words = map(
        bytes.lower, words.distinct.cast(pa.large_binary()).to_numpy(False)
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lowercase_words), np.uint64)[
        words.codes
    ]
    word_counts = np.diff(words.offsets)
    remaining_words = np.repeat(words.offsets[1:], word_counts) - np.arange(len(hashes))
    shingles = np.zeros(len(hashes), np.uint64)
    for shift in range(shingle_words):
        shifted_hashes = np.where(remaining_words > shift, np.roll(hashes, -shift), 0)
        shingles = mix64(shingles + GOLDEN_GAMMA) ^ shifted_hashes
    sizes = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return [
        sorted_distinct(shingles[start : start + size])
        for start, size in zip(words.offsets, sizes)
    ]


def _sketch_texts(
    texts: DataFrame, similarity: SimilarityConfig, schema: pa.StructType
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(batch, similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        n_registers = similarity.bands * similarity.band_width
        registers = setsketch.sketch(
            np.concatenate(shingle_sets), lengths_to_offsets(sizes), n_registers
        )
        serialized_sets = [shingles.tobytes() for shingles in shingle_sets]
        columns = {
            "digest": [
                xxhash.xxh3_128_digest(shingles) for shingles in serialized_sets
            ],
            "n_shingles": sizes,
            "registers": [row.tobytes() for row in registers],
            "shingles": serialized_sets,
        }
        return as_struct(schema, *(columns[name] for name in schema.names))

    sketches_by_id = annotate(texts, sketch_batch, schema).groupBy("id")
    return sketches_by_id.agg(F.max(F.struct(*schema.names)).alias("one")).select(
        "id", "one.*"
    )


def _find_candidate_buckets(
    distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members and `size` of each LSH `bucket` that has more than one member."""
    band = F.col("band")
    band_width = similarity.band_width
    band_registers = F.substring("registers", band * band_width + 1, band_width)
    bucket = F.xxhash64(band, band_registers)
    weight = F.col("n_shingles") + _TEXT_WEIGHT
    bands = F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    members = distinct_sets.withColumn("band", bands).select(
        bucket.alias("bucket"), "id", weight.alias("weight")
    )
    candidate_buckets = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return lookup_join(members, candidate_buckets, ["bucket"], "inner")


def _find_similarity_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_capacity: int,
) -> DataFrame:
    """Return verified edges (`a`, `b`) that connect all similar texts sharing a bucket."""

    def verify_blocks(blocks: DataFrame, connected_by: str) -> DataFrame:
        verify_tile = partial(
            _verify_tile_candidates, similarity=similarity, connected_by=connected_by
        )
        return materialize(
            compare_blocks(blocks, shingle_sets, verify_tile, "a bigint, b bigint")
        )

    def find_star_edges(centred_members: DataFrame) -> DataFrame:
        return verify_blocks(
            assign_blocks(
                materialize(_build_star_buckets(centred_members)), block_capacity
            ),
            "id",
        )

    centred_members = materialize(_with_centres(members))
    edges = find_star_edges(centred_members)
    hot_count = math.inf
    while True:
        unresolved = materialize(
            _build_neighbourhood_buckets(centred_members, connected_components(edges))
        )
        blocks = materialize(assign_blocks(unresolved, block_capacity))
        hot_members = blocks.filter(
            f"block < rest_blocks AND rest_blocks > {_HOT_BUCKET_BLOCKS}"
        )
        previous_hot_count = hot_count
        hot_count = hot_members.count()
        if not 0 < hot_count < 0.9 * previous_hot_count:
            return edges.union(verify_blocks(blocks, "group"))
        edges = edges.union(
            find_star_edges(_with_centres(members.join(hot_members, "id", "left_semi")))
        )


def _with_centres(members: DataFrame) -> DataFrame:
    """Add each bucket's `centre`: the member with the largest total size across its buckets.

    In a cluster of edited copies, this is the original document.
    """
    centrality = F.sum("size").over(Window.partitionBy("id")).alias("centrality")
    scored_members = members.withColumn("centre", F.struct(centrality, "id", "weight"))
    centres = scored_members.groupBy("bucket").agg(F.max("centre").alias("centre"))
    return lookup_join(members, centres, ["bucket"], "inner")


def _build_star_buckets(centred_members: DataFrame) -> DataFrame:
    """Build one bucket per centre, with the centre in group 0 and its star's leaves in group 1."""
    leaves = (
        centred_members.groupBy("id", "weight")
        .agg(F.max("centre").alias("centre"))
        .filter(F.col("id") != F.col("centre.id"))
    )
    member_structs = (
        named_struct(id=F.col("id"), weight=F.col("weight"), group=1),
        named_struct(id=F.col("centre.id"), weight=F.col("centre.weight"), group=0),
    )
    return leaves.select(
        F.col("centre.id").alias("bucket"), explode_structs(member_structs)
    ).distinct()


def _build_neighbourhood_buckets(
    centred_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Merge the buckets that span multiple components into one bucket per centre."""
    labeled = centred_members.join(components, "id", "left").withColumn(
        "group", F.coalesce("component", "id")
    )
    bucket_flags = labeled.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("is_mixed")
    )
    unresolved = lookup_join(
        labeled, bucket_flags.filter("is_mixed"), ["bucket"], "left_semi"
    )
    return unresolved.select(
        F.col("centre.id").alias("bucket"), "id", "group", "weight"
    ).distinct()


def _verify_tile_candidates(
    tile: pa.Table, similarity: SimilarityConfig, connected_by: str
) -> pa.Table:
    """Return verified edges that form a spanning forest over the tile's similar pairs.

    Members with the same value in the `connected_by` column are treated as already connected.
    """
    ids = tile["id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), np.uint8)
    registers = registers.reshape(len(ids), -1)
    a, b = get_pair_indices(tile)
    is_candidate = (
        np.minimum(sizes[a], sizes[b]) / np.maximum(sizes[a], sizes[b])
        >= similarity.threshold
    )
    is_candidate &= _share_a_band(registers, a, b, similarity.band_width)
    a, b = a[is_candidate], b[is_candidate]
    if len(a):
        comparison = setsketch.SketchComparison.of(
            registers[a], registers[b], sizes[a], sizes[b]
        )
        passes_prefilter = comparison.may_reach(
            similarity.threshold, _PREFILTER_MISS_RATE
        )
        a, b = a[passes_prefilter], b[passes_prefilter]

    shingle_sets = [
        np.frombuffer(serialized, np.uint64)
        for serialized in tile["shingles"].to_pylist()
    ]
    component_ids = tile[connected_by].to_numpy().copy()
    edges = []
    for left, right in zip(a.tolist(), b.tolist()):
        if component_ids[left] != component_ids[right]:
            if (
                _jaccard(shingle_sets[left], shingle_sets[right])
                >= similarity.threshold
            ):
                component_ids[component_ids == component_ids[right]] = component_ids[
                    left
                ]
                edges.append((left, right))
    endpoints = ids[np.array(edges, int).reshape(-1, 2)]
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _share_a_band(
    registers: np.ndarray, a: np.ndarray, b: np.ndarray, band_width: int
) -> np.ndarray:
    bands = registers.view(f"S{band_width}")
    codes = (
        np.unique(bands, return_inverse=True)[1].reshape(bands.shape).astype(np.int32)
    )
    return (codes[a] == codes[b]).any(axis=1)


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    merged = np.sort(np.concatenate([a, b]))
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return intersection_size / (len(merged) - intersection_size)
