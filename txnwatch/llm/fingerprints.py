"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

Unlike a fixed-size sketch, a FracMinHash sketch (Irber et al., 2022) grows with the text and samples
all texts consistently. A paragraph's sketch is therefore a subset of its document's sketch,
sketches merge by union, and containment can be estimated between texts of any two sizes.

A fingerprint is a struct of `digest` (a hash of the whole word sequence) and the sorted `hashes`.
All operations use native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import ColumnOrName, as_column, let, named_struct
from txnwatch.operators.skew import lookup_join

_WORD_BREAK = r"[^\p{L}\p{M}\p{N}]+"


def fingerprint(
    text: ColumnOrName, shingle_words: int = 5, fraction: float = 1 / 8
) -> Column:
    """Compute the fingerprint of a full text of any length, ignoring case and punctuation.

    A text shorter than `shingle_words` forms a single shingle. Null or empty text has no shingles.
    Only compare or merge fingerprints that were computed with the same settings.
    """
    if shingle_words < 1 or not 0 < fraction <= 1:
        raise ValueError(
            "a shingle needs a word, and the fraction must be above 0 and at most 1"
        )
    max_hash = int(fraction * 2**63) - 1

    def fingerprint_words(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda start: _positive_hash(F.slice(words, start, shingle_words))
        )
        sampled_hashes = F.filter(
            hashes, lambda value: (value <= max_hash) & (F.size(words) > 0)
        )
        return named_struct(
            digest=F.xxhash64(words),
            hashes=F.sort_array(F.array_distinct(sampled_hashes)),
        )

    lowercase_text = F.lower(F.coalesce(as_column(text), F.lit("")))
    return let(
        F.array_remove(F.split(lowercase_text, _WORD_BREAK), ""), fingerprint_words
    )


def with_fingerprints(
    documents: DataFrame, shingle_words: int = 5, fraction: float = 1 / 8
) -> DataFrame:
    """Add or replace `fingerprint` in every row, repeated or not. All other columns are kept."""
    return documents.withColumn(
        "fingerprint", fingerprint("text", shingle_words, fraction)
    )


def fingerprint_to_hex(sketch: ColumnOrName) -> Column:
    """Format a fingerprint in hexadecimal as `digest:hash,hash,...`."""

    def format_hex(value: Column) -> Column:
        hashes = F.array_join(F.transform(value["hashes"], lambda x: F.hex(x)), ",")
        return F.concat_ws(":", F.hex(value["digest"]), hashes)

    return let(as_column(sketch), format_hex)


def merge_fingerprints(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Merge two fingerprints by the union of their hashes. The digest is null if theirs differ."""
    a, b = as_column(a), as_column(b)
    return named_struct(
        digest=F.when(a["digest"] == b["digest"], a["digest"]),
        hashes=F.sort_array(F.array_union(a["hashes"], b["hashes"])),
    )


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of shingles in `query` that also occur in `reference`.

    Returns 1 for identical word sequences. Otherwise returns 0 if `query` has no sampled hashes.
    """
    return _overlap_ratio(
        query, reference, lambda query_hashes, _: F.size(query_hashes)
    )


def resemblance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity, with the same two special cases as `containment`."""
    return _overlap_ratio(
        a, b, lambda a_hashes, b_hashes: F.size(F.array_union(a_hashes, b_hashes))
    )


def merge_fingerprints_by(fingerprinted: DataFrame, *keys: str) -> DataFrame:
    """Merge sketches by `keys`, returning one row per `hash` to support groups of any size."""
    return fingerprinted.select(
        *keys, F.explode("fingerprint.hashes").alias("hash")
    ).distinct()


def containment_in_collection(
    fingerprinted: DataFrame, collection: DataFrame
) -> DataFrame:
    """Estimate the `containment` of each `doc_id` in a collection of fingerprinted documents.

    Rows with the same id, including null, are aggregated together.
    """
    doc_hashes = fingerprinted.select(
        "doc_id", F.explode_outer("fingerprint.hashes").alias("hash")
    )
    joined = lookup_join(
        doc_hashes,
        merge_fingerprints_by(collection).withColumn("is_found", F.lit(1)),
        ["hash"],
    )
    return joined.groupBy("doc_id").agg(
        (F.count("is_found") / F.count("*")).alias("containment")
    )


def _positive_hash(shingle: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(shingle), 1)


def _overlap_ratio(
    a: ColumnOrName, b: ColumnOrName, denominator_fn: Callable[[Column, Column], Column]
) -> Column:
    a, b = as_column(a), as_column(b)
    intersection_size = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    ratio = F.coalesce(
        F.try_divide(intersection_size, denominator_fn(a["hashes"], b["hashes"])),
        F.lit(0.0),
    )
    return F.when(a["digest"] == b["digest"], 1.0).otherwise(ratio)
