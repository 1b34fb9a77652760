"""Deduplicate lines, paragraphs and long passages across a corpus.

Each unit of text is normalised and hashed to 128 bits. Only digests and offsets are grouped, and
the first occurrence of a digest is found by partial aggregation, so a line that appears in every
document causes no skew. Texts are shuffled to join them with the spans to remove.

Line matching misses passages embedded in the middle of a line, so every passage-length sliding
window is checked too. A window's seed is its minimum-hash n-gram, where n is half the window size
(winnowing; Schleimer et al., 2003). Adjacent windows that share a seed form one unit, a candidate
passage (`stretches` in the schema). Identical windows have identical seeds, so a candidate with a
unique seed has no duplicates, and one that matches an earlier candidate is removed in full. Only
distinct candidates with the same seed, such as those at passage boundaries, are reread and
compared window by window.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from txnwatch.llm.arrays import (
    WHITESPACE,
    WordBatch,
    to_list_array,
    offsets_to_parent_indices,
    mix64,
)
from txnwatch.llm.workers import as_struct, apply_batched, valid_utf8_text
from txnwatch.operators.skew import lookup_join, prefilter_by_keys
from txnwatch.runtime.workspace import materialize

LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n\s*\n"

_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_UNIT_TYPE = pa.struct(
    {"high": pa.int64(), "low": pa.int64(), **_SPAN_FIELDS, "is_short": pa.bool_()}
)
_UNITS_TYPE = pa.struct(
    {"lines": pa.list_(_UNIT_TYPE), "stretches": pa.list_(_UNIT_TYPE)}
)
_REMOVED_SPAN_TYPE = pa.struct({"first_unit": pa.int32(), "end": pa.int32()})
_CLEANED_TEXT_TYPE = pa.struct(
    {"text": pa.string(), "cuts": pa.list_(_REMOVED_SPAN_TYPE)}
)
_DIGEST_HALVES = struct.Struct("<qq")


def normalise(text: str) -> str:
    """Apply Unicode NFKC normalisation, fold case, and trim and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def remove_repeated_text(
    documents: DataFrame,
    separator: str = LINE_SEPARATOR,
    short_line_chars: int = 40,
    passage_words: int | None = 50,
    rank: Column | None = None,
    common_uses: int = 10,
) -> DataFrame:
    """Remove lines and passages from `text` that occurred earlier in the same or another document.

    Lines are split on the `separator` pattern and removed with their trailing separator. Blank
    lines are ignored. Lines under `short_line_chars` normalised characters can repeat by chance,
    so they are deduplicated only if they occur at least `common_uses` times in the corpus; use 2
    to deduplicate them all. A duplicate passage of at least `passage_words` words is removed from
    its first word to its last, regardless of line boundaries. Pass None to deduplicate lines only.
    Occurrences are ordered by `rank`, then `doc_id` (both nulls last), then text hash and offset.

    The `removed` column lists the removed spans as `start` and `end` code point offsets into the
    original text. Each span's `first_doc_id` and `first_start` locate the first occurrence of its
    leading unit. An existing `removed` column is overwritten, and other columns are preserved.
    No rows are dropped, and texts are processed in full. Null and empty texts are unchanged. Rows
    with the same id and text are treated as a single document and get the same result.
    """

    def hash_units(texts: pa.Array) -> pa.Array:
        lines = [
            _hash_lines(text or "", separator, short_line_chars)
            for text in texts.to_pylist()
        ]
        if not passage_words:
            return as_struct(_UNITS_TYPE, lines, [[]] * len(texts))
        return as_struct(
            _UNITS_TYPE,
            lines,
            _hash_candidate_passages(texts, passage_words, passage_words // 2 + 1),
        )

    # Distinguish different texts that have the same id or a null id.
    text_hash = F.xxhash64("text").alias("version")
    hashed_units = apply_batched(
        documents.sparkSession, hash_units, valid_utf8_text(), _UNITS_TYPE
    )
    rank = F.lit(0) if rank is None else rank
    units_df = documents.select(
        rank.alias("rank"), "doc_id", text_hash, hashed_units.alias("found")
    ).select(
        "rank",
        "doc_id",
        "version",
        F.inline_outer(F.concat("found.lines", "found.stretches")),
    )
    units_df = materialize(_filter_duplicate_candidates(units_df))
    short_line_count = F.count_distinct(
        F.when(F.col("is_short"), F.struct("doc_id", "version", "start"))
    )
    is_rare_short_line = F.col("short_uses").between(1, common_uses - 1)
    first_seen_df = materialize(
        _find_first_occurrences(units_df, short_line_count.alias("short_uses")).where(
            ~is_rare_short_line
        )
    )
    duplicates_df = _find_duplicate_spans(units_df, first_seen_df)
    if passage_words:
        texts_df = documents.select("doc_id", text_hash, "text")
        windows_df = materialize(
            _explode_windows(
                texts_df, _filter_duplicate_candidates(first_seen_df), passage_words
            )
        )
        duplicates_df = duplicates_df.union(
            _find_duplicate_spans(windows_df, _find_first_occurrences(windows_df))
        )
    spans = F.collect_set(F.struct("start", "end", "first_doc_id", "first_start"))
    removals_df = duplicates_df.groupBy("doc_id", "version").agg(
        F.sort_array(spans).alias("removed")
    )

    keyed_df = documents.drop("removed").select(
        "doc_id", text_hash, F.struct("*").alias("row")
    )
    removed_spans = F.coalesce("removed", F.array()).alias("removed")
    annotated_df = lookup_join(keyed_df, removals_df, ["doc_id", "version"]).select(
        "row.*", removed_spans
    )

    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, from_arrow_type(_CLEANED_TEXT_TYPE)
    )
    cleaned = remove_spans_udf(valid_utf8_text(), "removed.start", "removed.end")
    merged_spans = F.transform(
        cleaned["cuts"],
        lambda span: F.col("removed")[span["first_unit"]].withField("end", span["end"]),
    )
    return annotated_df.withColumns({"text": cleaned["text"], "removed": merged_spans})


def _hash_lines(
    text: str, separator: str, short_line_chars: int
) -> list[tuple[int, int, int, int, bool]]:
    separator_spans = [match.span() for match in re.finditer(separator, text)]
    start, units = 0, []
    for content_end, end in [*separator_spans, (len(text), len(text))]:
        if content := normalise(text[start:content_end]):
            digest = _DIGEST_HALVES.unpack(xxhash.xxh3_128_digest(content.encode()))
            units.append((*digest, start, end, len(content) < short_line_chars))
        start = end
    return units


def _hash_candidate_passages(
    texts: pa.Array, passage_words: int, seed_words: int
) -> pa.Array:
    """Return each text's candidate passages: `high` hashes the seed, `low` all of its windows."""
    words = WordBatch.split(texts, WHITESPACE)
    doc_indices = offsets_to_parent_indices(words.offsets)
    window_starts = np.flatnonzero(
        np.arange(len(doc_indices)) + passage_words <= words.offsets[doc_indices + 1]
    )
    if not len(window_starts):
        return pa.array([[]] * len(texts), pa.list_(_UNIT_TYPE))

    normalised_words = (
        normalise(word).encode() for word in words.distinct.to_numpy(False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, normalised_words), np.uint64
    )[words.codes]
    ngram_hashes, window_hashes = (
        _rolling_reduce(word_hashes, width, lambda left, right: mix64(left) + right)
        for width in (seed_words, passage_words)
    )

    def argmin_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(ngram_hashes[right] < ngram_hashes[left], right, left)

    seed_indices = _rolling_reduce(
        np.arange(len(ngram_hashes)), passage_words - seed_words + 1, argmin_hash
    )[window_starts]
    run_starts = np.flatnonzero(np.diff(seed_indices, prepend=-1))
    first_windows = window_starts[run_starts]
    last_windows = window_starts[np.append(run_starts[1:], len(window_starts)) - 1]

    high = ngram_hashes[seed_indices[run_starts]]
    low = np.add.reduceat(mix64(window_hashes[window_starts]), run_starts)
    digests = high.view(np.int64), low.view(np.int64)
    byte_bounds = (
        words.starts[first_windows],
        words.ends[last_windows + passage_words - 1],
    )
    spans = (
        words.code_points(doc_indices[first_windows], offsets)
        for offsets in byte_bounds
    )
    candidates = as_struct(
        _UNIT_TYPE, *digests, *spans, np.zeros(len(first_windows), bool)
    )
    return to_list_array(np.searchsorted(first_windows, words.offsets), candidates)


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the window size."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _filter_duplicate_candidates(units_df: DataFrame) -> DataFrame:
    """Keep rows with a non-unique `high`. This half of the digest is enough to rule out most units."""
    duplicate_keys_df = (
        units_df.groupBy("high").agg(F.count("high").alias("uses")).where("uses > 1")
    )
    return lookup_join(units_df, duplicate_keys_df.select("high"), ["high"], "inner")


def _find_first_occurrences(units_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each digest's `first` occurrence, its count (`uses`) and any extra aggregates."""
    sort_keys = F.isnull("rank"), "rank", F.isnull("doc_id"), "doc_id"
    first_occurrence = F.min(F.struct(*sort_keys, "version", "start", "end"))
    occurrence_count = F.count("*").alias("uses")
    return units_df.groupBy("high", "low").agg(
        first_occurrence.alias("first"), occurrence_count, *extra_aggs
    )


def _find_duplicate_spans(units_df: DataFrame, first_seen_df: DataFrame) -> DataFrame:
    """Return the span of each duplicate unit and the location of its first occurrence."""
    is_first = F.expr(
        "doc_id <=> first.doc_id AND version = first.version AND start = first.start"
    )
    first_seen_cols = F.col("first.doc_id").alias("first_doc_id"), F.col(
        "first.start"
    ).alias("first_start")
    return (
        lookup_join(units_df, first_seen_df.where("uses > 1"), ["high", "low"], "inner")
        .where(~is_first)
        .select("doc_id", "version", "start", "end", *first_seen_cols)
    )


def _explode_windows(
    texts_df: DataFrame, candidates_df: DataFrame, passage_words: int
) -> DataFrame:
    """Explode the `first` occurrence of each candidate passage into one unit per sliding window."""
    spans = F.collect_list(F.struct("first.rank", "first.start", "first.end", "high"))
    doc_spans_df = materialize(
        candidates_df.groupBy("first.doc_id", "first.version").agg(spans.alias("spans"))
    )
    filtered_texts_df = prefilter_by_keys(
        texts_df, doc_spans_df, "version", doc_spans_df.count()
    )
    extract_excerpts_udf = F.arrow_udf(_extract_excerpts, "array<string>")
    excerpts_df = (
        lookup_join(filtered_texts_df, doc_spans_df, ["doc_id", "version"], "inner")
        .withColumn(
            "excerpt",
            extract_excerpts_udf(valid_utf8_text(), "spans.start", "spans.end"),
        )
        .select("doc_id", "version", F.inline_outer(F.arrays_zip("spans", "excerpt")))
        .withColumnRenamed("spans", "stretch")
    )
    # Setting the seed length to the window length makes each window its own candidate passage.
    hash_windows = partial(
        _hash_candidate_passages, passage_words=passage_words, seed_words=passage_words
    )
    hashed_windows = apply_batched(
        texts_df.sparkSession, hash_windows, F.col("excerpt"), pa.list_(_UNIT_TYPE)
    )
    return (
        excerpts_df.withColumn("found", hashed_windows)
        .select("doc_id", "version", "stretch", F.inline_outer("found"))
        .withColumns(
            {field: F.col("stretch.start") + F.col(field) for field in _SPAN_FIELDS}
        )
        .withColumns({"rank": F.col("stretch.rank"), "low": F.col("stretch.high")})
        .drop("stretch")
    )


def _extract_excerpts(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
    excerpts = [
        [text[start:end] for start, end in zip(*spans)] for text, *spans in rows
    ]
    return pa.array(excerpts, pa.list_(pa.string()))


def _remove_spans_batch(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    columns = texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
    return pa.array(list(map(_remove_spans, *columns)), _CLEANED_TEXT_TYPE)


def _remove_spans(
    text: str | None, starts: list[int], ends: list[int]
) -> tuple[str | None, list]:
    """Merge overlapping spans and remove them, returning the cleaned text and the merged spans."""
    segments, merged_spans, cursor = [], [], 0
    for index, (start, end) in enumerate(zip(starts, ends)):
        first_unit = index if start >= cursor else merged_spans.pop()[0]
        segments.append(text[cursor:start])
        cursor = max(cursor, end)
        merged_spans.append((first_unit, cursor))
    return text and "".join(segments) + text[cursor:], merged_spans
