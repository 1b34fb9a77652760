"""Compute corpus token statistics from an exact histogram of document lengths in tokens.

A corpus of T tokens has at most sqrt(2 T) + 1 distinct lengths, so the histogram is small at any
scale. Totals, quantiles and truncation statistics for any context limit are derived from its
suffix sums, without rereading or re-encoding documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import sum_or_zero


def length_histogram(token_counts_df: DataFrame) -> DataFrame:
    """Count `documents` per `length`, using the `n_tokens` column added by a tokenizer.

    Duplicate rows are counted, and a null `n_tokens` is treated as 0. Other columns are ignored,
    and empty input produces no rows. All functions below also accept a union of histograms.
    """
    length = F.coalesce(F.col("n_tokens").cast("bigint"), F.lit(0))
    return token_counts_df.groupBy(length.alias("length")).agg(
        F.count("*").alias("documents")
    )


def suffix_sums(histogram_df: DataFrame) -> DataFrame:
    """Return one row per length, with statistics for a context limit of exactly that length.

    `documents_at_least` and `tokens_at_least` cover documents of this length or longer.
    `quantile` is the fraction of documents within the limit, and `truncated_tokens` is what remains
    of `total_tokens` after truncating the rest. `previous_length` is null for the shortest length.
    """
    length = F.col("length")
    doc_count = F.col("documents")
    desc_window = Window.orderBy(F.desc("length"))
    suffix_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_df = histogram_df.groupBy("length").agg(F.sum(doc_count).alias("documents"))
    sums_df = merged_df.select(
        "*",
        F.lead(length).over(desc_window).alias("previous_length"),
        F.sum(doc_count).over(suffix_window).alias("documents_at_least"),
        F.sum(doc_count * length).over(suffix_window).alias("tokens_at_least"),
        F.sum(doc_count).over(full_window).alias("total_documents"),
        F.sum(doc_count * length).over(full_window).alias("total_tokens"),
    )
    docs_within_limit = _shorter_documents() + doc_count
    return sums_df.withColumns(
        {
            "quantile": docs_within_limit / F.col("total_documents"),
            "truncated_tokens": _tokens_after_truncation(length),
        }
    )


def totals(histogram_df: DataFrame) -> DataFrame:
    """Return one row with the total `documents` and `tokens`, both zero for an empty corpus."""
    token_count = F.col("documents") * F.col("length")
    return histogram_df.agg(
        sum_or_zero("documents").alias("documents"),
        sum_or_zero(token_count).alias("tokens"),
    )


def length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the nearest-rank quantile of document `length` for each probability (`share`)."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares must lie between 0 and 1")
    decimal_probs = F.array(*(F.lit(Decimal(str(p))) for p in probabilities)).cast(
        "array<decimal(13,12)>"
    )
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_documents")), F.lit(1))
    return (
        suffix_sums(histogram_df)
        .withColumn("share", F.explode(decimal_probs))
        .filter((rank - _shorter_documents()).between(1, F.col("documents")))
        .select(F.col("share").cast("double"), "length")
    )


def truncated_totals(
    histogram_df: DataFrame, limits: Sequence[int] | None = None
) -> DataFrame:
    """Count `truncated_documents` and remaining tokens (`truncated_tokens`) per context `limit`.

    Defaults to every limit from 0 to the maximum length. An empty corpus produces no rows.
    """
    length = F.col("length")
    limit = F.col("limit")
    docs_at_least = F.col("documents_at_least")
    min_limit = F.coalesce(F.col("previous_length") + 1, F.lit(0))
    if limits is None:
        row_limits = F.sequence(min_limit, length)
    else:
        is_longest = docs_at_least == F.col("documents")
        requested_limits = F.lit(list(limits)).cast("array<bigint>")
        row_limits = F.filter(
            requested_limits, lambda x: (x >= min_limit) & ((x <= length) | is_longest)
        )
    truncated_count = docs_at_least - F.when(
        limit >= length, F.col("documents")
    ).otherwise(0)
    return (
        suffix_sums(histogram_df)
        .withColumn("limit", F.explode(row_limits))
        .select(
            "limit",
            truncated_count.alias("truncated_documents"),
            _tokens_after_truncation(F.least(limit, length)).alias("truncated_tokens"),
        )
    )


def _shorter_documents() -> Column:
    return F.col("total_documents") - F.col("documents_at_least")


def _tokens_after_truncation(limit: Column) -> Column:
    """Count the tokens remaining for a `limit` between the row's `previous_length` and `length`."""
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("documents_at_least")
    )
