"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) and
`embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.llm.embedding_duplicates import find_embedding_duplicates
from txnwatch.llm.licenses import fit_licenses
from txnwatch.llm.mixing import Mixture
from txnwatch.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from txnwatch.llm.pieces import PieceTokenizer
from txnwatch.llm.pii import fit_pii
from txnwatch.llm.pii_labelers import PII_TYPES
from txnwatch.llm.repeated_lines import remove_repeated_text
from txnwatch.llm.token_counts import length_histogram, suffix_sums
from txnwatch.llm.toxicity import fit_toxicity

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split used for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def cycling_weights(documents: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to sources in code point order, nulls last."""
    row_number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", (row_number - 1) % 3 + 1)
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids with parity and round-trip check results."""
    encoded_df = PieceTokenizer(spark).encode(read_table(spark, sf_dir, "documents"))
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "parity", "round_trips")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-type counts and a digest of its base spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    documents = read_table(spark, sf_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["is_base"])
    pii_df = fit_pii(documents).find(documents)
    return pii_df.select(
        "doc_id",
        *(
            count_base_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_TYPES
            if kind.base
        ),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at 80% word-bigram similarity."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards in a `cycling_weights` mixture."""
    documents = read_table(spark, sf_dir, "documents")
    return Mixture(documents, cycling_weights(documents)).usage()


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the license families declared in each document."""
    documents = read_table(spark, sf_dir, "documents")
    return fit_licenses(documents).scan(documents)


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, along with its cluster."""
    return find_embedding_duplicates(read_table(spark, sf_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages from each document and report the removed spans."""
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    removed_chars = F.aggregate(
        span_lengths, F.lit(0), lambda acc, length: acc + length
    )
    return remove_repeated_text(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        F.size("removed").cast("bigint").alias("n_removed"),
        removed_chars.cast("bigint").alias("removed_chars"),
        F.coalesce(F.array_max(span_lengths), F.lit(0))
        .cast("bigint")
        .alias("longest_removed_chars"),
        "removed",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train without holdout labels, then return each document's toxicity and offending sentences."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return model.score(documents, TOXICITY_THRESHOLD).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )


def token_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return totals, the quantile and truncation statistics for each distinct token length."""
    token_counts_df = PieceTokenizer(spark).count(
        read_table(spark, sf_dir, "documents")
    )
    return suffix_sums(length_histogram(token_counts_df))
