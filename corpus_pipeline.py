"""Pipeline that turns raw documents into shuffled, tokenised training data.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Its result is materialised as Parquet in the shared directory and read back for the next
stage, so losing an executor never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.mixing import Mixture
from txnwatch.llm.near_duplicates import drop_near_duplicates
from txnwatch.llm.pieces import PieceTokenizer
from txnwatch.llm.pii import fit_pii
from txnwatch.llm.queries import TOXICITY_THRESHOLD, cycling_weights, read_table
from txnwatch.llm.toxicity import fit_toxicity
from txnwatch.runtime.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop the documents it flags."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return model.drop_toxic(docs, TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags."""
    return (
        fit_pii(docs)
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight and shuffle the result. Repeated documents keep their id."""
    return Mixture(docs, cycling_weights(docs)).rows().to(docs.schema)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with SentencePiece token ids."""
    return PieceTokenizer(spark).encode(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
