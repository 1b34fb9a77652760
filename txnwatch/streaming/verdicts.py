"""Audit trail of manual reviews: each payment's verdicts and their validity periods."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.times import TIMESTAMP_TYPE
from txnwatch.operators.skew import lookup_join, prefilter_by_keys
from txnwatch.operators.verdict_periods import verdict_periods
from txnwatch.runtime.workspace import cached
from txnwatch.schemas import REVIEWS, Table
from txnwatch.sources.store import Store
from txnwatch.streaming.relay import StagingTable
from txnwatch.streaming.runner import QuerySpec, StreamRun, BatchContext

# Each new review rewrites all of the payment's periods under a higher `revision`.
VERDICT_REVISIONS = Table(
    "verdict_revisions",
    {
        "revision": "bigint",
        "transaction_id": "string",
        "version": "int",
        "is_fraud": "boolean",
        "review_count": "bigint",
        "first_review_id": "bigint",
        "valid_from": TIMESTAMP_TYPE,
        "valid_to": TIMESTAMP_TYPE,
    },
    key=("transaction_id", "revision", "version"),
)


def track_verdicts(reviews: DataFrame, store: Store, run: StreamRun) -> Counter[str]:
    """Update the verdict history incrementally, applying reviews however late they arrive.

    Each micro-batch shuffles and writes only the affected payments, but scans earlier reviews to
    find their history. The revision is the payment's review count, so redelivery is idempotent.
    """
    staged_reviews = StagingTable(store.spark, run, "reviews", **REVIEWS.columns)

    def write_revisions(batch_df: DataFrame, context: BatchContext) -> dict[str, int]:
        staged_reviews.send(batch_df, context)
        batch_keys_df = batch_df.select("transaction_id").distinct()
        candidates_df = prefilter_by_keys(
            staged_reviews.read(),
            batch_keys_df,
            "transaction_id",
            batch_keys_df.count(),
        )
        with cached(
            lookup_join(candidates_df, batch_keys_df, ["transaction_id"], "left_semi")
        ) as affected_df:
            periods_df = verdict_periods(affected_df).withColumnRenamed(
                "all_reviews", "revision"
            )
            rows_written = store.insert(VERDICT_REVISIONS, periods_df, micro_batch=True)
        return {VERDICT_REVISIONS.name: rows_written}

    store.create(VERDICT_REVISIONS)
    return run.execute(
        QuerySpec(
            "verdicts", reviews.dropna(subset="is_fraud"), write_revisions
        ).unless_empty()
    )


def get_verdict_history(store: Store) -> DataFrame:
    """Return the verdict periods from each payment's latest revision."""
    revisions_df = store.read(VERDICT_REVISIONS)
    latest_df = revisions_df.groupBy("transaction_id").agg(
        F.max("revision").alias("revision")
    )
    return lookup_join(revisions_df, latest_df, latest_df.columns, "left_semi").drop(
        "revision"
    )
