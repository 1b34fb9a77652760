"""Rule backtesting against manual review labels, and sampling of transactions for review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import explode_structs, named_struct
from txnwatch.functions.hashing import KeyedRandom
from txnwatch.functions.money import ratio, total_where
from txnwatch.operators.joins import with_alert_counts
from txnwatch.operators.relational import constant_rows, union_all
from txnwatch.operators.rules import HIGH_VALUE, IMPOSSIBLE_TRAVEL
from txnwatch.operators.skew import lookup_join

SWEPT_THRESHOLDS = tuple(range(1000, 10001, 1000))


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null review label for each transaction as `verdict`."""
    latest_label = F.max_by("is_fraud", F.struct("reviewed_at", "review_id"))
    labelled_df = reviews.filter(F.isnotnull("is_fraud"))
    return labelled_df.groupBy("transaction_id").agg(latest_label.alias("verdict"))


def threshold_sweep(
    ledger: DataFrame, reviews: DataFrame, thresholds: Sequence[int] = SWEPT_THRESHOLDS
) -> DataFrame:
    """Compute alert volume and detected and missed fraud for each high-value rule threshold.

    To keep the explode small, only rows above the lowest threshold or labelled as fraud are used.
    """
    is_flagged = F.col("amount") > F.col("threshold")
    is_fraud = F.col("verdict")
    exploded_df = (
        ledger.join(latest_verdicts(reviews), "transaction_id", "left")
        .filter((F.col("amount") > min(thresholds)) | is_fraud)
        .withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
    )
    thresholds_df = constant_rows(
        ledger.sparkSession, (named_struct(threshold=t) for t in thresholds)
    )
    return (
        union_all([exploded_df, thresholds_df])
        .groupBy("threshold")
        .agg(
            F.count_if(is_flagged).alias("flagged_count"),
            total_where(is_flagged).alias("flagged_amount"),
            F.count_distinct(F.when(is_flagged, F.col("user_id"))).alias("user_count"),
            F.count_if(is_flagged & is_fraud).alias("confirmed_count"),
            F.count_if(is_flagged & ~is_fraud).alias("cleared_count"),
            (F.count_if(is_fraud) - F.count_if(is_flagged & is_fraud)).alias(
                "missed_count"
            ),
        )
    )


def rule_accuracy(
    ledger: DataFrame, alerts: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each rule, either rule and both."""
    labelled_df = with_alert_counts(
        ledger.join(latest_verdicts(reviews), "transaction_id"), alerts
    )
    high_value = F.col("by_high_value")
    travel = F.col("by_travel")
    is_fraud = F.col("verdict")
    rules = {
        HIGH_VALUE: high_value,
        IMPOSSIBLE_TRAVEL: travel,
        "EITHER": high_value | travel,
        "BOTH": high_value & travel,
    }

    def evaluate_rule(name: str, is_flagged: Column) -> Column:
        true_positives = F.count_if(is_flagged & is_fraud)
        return named_struct(
            rule_name=name,
            true_positives=true_positives,
            false_positives=F.count_if(is_flagged & ~is_fraud),
            false_negatives=F.count_if(~is_flagged & is_fraud),
            true_negatives=F.count_if(~is_flagged & ~is_fraud),
            precision_rate=ratio(true_positives, F.count_if(is_flagged)),
            recall_rate=ratio(true_positives, F.count_if(is_fraud)),
        )

    return labelled_df.select(
        explode_structs(
            evaluate_rule(name, is_flagged) for name, is_flagged in rules.items()
        )
    )


def false_positives_by_location(
    ledger: DataFrame, alerts: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each location's false positive rate and its ratio to the overall rate."""
    is_cleared = ~F.col("verdict")
    location_counts = (
        with_alert_counts(ledger, alerts)
        .join(latest_verdicts(reviews), "transaction_id", "left")
        .groupBy("location")
        .agg(
            F.count("*").alias("tx_count"),
            F.count_if("is_flagged").alias("flagged_count"),
            F.count_if(is_cleared).alias("cleared_count"),
            F.count_if(is_cleared & F.col("is_flagged")).alias("false_positives"),
        )
    )
    count_cols = ("false_positives", "cleared_count")
    rate = ratio(*count_cols)
    overall_rate = ratio(
        *(F.sum(name).over(Window.partitionBy()) for name in count_cols)
    )
    return location_counts.withColumns(
        {"false_positive_rate": rate, "rate_ratio": ratio(rate, overall_rate)}
    )


def review_sample(
    ledger: DataFrame,
    alerts: DataFrame,
    reviews: DataFrame,
    per_stratum: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample unreviewed transactions, stratified equally by category and flagged status.

    `weight` is the number of candidates each sampled row represents. The rows with the smallest
    hashes are selected. Spark applies the rank limit in every task before the shuffle, so a large
    stratum is never shuffled in full to a single partition.
    """
    strata_cols = ["merchant_category", "is_flagged"]
    reviewed_ids = reviews.select("transaction_id").distinct()
    candidates = with_alert_counts(
        ledger.join(reviewed_ids, "transaction_id", "left_anti"), alerts
    )
    sample_window = Window.partitionBy(*strata_cols).orderBy("lot", "transaction_id")
    sampled_df = (
        candidates.withColumn("lot", KeyedRandom("transaction_id", seed).lot("review"))
        .withColumn("rank", F.row_number().over(sample_window))
        .filter(F.col("rank") <= per_stratum)
    )
    stratum_sizes = candidates.groupBy(*strata_cols).agg(
        F.count("*").alias("stratum_size")
    )
    return lookup_join(sampled_df, stratum_sizes, strata_cols).select(
        "transaction_id",
        "user_id",
        "merchant_category",
        "amount",
        "is_flagged",
        "stratum_size",
        ratio("stratum_size", F.least("stratum_size", F.lit(per_stratum))).alias(
            "weight"
        ),
    )
