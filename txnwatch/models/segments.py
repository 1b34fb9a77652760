"""Behavioural user segmentation for auditing alert rates across segments."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.money import log_magnitude, ratio
from txnwatch.functions.times import is_night
from txnwatch.operators.joins import with_alert_counts
from txnwatch.operators.users import user_locations
from txnwatch.runtime.session import run_concurrently

SEGMENT_FEATURES = ("log_count", "log_amount", "night_share", "away_share")

# Features with a smaller standard deviation are constant up to rounding error and are excluded.
_MIN_STDDEV = 1e-9


def build_user_features(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute `SEGMENT_FEATURES` and the total and flagged transaction counts for each user."""
    away_share = ratio(F.col("located_count") - F.col("home_count"), "located_count")
    travel_df = user_locations(ledger).select("user_id", away_share.alias("away_share"))
    return (
        with_alert_counts(ledger, alerts)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("tx_count"),
            F.count_if("is_flagged").alias("flagged_count"),
            F.log(F.count("*")).alias("log_count"),
            F.avg(log_magnitude("amount")).alias("log_amount"),
            F.avg(is_night("event_time").cast("int")).alias("night_share"),
        )
        .join(travel_df, "user_id", "left")
        .fillna(0.0, list(SEGMENT_FEATURES))
    )


def with_segments(
    features_df: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add `segment` using k-means on standardised features. Materialize `features_df` first.

    A single run can converge to a poor local optimum, so the best of `num_runs` runs is used.
    """
    stats = features_df.agg(
        F.array(*map(F.avg, SEGMENT_FEATURES)).alias("means"),
        F.array(*map(F.stddev_pop, SEGMENT_FEATURES)).alias("deviations"),
    ).first()
    scaled_cols = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(SEGMENT_FEATURES, stats.means, stats.deviations)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not scaled_cols:
        return features_df.withColumn("segment", F.lit(0))
    vectors_df = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    # The default solver fails if there are fewer distinct users than segments.
    make_kmeans = partial(KMeans, k=num_segments, solver="row", predictionCol="segment")
    fit_tasks = (
        partial(make_kmeans(seed=seed).fit, vectors_df) for seed in range(num_runs)
    )
    best_model = min(
        run_concurrently(features_df.sparkSession, *fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    return best_model.transform(vectors_df).drop("features")


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's centroid, user count and share of flagged transactions."""
    return (
        segmented_df.groupBy("segment")
        .agg(
            *(F.avg(name).alias(name) for name in SEGMENT_FEATURES),
            F.count("*").alias("user_count"),
            ratio(F.sum("flagged_count"), F.sum("tx_count")).alias("flagged_share"),
        )
        .orderBy("segment")
    )
