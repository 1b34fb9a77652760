"""Unsupervised anomaly scoring of transactions against each user's behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import named_struct
from txnwatch.functions.money import log_magnitude
from txnwatch.functions.times import MINUTE, period_number
from txnwatch.operators.skew import lookup_join
from txnwatch.runtime.workspace import materialize

# Weight of the global prior, as a pseudo-count of the user's own payments.
_PRIOR_PAYMENTS = 3

_BEHAVIOUR_FEATURES = ("location", "category", "time")
_MOMENTS = ("payments", "sizes", "size_sum", "size_squares")

# Variance floor that keeps the z-score finite for users who always pay the same amount.
_MIN_VARIANCE = 0.01

_BURST_PERIOD = 10 * MINUTE


def anomaly_scores(ledger: DataFrame) -> DataFrame:
    """Return each transaction's `score`, its five additive components and the largest one's name.

    Each component is the surprisal, in nats, of the payment's amount, location, category, time of
    day or velocity given the user's *other* payments (leave-one-out), so an outlier cannot bias its
    own baseline. Users with little history are scored mostly against the global prior.
    """
    df = _extract_features(ledger)
    moments = materialize(_aggregate_moments(df))
    bursts = materialize(
        df.groupBy("user_id", "period")
        .agg(F.count("*").alias("burst"))
        .filter("burst > 1")
    )
    profiles = materialize(_user_profiles(moments, bursts))
    prior = _global_profile(profiles)
    df = lookup_join(
        lookup_join(df, bursts, ["user_id", "period"]), profiles, ["user_id"]
    )
    for feature in _BEHAVIOUR_FEATURES:
        df = lookup_join(
            df, _smoothed_feature_counts(moments, feature, prior), ["user_id", feature]
        )

    total_count = F.col("payments") - 1 + _PRIOR_PAYMENTS
    surprisals = {
        "amount": _amount_surprise(),
        **{
            name: -F.log(F.col(f"{name}_alike") / total_count)
            for name in _BEHAVIOUR_FEATURES
        },
        "pace": F.col("burst") * F.log(F.col("burst") / F.col("usual_burst")),
    }
    terms = {
        f"{name}_surprise": F.greatest(value, F.lit(0.0))
        for name, value in surprisals.items()
    }
    reasons = (
        named_struct(surprise=F.col(term), name=name)
        for term, name in zip(terms, surprisals)
    )
    return (
        df.withColumn("overall", prior)
        .withColumns(terms)
        .select(
            "transaction_id",
            "user_id",
            sum(map(F.col, terms)).alias("score"),
            F.greatest(*reasons)["name"].alias("main_reason"),
            *terms,
        )
    )


def _extract_features(ledger: DataFrame) -> DataFrame:
    """Select each payment's log amount, burst period and behaviour features."""
    return ledger.select(
        "transaction_id",
        "user_id",
        log_magnitude("amount").alias("size"),
        period_number("event_time", _BURST_PERIOD).alias("period"),
        "location",
        F.col("merchant_category").alias("category"),
        F.floor(F.hour("event_time") / 3).alias("time"),
    )


def _aggregate_moments(df: DataFrame) -> DataFrame:
    """Aggregate `_MOMENTS` by user and behaviour features. All profiles are rolled up from this."""
    return df.groupBy("user_id", *_BEHAVIOUR_FEATURES).agg(
        F.count("*").alias("payments"),
        F.count("size").alias("sizes"),
        F.sum("size").alias("size_sum"),
        F.sum(F.col("size") ** 2).alias("size_squares"),
    )


def _user_profiles(moments: DataFrame, bursts: DataFrame) -> DataFrame:
    """Compute each user's log-amount moments and mean payment count per active period."""
    user_moments = moments.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in _MOMENTS)
    )
    repeats = bursts.groupBy("user_id").agg(F.sum(F.col("burst") - 1).alias("repeats"))
    mean_burst = F.expr("payments / (payments - coalesce(repeats, 0))")
    return lookup_join(user_moments, repeats, ["user_id"]).withColumn(
        "usual_burst", mean_burst
    )


def _global_profile(profiles: DataFrame) -> Column:
    payment_count, log_count, log_sum, log_sum_sq = map(F.sum, _MOMENTS)
    mean = F.try_divide(log_sum, log_count)
    mean_sq = F.try_divide(log_sum_sq, log_count)
    return profiles.agg(
        named_struct(payments=payment_count, mean=mean, square=mean_sq)
    ).scalar()


def _smoothed_feature_counts(
    moments: DataFrame, feature: str, prior: Column
) -> DataFrame:
    """Compute leave-one-out counts per user and feature value, smoothed with the global prior."""
    user_counts = moments.groupBy("user_id", feature).agg(
        F.sum("payments").alias("own")
    )
    global_counts = moments.groupBy(feature).agg(F.sum("payments").alias("common"))
    smoothed = F.col("own") - 1 + _PRIOR_PAYMENTS * F.col("common") / prior["payments"]
    return lookup_join(user_counts, global_counts, [feature]).select(
        "user_id", feature, smoothed.alias(f"{feature}_alike")
    )


def _amount_surprise() -> Column:
    """Return half the squared z-score of the log amount."""
    log_amount = F.col("size")
    prior = F.col("overall")

    def leave_one_out_mean(
        sum_col: str, current_value: Column, prior_mean: Column
    ) -> Column:
        weight = F.greatest(F.col("sizes") - 1, F.lit(0)) + _PRIOR_PAYMENTS
        return (F.col(sum_col) - current_value + _PRIOR_PAYMENTS * prior_mean) / weight

    mean = leave_one_out_mean("size_sum", log_amount, prior["mean"])
    mean_sq = leave_one_out_mean("size_squares", log_amount**2, prior["square"])
    return (log_amount - mean) ** 2 / (
        2 * F.greatest(mean_sq - mean**2, F.lit(_MIN_VARIANCE))
    )
