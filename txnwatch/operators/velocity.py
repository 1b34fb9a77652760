"""Velocity features from a user's strictly earlier transactions. Equal timestamps are excluded.

Most users are handled with window functions in a single shuffle. Hot keys, with too many rows for
one task, get the same features from running totals that can be split into chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.money import log_magnitude, amount_or_zero, ratio, total
from txnwatch.functions.times import DAY, MINUTE, to_epoch_micros, duration_micros
from txnwatch.operators.running import MICROSECOND_CHUNKS, with_earlier
from txnwatch.operators.skew import lookup_join, split_hot_keys

_RECENT_WINDOW_MICROS = duration_micros(10 * MINUTE)
_DAILY_WINDOW_MICROS = duration_micros(DAY)

# Sum logarithms as fixed-point integers so the result does not depend on summation order.
_LOG_SCALE_FACTOR = 1_000_000


def with_velocity(ledger: DataFrame) -> DataFrame:
    """Add point-in-time features of the user's history to each transaction.

    count_10m, count_24h, amount_24h: payment count or amount over the trailing window.
    seconds_since_previous: time since the user's previous payment.
    prior_count, prior_log_size: count and mean `log_magnitude` of all earlier payments.
    is_new_location, seconds_since_first_visit: whether the location is new to the user, and the
    time since their first payment there.
    """
    payments = ledger.withColumns(
        {
            "at": to_epoch_micros("event_time"),
            "log_steps": F.floor(log_magnitude("amount") * _LOG_SCALE_FACTOR),
        }
    )
    regular_rows, hot_key_rows = split_hot_keys(payments, "user_id")
    micros_since_first_visit = F.col("at") - F.col("first_visit")
    return (
        _history_from_windows(regular_rows)
        .unionByName(_history_from_running_totals(hot_key_rows))
        .select(
            *ledger.columns,
            "count_10m",
            "count_24h",
            amount_or_zero("amount_24h").alias("amount_24h"),
            ((F.col("at") - F.col("previous_at")) / 1e6).alias(
                "seconds_since_previous"
            ),
            "prior_count",
            (ratio("prior_log_steps", "prior_amounts") / _LOG_SCALE_FACTOR).alias(
                "prior_log_size"
            ),
            (micros_since_first_visit == 0).alias("is_new_location"),
            (micros_since_first_visit / 1e6).alias("seconds_since_first_visit"),
        )
    )


def _history_from_windows(payments: DataFrame) -> DataFrame:
    """Compute history features with window functions.

    Each trailing aggregate is the difference of two cumulative frames, because Spark recomputes
    a sliding frame as it moves.
    """
    user_window = Window.partitionBy("user_id").orderBy("at")

    def agg_older_than(age_micros: int, aggregate: Column) -> Column:
        return aggregate.over(
            user_window.rangeBetween(Window.unboundedPreceding, -age_micros - 1)
        )

    tx_count = F.count("*")
    amount_sum = total("amount")
    return payments.withColumns(
        {
            "count_10m": agg_older_than(0, tx_count)
            - agg_older_than(_RECENT_WINDOW_MICROS, tx_count),
            "count_24h": agg_older_than(0, tx_count)
            - agg_older_than(_DAILY_WINDOW_MICROS, tx_count),
            "amount_24h": agg_older_than(0, amount_sum)
            - amount_or_zero(agg_older_than(_DAILY_WINDOW_MICROS, amount_sum)),
            "prior_count": agg_older_than(0, tx_count),
            "prior_amounts": agg_older_than(0, F.count("amount")),
            "prior_log_steps": agg_older_than(0, F.sum("log_steps")),
            "previous_at": agg_older_than(0, F.max("at")),
            "first_visit": F.when(
                F.isnotnull("location"),
                F.min("at").over(Window.partitionBy("user_id", "location")),
            ),
        }
    )


def _history_from_running_totals(payments: DataFrame) -> DataFrame:
    """Compute history features for hot keys from running totals of deltas.

    Each payment emits a positive delta when it occurs and a negative one when it leaves a trailing
    window. The totals need no lookback, so a user's timeline can be split at any point.
    """
    age = F.col("age")
    is_payment = age == 0
    daily_delta = F.when(is_payment, 1).when(age == _DAILY_WINDOW_MICROS, -1)
    delta_exprs = {
        "count_10m": F.sum(
            F.when(is_payment, 1).when(age == _RECENT_WINDOW_MICROS, -1)
        ),
        "count_24h": F.sum(daily_delta),
        "amount_24h": total(daily_delta * F.col("amount")),
        "prior_count": F.count_if(is_payment),
        "prior_amounts": F.count_if(is_payment & F.isnotnull("amount")),
        "prior_log_steps": F.sum(F.when(is_payment, F.col("log_steps"))),
    }
    deltas = (
        payments.withColumn(
            "age", F.explode(F.lit([0, _RECENT_WINDOW_MICROS, _DAILY_WINDOW_MICROS]))
        )
        .groupBy("user_id", (F.col("at") + age).alias("at"))
        .agg(
            F.bool_or(is_payment).alias("is_paid"),
            *(expr.alias(name) for name, expr in delta_exprs.items()),
        )
    )
    history = with_earlier(
        deltas,
        ["user_id"],
        ["at"],
        MICROSECOND_CHUNKS,
        sums={name: name for name in delta_exprs},
        maxima={"previous_at": F.when(F.col("is_paid"), F.col("at"))},
    )
    first_visits = (
        payments.filter(F.isnotnull("location"))
        .groupBy("user_id", "location")
        .agg(F.min("at").alias("first_visit"))
    )
    with_history = lookup_join(
        payments, history.filter("is_paid").drop("is_paid"), ["user_id", "at"]
    )
    return lookup_join(with_history, first_visits, ["user_id", "location"])
