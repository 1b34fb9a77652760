"""Feature definitions for the fraud models.

Each feature is encoded as a token such as `location=Avrenmark`. Numeric values are bucketed, so
null, extreme and unseen values simply become additional tokens and need no special handling.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.money import log_magnitude
from txnwatch.functions.times import is_night
from txnwatch.operators.rules import HighValueRule

# A location counts as new for an hour after the first visit, provided the user has enough history.
_RECENT_SECONDS = 3600
_MIN_HISTORY_PAYMENTS = 3


def payment_features() -> dict[str, Column]:
    """Return stateless payment features: amount, category, location and time of day."""
    log_amount = log_magnitude("amount")
    return {
        "category": F.col("merchant_category"),
        "location": F.col("location"),
        "size": F.floor(log_amount) * F.signum("amount"),
        "rough_size": F.floor(log_amount / 2 + 0.25),
        "high_value": HighValueRule().exceeded_by("amount"),
        "part_of_day": F.floor(F.hour("event_time") / 3),
        "night": is_night("event_time"),
    }


def history_features() -> dict[str, Column]:
    """Return features of the user's earlier payments. Requires the `with_velocity` columns."""
    is_new_location = F.col("seconds_since_first_visit") < _RECENT_SECONDS
    return {
        "last_10m": F.least("count_10m", F.lit(3)),
        "last_24h": F.floor(F.log2(F.col("count_24h") + 1)),
        "pause": F.floor(F.log10(F.col("seconds_since_previous") + 1)),
        "history": F.floor(2 * F.log10(F.col("prior_count") + 1)),
        "above_usual": F.round(log_magnitude("amount") - F.col("prior_log_size")).cast(
            "int"
        ),
        "fresh_location": F.when(
            F.col("prior_count") >= _MIN_HISTORY_PAYMENTS, is_new_location
        ),
    }


def alert_features() -> dict[str, Column]:
    """Return alert features. Requires rows joined with `alert_counts_by_transaction`."""
    return {
        "rules": F.concat_ws("/", "by_high_value", "by_travel"),
        "alerts": F.least("alert_count", F.lit(3)),
    }


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add a `traits` array of `name=value` tokens. A null value is encoded as just the name."""
    tokens = (
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    )
    return df.withColumn("traits", F.array(*tokens))
