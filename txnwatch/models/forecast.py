"""Hourly transaction count forecasts for capacity planning and outage detection."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.money import ratio
from txnwatch.functions.times import DAY, HOUR, floor_time, time_literal

# Assumed relative variation of hourly traffic around its seasonal baseline, beyond Poisson noise.
_RELATIVE_SPREAD = 0.05

# Counts more than this many standard deviations from the hour-of-week median are treated as an
# outage or a backlog recovery.
_INCIDENT_DEVIATIONS = 4


def hourly_forecast(
    ledger: DataFrame,
    cutoff: datetime,
    history: timedelta,
    horizon: timedelta = 7 * DAY,
) -> DataFrame:
    """Return `actual_count` and `forecast_count` for each hour of the `horizon` after `cutoff`.

    The seasonal baseline is the day-of-week mean times the hour-of-day factor. It is then adjusted
    per hour of the week, with low counts shrunk towards the baseline. Only the ledger aggregation
    is expensive: the window functions run on one row per hour.
    """
    if cutoff != cutoff.replace(minute=0, second=0, microsecond=0) or history % HOUR:
        raise ValueError("the history must start and end on the hour")
    start = time_literal(cutoff - history)
    end = time_literal(cutoff + horizon)
    counts = (
        ledger.filter((F.col("event_time") >= start) & (F.col("event_time") < end))
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("actual_count"))
    )
    calendar = ledger.sparkSession.range((history + horizon) // HOUR, numPartitions=1)
    hourly_df = (
        calendar.select((start + F.lit(HOUR) * F.col("id")).alias("hour_start"))
        .join(counts, "hour_start", "left")
        .fillna(0, "actual_count")
    )
    is_history = F.col("hour_start") < time_literal(cutoff)
    weekday = F.weekday(F.col("hour_start").cast("date"))
    hour = F.hour("hour_start")
    hour_of_week_window = Window.partitionBy(weekday, hour)
    past_count = F.when(is_history, F.col("actual_count"))

    def mean_by(*keys: Column) -> Column:
        return F.avg("usual").over(Window.partitionBy(*keys))

    smoothing = _RELATIVE_SPREAD**-2
    observed = F.coalesce(F.sum("usual").over(hour_of_week_window), F.lit(0))
    expected = F.col("rhythm") * F.count("usual").over(hour_of_week_window)
    return (
        hourly_df.withColumn(
            "usual",
            _replace_outlier(
                past_count, F.median(past_count).over(hour_of_week_window)
            ),
        )
        .withColumn("rhythm", ratio(mean_by(weekday) * mean_by(hour), mean_by()))
        .withColumn("rhythm", F.coalesce("rhythm", mean_by(hour), F.lit(0.0)))
        .withColumn(
            "forecast_count",
            F.col("rhythm") * (observed + smoothing) / (expected + smoothing),
        )
        .filter(~is_history)
        .select("hour_start", "actual_count", "forecast_count")
    )


def _replace_outlier(count: Column, median: Column) -> Column:
    stddev = F.sqrt(1 + median + (_RELATIVE_SPREAD * median) ** 2)
    is_outlier = F.abs(count - median) > _INCIDENT_DEVIATIONS * stddev
    return F.when(is_outlier, median).otherwise(count)
