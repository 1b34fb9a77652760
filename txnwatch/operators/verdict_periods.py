"""Review verdict history per payment, as SCD Type 2 validity periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import explode_structs, named_struct
from txnwatch.functions.times import to_epoch_micros
from txnwatch.operators.running import MICROSECOND_CHUNKS, with_earlier
from txnwatch.operators.skew import lookup_join
from txnwatch.runtime.workspace import materialize

_REVIEW_ORDER = ("at", "review_id")


def verdict_periods(reviews: DataFrame) -> DataFrame:
    """Return one row per run of identical verdicts on a payment, with `version` starting at 1.

    Reviews are deduplicated, and those without a verdict are dropped. A period is valid from its
    first review until the next period starts. `all_reviews` is the payment's total review count.
    Heavily reviewed payments are split by time so their rows are not collected in a single task.
    """

    def with_running_aggs(df: DataFrame, **aggregates: dict[str, Column]) -> DataFrame:
        return with_earlier(
            df, ["transaction_id"], _REVIEW_ORDER, MICROSECOND_CHUNKS, **aggregates
        )

    verdicts = (
        reviews.dropna(subset="is_fraud")
        .distinct()
        .withColumn("at", to_epoch_micros("reviewed_at"))
    )
    is_period_start = ~F.col("previous.is_fraud").eqNullSafe(F.col("is_fraud"))
    marked_verdicts = with_running_aggs(
        verdicts, maxima={"previous": F.struct(*_REVIEW_ORDER, "is_fraud")}
    )
    marked_verdicts = materialize(
        marked_verdicts.select(
            *verdicts.columns, is_period_start.cast("int").alias("opens")
        )
    )

    # Each review belongs to its own period. One that starts a period also closes the previous one.
    version = (F.col("opened") + F.col("opens")).cast("int")
    is_own_period = F.col("is_own")
    period_assignments = named_struct(version=version, is_own=True), named_struct(
        version=version - 1, is_own=False
    )
    periods = (
        with_running_aggs(marked_verdicts, sums={"opened": F.col("opens")})
        .select("*", explode_structs(period_assignments))
        .filter("is_own OR (opens = 1 AND version > 0)")
        .groupBy("transaction_id", "version")
        .agg(
            F.max(F.when(is_own_period, F.col("is_fraud"))).alias("is_fraud"),
            F.count_if(is_own_period).alias("review_count"),
            F.expr(
                "min(review_id) FILTER (WHERE is_own AND opens = 1) AS first_review_id"
            ),
            F.min("reviewed_at").alias("valid_from"),
            F.min(F.when(~is_own_period, F.col("reviewed_at"))).alias("valid_to"),
        )
    )
    review_counts = marked_verdicts.groupBy("transaction_id").agg(
        F.count("*").alias("all_reviews")
    )
    return lookup_join(periods, review_counts, ["transaction_id"], "inner")
