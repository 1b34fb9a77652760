"""Daily distribution drift of new payments against the ledger baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import explode_structs, named_struct
from txnwatch.functions.times import to_utc_date
from txnwatch.operators.messages import deduplicate_payments
from txnwatch.operators.skew import lookup_join
from txnwatch.schemas import MESSAGE_KEY

# Bin edges are inclusive upper bounds.
AMOUNT_EDGES = (0, 10, 100, 1000, 5000)

# Added to every bin count to keep the log ratio finite when a bin is empty on one side.
_SMOOTHING = 0.5


def traffic_drift(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per received date and feature.

    The baseline is the whole ledger. With smoothed counts b and n that total B and N, PSI is the
    sum of (b/B - n/N) ln(b/n). It is first computed as if every baseline bin were empty on that
    date, which needs only ledger aggregates, and then corrected for the bins actually observed.
    This avoids a cross join of dates and bins.
    """
    required_cols = (
        "transaction_id",
        "received_at",
        "merchant_category",
        "location",
        "event_time",
    )
    deduplicated = deduplicate_payments(
        payments.select(*MESSAGE_KEY, *required_cols, "amount")
    )
    new_payments = deduplicated.join(ledger, "transaction_id", "left_anti")
    daily_counts = _bin_counts(
        new_payments.withColumn("received_date", to_utc_date("received_at")),
        "received_date",
    )
    baseline = _bin_counts(ledger).withColumnRenamed("count", "stored")

    b = F.coalesce("stored", F.lit(0)) + _SMOOTHING
    n = F.col("count") + _SMOOTHING
    observed_terms, empty_terms = (
        {
            "b": b,
            "n": count,
            "b_log": b * F.log(b / count),
            "n_log": count * F.log(b / count),
        }
        for count in (n, F.lit(_SMOOTHING))
    )
    in_baseline = F.isnotnull("stored").cast("int")
    baseline_sums = baseline.groupBy("feature").agg(
        *(F.sum(empty_terms[x]).alias(x) for x in empty_terms)
    )
    corrections = (
        lookup_join(daily_counts, baseline, ["feature", "bin"])
        .groupBy("received_date", "feature")
        .agg(
            F.sum("count").alias("tx_count"),
            F.sum(F.col("count") * (1 - in_baseline)).alias("unseen_count"),
            *(
                F.sum(observed_terms[x] - in_baseline * empty_terms[x]).alias(
                    f"more_{x}"
                )
                for x in observed_terms
            ),
        )
    )
    totals = {x: F.coalesce(x, F.lit(0.0)) + F.col(f"more_{x}") for x in observed_terms}
    psi = F.greatest(
        totals["b_log"] / totals["b"] - totals["n_log"] / totals["n"], F.lit(0.0)
    )
    return corrections.join(baseline_sums, "feature", "left").select(
        "received_date",
        "feature",
        "tx_count",
        "unseen_count",
        psi.alias("stability_index"),
    )


def _bin_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    features = {
        "merchant_category": F.col("merchant_category"),
        "location": F.col("location"),
        "hour": F.hour("event_time"),
        "amount": sum((F.col("amount") > edge).cast("int") for edge in AMOUNT_EDGES),
    }
    bins = (
        named_struct(feature=name, bin=value.cast("string"))
        for name, value in features.items()
    )
    return (
        df.select(*group_cols, explode_structs(bins))
        .groupBy(*group_cols, "feature", "bin")
        .count()
    )
