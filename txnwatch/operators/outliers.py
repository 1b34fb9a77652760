"""High-value thresholds derived from each category's amount distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import floor_div, named_struct
from txnwatch.functions.money import to_cents
from txnwatch.operators.running import CENT_CHUNKS, with_earlier
from txnwatch.operators.skew import lookup_join
from txnwatch.runtime.workspace import materialize

# Prevents floating-point error from clipping a value that equals its limit in exact arithmetic.
_ROUNDING_TOLERANCE = 1e-12


def sigma_clipped_thresholds(
    ledger: DataFrame, sigmas: float = 3, page_size: int = 2**14
) -> DataFrame:
    """Compute a threshold per category by iterative sigma clipping of log amounts.

    Values above mean + `sigmas` standard deviations are removed until convergence. The retained
    values are always a prefix of the sorted amounts, so running sums give the limit for every
    prefix in one pass. Clipping then scans the distinct amounts in descending order, one page of
    `page_size` at a time, skipping fully clipped pages. The ledger is not re-read, however many
    iterations are needed.
    """
    pages = materialize(_build_limit_pages(ledger, sigmas, page_size))
    initial_state = named_struct(
        limit=float("inf"), kept=F.max("kept_through"), rounds=-1, settled=False
    )
    states = pages.groupBy("group").agg(
        F.max("least").alias("least"),
        F.max("kept_through").alias("values"),
        (F.max("page") + 1).alias("walked_page"),
        initial_state.alias("walk"),
    )
    while True:
        states = materialize(_clip_next_page(states, pages))
        if states.filter(~F.col("walk.settled")).isEmpty():
            break
    return states.select(
        "group.merchant_category",
        F.col("walk.kept").alias("kept_count"),
        (F.col("values") - F.col("walk.kept")).alias("removed_count"),
        "walk.rounds",
        (F.exp("walk.limit") * F.col("least") / 100).alias("threshold"),
    )


def _build_limit_pages(ledger: DataFrame, sigmas: float, page_size: int) -> DataFrame:
    """Paginate each category's distinct amounts, each with the clipping limit of its prefix.

    Logarithms are taken relative to the category's minimum amount, which avoids catastrophic
    cancellation in the variance of nearly equal amounts.
    """
    positive_amounts = ledger.filter(F.col("amount") > 0).select(
        F.struct("merchant_category").alias("group"), to_cents("amount").alias("cents")
    )
    min_amounts = positive_amounts.groupBy("group").agg(F.min("cents").alias("least"))
    amounts = lookup_join(
        positive_amounts.groupBy("group", "cents").count(), min_amounts, ["group"]
    )
    log_amount = F.log(F.col("cents") / F.col("least"))
    frequency = F.col("count")
    terms = {
        "rank": F.lit(1),
        "kept": frequency,
        "sum": frequency * log_amount,
        "squares": frequency * log_amount**2,
    }
    _, running_count, running_sum, running_sum_sq = (
        F.col(name) + term for name, term in terms.items()
    )
    mean = running_sum / running_count
    stddev = F.sqrt(F.greatest(running_sum_sq / running_count - mean**2, F.lit(0.0)))
    entry = named_struct(
        kept=running_count, value=log_amount, limit=mean + sigmas * stddev
    )
    return (
        with_earlier(amounts, ["group"], ["cents"], CENT_CHUNKS, sums=terms)
        .groupBy("group", floor_div("rank", page_size).alias("page"))
        .agg(
            F.max("least").alias("least"),
            F.max(running_count).alias("kept_through"),
            F.min(log_amount).alias("lowest"),
            F.sort_array(F.collect_list(entry), asc=False).alias("entries"),
        )
    )


def _clip_next_page(states: DataFrame, pages: DataFrame) -> DataFrame:
    """Advance each unconverged state through the highest unread page with a value in its limit."""
    next_pages = (
        states.filter(~F.col("walk.settled"))
        .join(pages.select("group", "page", "lowest"), "group")
        .filter(
            (F.col("page") < F.col("walked_page"))
            & _is_within_limit(F.col("lowest"), F.col("walk"))
        )
        .groupBy("group")
        .agg(F.max("page").alias("page"))
        .join(pages.select("group", "page", "entries"), ["group", "page"])
    )

    def update_state(state: Column, entry: Column) -> Column:
        next_state = named_struct(
            limit=entry["limit"],
            kept=entry["kept"],
            rounds=state["rounds"] + 1,
            settled=_is_within_limit(entry["value"], entry),
        )
        return F.when(
            ~state["settled"] & _is_within_limit(entry["value"], state), next_state
        ).otherwise(state)

    updates = {
        "walk": F.coalesce(F.aggregate("entries", "walk", update_state), "walk"),
        "walked_page": F.col("page"),
    }
    return (
        states.join(next_pages, "group", "left")
        .withColumns(updates)
        .select(*states.columns)
    )


def _is_within_limit(value: Column, stats: Column) -> Column:
    return value <= stats["limit"] * (1 + _ROUNDING_TOLERANCE)
