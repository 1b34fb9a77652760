"""Exact arithmetic on monetary amounts, and ratios used in reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnwatch.functions.columns import ColumnOrName, as_column, trunc_div

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"
CENT = Decimal("0.01")


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round to cents, half away from zero, returning null if the amount overflows `AMOUNT_TYPE`."""
    return as_column(amount).try_cast(AMOUNT_TYPE)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a ledger amount to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a ledger amount."""
    return (as_column(cents) * F.lit(CENT)).cast(AMOUNT_TYPE)


def log_magnitude(amount: ColumnOrName) -> Column:
    """Return ln(1 + |amount|), the log-scaled magnitude of a payment or refund."""
    return F.log1p(F.abs(amount))


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast the amount to `TOTAL_TYPE`, replacing null with 0."""
    return F.coalesce(as_column(amount), F.lit(0)).cast(TOTAL_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(as_column(amount).cast(TOTAL_TYPE))


def total_or_zero(amount: ColumnOrName) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return amount_or_zero(total(amount))


def total_where(condition: ColumnOrName, amount: ColumnOrName = "amount") -> Column:
    """Return the exact sum of the amounts in rows matching `condition`, or 0 if there are none."""
    return total_or_zero(F.when(as_column(condition), as_column(amount)))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0 or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0."""
    return ratio(as_column(numerator) * 100, denominator)


def mean(amount: ColumnOrName) -> Column:
    """Return the unrounded mean. Spark's `avg` would round these amounts to six decimal places."""
    return ratio(total(amount), F.count(amount))


def rounded_ratio(numerator: ColumnOrName, count: ColumnOrName, scale: int) -> Column:
    """Return `numerator / count` rounded once, half away from zero, or null if `count` is 0.

    Uses integer division to avoid double rounding: decimal division already rounds its result,
    and rounding again to `scale` places can be off by one in the last digit.
    """
    numerator = as_column(numerator)
    count = as_column(count)
    unscaled_abs = trunc_div(F.abs(numerator) * (2 * 10**scale) + count, count * 2)
    unscaled = F.when(numerator < 0, -unscaled_abs).otherwise(unscaled_abs)
    return F.when(count > 0, unscaled * F.lit(Decimal(1).scaleb(-scale)))
