"""Small general-purpose column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def trunc_div(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, divisor)


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact floor division, rounding down even for negative dividends."""
    dividend = as_column(dividend)
    return trunc_div(dividend, F.lit(divisor)) - (dividend % divisor < 0).cast("bigint")


def evaluate_once(expression: Column) -> Column:
    """Force an expensive expression to be evaluated only once per row.

    Catalyst inlines a projected expression into every filter and projection that references it.
    Generators are never inlined, so the expression is wrapped in a single-element `explode`.
    """
    return F.explode(F.array(expression))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if reused or referenced in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum a count column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))


def desc_with_tie_breakers(sort_col: str, *tie_breakers: str) -> list[Column]:
    """Return a deterministic ordering: `sort_col` descending, then tie breakers, nulls last."""
    return [F.desc(sort_col), *(F.asc_nulls_last(name) for name in tie_breakers)]


def named_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs into one row per struct and one column per field."""
    return F.inline(F.array(*structs))
