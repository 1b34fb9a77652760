"""Small general-purpose DataFrame operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import explode_structs


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def constant_rows(spark: SparkSession, records: Iterable[Column]) -> DataFrame:
    """Build a small DataFrame from literal structs, e.g. a report's default rows."""
    return spark.range(1, numPartitions=1).select(explode_structs(records))


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge the columns of single-row DataFrames into one row, computing them concurrently."""
    unioned = union_all(summaries)
    return unioned.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Return the first row per key by `order_by`, with an optional row count in `count_col`.

    Uses an aggregate rather than a window, so duplicates are combined before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    count_aggs = [F.count("*").alias(count_col)] if count_col else []
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return (
        df.groupBy(*key_cols)
        .agg(first_row, *count_aggs)
        .select("*", "_first.*")
        .drop("_first")
    )


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows by `order_by`, with a 1-based row number in `place`."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
