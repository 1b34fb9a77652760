"""Helpers for comparing Spark results with expected rows and DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.builders import INPUT_TABLES


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(folder) / f"{table.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table.name)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def track_rows_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is filled on exit with the input row count of each stage in the block."""
    return stage_figures(spark, "inputRecords")


@contextmanager
def stage_figures(spark: SparkSession, *metrics: str) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the sum of `metrics` for each stage in the block."""
    context = spark.sparkContext._jsc.sc()
    start_job = context.dagScheduler().numTotalJobs()
    totals = []
    yield totals
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    end_job = context.dagScheduler().numTotalJobs()
    stages = {
        stage
        for job in range(start_job, end_job)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Spark quickly evicts skipped stages from its status store.
    tracked_stages = filter(tracker.getStageInfo, stages)
    attempts = map(context.statusStore().lastStageAttempt, tracked_stages)
    totals += (
        sum(getattr(attempt, name)() for name in metrics) for attempt in attempts
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that `df` has the same columns and rows as the result of `query` in DuckDB."""
    with connect(folder) as connection:
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_same_rows(collect_rows(df), expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]
