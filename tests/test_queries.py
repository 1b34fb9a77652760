"""Run every named query on edge-case and empty tables, comparing with its SQL if available."""

from __future__ import annotations

from functools import partial

import pytest

from tests.compare import assert_matches_sql, get_physical_plan
from tests.parallel import Outcomes, run_cases
from txnwatch.operators.skew import HOT_KEY_ROWS_SETTING
from txnwatch.plans.catalog import named_queries, sql_statements
from txnwatch.runtime.session import settings
from txnwatch.sources.tables import TableFolder

QUERIES = named_queries()
STATEMENTS = sql_statements()

# Force the large-table code paths on small inputs: shuffle joins and hot key splitting.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "25",
}

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def check(tables: TableFolder, name: str) -> None:
    result_df = QUERIES[name](tables.spark, tables.folder)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], tables.folder)
    else:
        result_df.collect()
    assert not [
        operator
        for operator in SLOW_OPERATORS
        if operator in get_physical_plan(result_df)
    ]


@pytest.fixture(scope="module")
def on_awkward(request: pytest.FixtureRequest, awkward: TableFolder) -> Outcomes:
    with settings(awkward.spark, LARGE_DATA_CONF):
        return run_cases(request, partial(check, awkward))


@pytest.fixture(scope="module")
def on_empty(request: pytest.FixtureRequest, empty: TableFolder) -> Outcomes:
    return run_cases(request, partial(check, empty))


@pytest.mark.parametrize("name", QUERIES)
def test_edge_case_tables(on_awkward: Outcomes, name: str) -> None:
    on_awkward[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(on_empty: Outcomes, name: str) -> None:
    on_empty[name].result()


def test_every_sql_statement_has_matching_query() -> None:
    assert set(STATEMENTS) <= set(QUERIES)
