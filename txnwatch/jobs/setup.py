"""Create a store, load existing tables into it, and profile its contents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.columns import explode_structs, named_struct
from txnwatch.operators.relational import union_all
from txnwatch.runtime.session import run_concurrently
from txnwatch.schemas import CORE_TABLES, Table
from txnwatch.sources.store import Store
from txnwatch.sources.tables import TableSource


def create_tables(store: Store, tables: Sequence[Table] = CORE_TABLES) -> None:
    """Create the tables if they do not exist."""
    for table in tables:
        store.create(table)


def load_tables(
    store: Store, source: TableSource, tables: Sequence[Table] = CORE_TABLES
) -> dict[str, int]:
    """Insert source rows whose keys are not in the store; return the inserted count per table."""

    def load_table(table: Table) -> int:
        return store.insert(table, source.read(table), first_by=table.key)

    create_tables(store, tables)
    counts = run_concurrently(
        store.spark, *(partial(load_table, table) for table in tables)
    )
    return {table.name: count for table, count in zip(tables, counts)}


def profile_null_counts(
    source: TableSource, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Return the row count and null count for each column of each table."""

    def profile_table(table: Table) -> DataFrame:
        column_stats = (
            named_struct(
                table_name=table.name,
                column_name=name,
                row_count=F.count("*"),
                null_count=F.count_if(F.isnull(name)),
            )
            for name in table.columns
        )
        return source.read(table).select(explode_structs(column_stats))

    return union_all(map(profile_table, tables))
