"""Tests that archiving rewrites only the files containing rows older than the cutoff."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.builders import make_alert, make_dataframe, transaction, write_tables
from tests.compare import collect_rows
from txnwatch.jobs.retention import archive_before, read_archive
from txnwatch.schemas import ALERTS, CORE_TABLES, LEDGER, VALIDATED
from txnwatch.sources.parquet import ParquetStore
from txnwatch.sources.tables import TableFolder


def payment_on(day):
    return transaction(str(day), time=f"2024-01-{day:02}T10:00")


def load(store, *days):
    """Append one file to each table, with one row for each given day of January."""
    for table in (LEDGER, VALIDATED):
        store.append(
            table, make_dataframe(store.spark, table, [payment_on(day) for day in days])
        )
    store.append(
        ALERTS,
        make_dataframe(
            store.spark, ALERTS, [make_alert(day, str(day)) for day in days]
        ),
    )


def collect_days(df):
    return sorted(int(day) for (day,) in collect_rows(df, "transaction_id"))


def list_data_files(store):
    return {file for table in CORE_TABLES for file in store.read(table).inputFiles()}


def test_archiving_leaves_newer_files_unchanged(spark, tmp_path):
    root = tmp_path / "live store"
    archive_path = str(tmp_path / "archive")
    store = ParquetStore(spark, str(root))
    load(store, 20, 21)
    newer_files = list_data_files(store)
    load(store, 1, 2, 3)

    archive_before(store, archive_path, date(2024, 1, 2))
    files_after_first_run = list_data_files(store)
    assert newer_files < files_after_first_run
    archive_before(store, archive_path, date(2024, 1, 3))
    assert newer_files < list_data_files(store) < files_after_first_run

    # A copy of the store that excludes all superseded paths still contains every live row.
    superseded_paths = {
        path.removeprefix("file:")
        for table in CORE_TABLES
        for path in store.superseded(table)
    }
    assert len(superseded_paths) == 2 * len(CORE_TABLES)

    def ignore_superseded(folder, names):
        return [name for name in names if f"{folder}/{name}" in superseded_paths]

    store_copy = ParquetStore(
        spark, str(shutil.copytree(root, tmp_path / "copy", ignore=ignore_superseded))
    )
    assert list_data_files(store_copy) == {
        f"file://{file}" for file in (tmp_path / "copy").rglob("*.parquet")
    }
    for table in CORE_TABLES:
        assert collect_days(store_copy.read(table)) == [3, 20, 21]
        assert collect_days(read_archive(spark, archive_path, table)) == [1, 2]

    assert (
        store.insert(
            LEDGER, make_dataframe(spark, LEDGER, [payment_on(20), payment_on(22)])
        )
        == 1
    )
    assert store.compact(LEDGER) == 4
    assert [Path(folder).name for folder in store.superseded(LEDGER)] == [
        "v0",
        "v1",
        "v2",
    ]


def test_base_table_without_expired_rows_is_still_read_in_place(spark, tmp_path):
    base = TableFolder(
        spark, write_tables(tmp_path / "base", {LEDGER.name: [payment_on(20)]})
    )
    store = ParquetStore(spark, str(tmp_path / "store"), base)
    load(store, 1)
    archive_before(store, str(tmp_path / "archive"), date(2024, 1, 2))
    assert store.ledger.inputFiles() == base.ledger.inputFiles()
    assert collect_days(store.ledger) == [20] and collect_days(store.alerts) == []


def test_replace_files_rejects_files_from_another_table(store):
    load(store, 1)
    with pytest.raises(ValueError, match="not part of"):
        store.replace_files(LEDGER, store.alerts.inputFiles(), store.ledger, "row_date")
