"""Tests for keyed writes to Parquet, catalog tables and Spark's bundled in-memory Derby."""

from __future__ import annotations

import uuid
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import make_alert, make_dataframe, money, payload, transaction
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from txnwatch.jobs.setup import load_tables
from txnwatch.jobs.validation import run_validation
from txnwatch.operators.joins import non_fraud_transactions
from txnwatch.operators.messages import as_payments
from txnwatch.operators.rules import detect_fraud
from txnwatch.operators.skew import lookup_join
from txnwatch.runtime import workspace
from txnwatch.runtime.session import settings
from txnwatch.schemas import ALERTS, CORE_TABLES, LEDGER, MESSAGES
from txnwatch.sources import store as store_module
from txnwatch.sources.bucketed import BucketedStore
from txnwatch.sources.jdbc import JdbcStore
from txnwatch.sources.parquet import ParquetStore
from txnwatch.sources.tables import TableFolder


@pytest.fixture(params=["parquet", "bucketed", "database"])
def any_store(request, spark, store):
    if request.param == "parquet":
        return store
    database = f"books_{uuid.uuid4().hex}"
    if request.param == "bucketed":
        return BucketedStore(spark, database, buckets=4)
    url = f"jdbc:derby:memory:{database};create=true"
    return JdbcStore(spark, url, names={LEDGER.name: "transactions"}, read_tasks=3)


def make_ledger_df(spark, *rows):
    return make_dataframe(spark, LEDGER, rows)


def test_new_table_is_empty_with_expected_schema(any_store):
    any_store.create(LEDGER)
    assert any_store.ledger.dtypes == list(LEDGER.columns.items())
    assert any_store.ledger.isEmpty()


def test_first_write_wins_and_incomplete_rows_are_rejected(spark, any_store):
    first_df = make_ledger_df(
        spark,
        transaction("a", time="10:01", amount=2),
        transaction("a", time="10:00", amount=1),
        transaction("no user", user=None),
    )
    second_df = make_ledger_df(
        spark, transaction("a", amount=3), transaction("b", amount=None)
    )
    assert any_store.insert(LEDGER, first_df, first_by=["event_time"]) == 1
    assert any_store.insert(LEDGER, second_df, micro_batch=True) == 1
    any_store.create(LEDGER)
    stored_rows = collect_rows(any_store.ledger, "transaction_id", "amount")
    assert_same_rows(stored_rows, [("a", money("1.00")), ("b", None)])


def test_load_is_idempotent_and_validation_runs(awkward, any_store, tmp_path):
    assert load_tables(any_store, awkward)[LEDGER.name] == 320
    assert set(load_tables(any_store, awkward).values()) == {0}
    for table in CORE_TABLES:
        assert_same_rows(
            collect_rows(any_store.read(table)), collect_rows(awkward.read(table))
        )
    inserted = run_validation(any_store, str(tmp_path)).inserted
    assert (
        any_store.validated.count()
        == awkward.validated.count() + inserted
        > inserted
        > 0
    )


def test_insert_alerts_deduplicates_and_assigns_unique_ids(
    spark, any_store, monkeypatch
):
    monkeypatch.setattr(store_module, "_ALERTS_PER_TASK", 4)
    any_store.append(ALERTS, make_dataframe(spark, ALERTS, [make_alert(40, "a")]))
    rows = [transaction("a", amount=6000), transaction("b", amount=7000, location="Y")]
    alerts_df = detect_fraud(as_payments(make_ledger_df(spark, *rows, *rows)))
    assert any_store.insert_alerts(alerts_df) == 5
    assert any_store.insert_alerts(alerts_df) == 0
    ids = {row.alert_id for row in any_store.alerts.collect()}
    assert (len(ids), min(ids)) == (6, 40)


def test_alert_ids_fill_gap_when_max_id_is_used(spark, store):
    existing_ids = [2**63 - 1, 2**63 - 2, 2**63 - 7]
    store.append(
        ALERTS,
        make_dataframe(
            spark, ALERTS, [make_alert(alert_id, "old") for alert_id in existing_ids]
        ),
    )
    high_value_df = make_ledger_df(
        spark, *(transaction(transaction_id, amount=6000) for transaction_id in "abc")
    )
    assert store.insert_alerts(detect_fraud(as_payments(high_value_df))) == 3
    assert store.alerts.select("alert_id").distinct().count() == 6


def test_validating_bucketed_tables_shuffles_only_alerts(spark):
    bucketed_store = BucketedStore(spark, "bucketed_books", buckets=3)
    for table in CORE_TABLES:
        bucketed_store.create(table)
    non_fraud_df = non_fraud_transactions(bucketed_store.ledger, bucketed_store.alerts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            non_fraud_df.join(bucketed_store.validated, "transaction_id", "left_anti")
        )
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 1)


def test_failed_write_leaves_no_rows(spark, store):
    df = make_ledger_df(spark, transaction("a"), transaction("b")).repartition(2)
    with pytest.raises(Exception, match="made up"):
        store.insert(
            LEDGER, df.filter("transaction_id = 'a' OR raise_error('made up') IS NULL")
        )
    assert store.ledger.isEmpty()


def test_validation_fails_when_alert_table_is_missing(spark, store, tmp_path):
    store.append(LEDGER, make_ledger_df(spark, transaction("a")))
    with pytest.raises(FileNotFoundError, match=ALERTS.name):
        run_validation(store, str(tmp_path))
    with pytest.raises(FileNotFoundError, match=ALERTS.name):
        TableFolder(spark, str(tmp_path)).stream(ALERTS)


def test_empty_insert_writes_no_file(spark, store, tmp_path):
    assert store.insert(LEDGER, make_ledger_df(spark)) == 0
    assert not list(tmp_path.rglob("*.parquet"))


def test_small_micro_batches_share_a_folder_readable_as_plain_parquet(
    spark, store, tmp_path
):
    store.insert(
        LEDGER, make_ledger_df(spark, *map(transaction, "abcdef")).repartition(3)
    )
    for transaction_ids in ("efgh", "ijkl"):
        store.insert(
            LEDGER,
            make_ledger_df(spark, *map(transaction, transaction_ids)),
            micro_batch=True,
        )
    folder = tmp_path / "store" / LEDGER.name / "v0"
    assert [
        len(list(subfolder.glob("*.parquet"))) for subfolder in folder.iterdir()
    ] == [3]
    assert spark.read.parquet(str(folder)).count() == store.ledger.count() == 12


def test_create_rejects_schema_mismatch(store):
    store.create(LEDGER)
    with pytest.raises(ValueError, match="other columns"):
        store.create(replace(ALERTS, name=LEDGER.name))


def test_compaction_preserves_rows_and_retains_superseded_version(spark, store):
    for transaction_id in "abc":
        store.append(LEDGER, make_ledger_df(spark, transaction(transaction_id)))
    original_df = store.ledger
    assert store.compact(LEDGER) == 3
    assert len(store.ledger.inputFiles()) == 1
    assert_same_rows(collect_rows(store.ledger), collect_rows(original_df))
    assert [Path(folder).name for folder in store.superseded(LEDGER)] == ["v0"]


def test_upsert_deletes_only_versions_written_by_same_store_instance(
    spark, store, tmp_path
):
    store.upsert(LEDGER, make_ledger_df(spark, transaction("a"), transaction("b")))
    reopened_store = ParquetStore(spark, str(tmp_path / "store"))
    for amount in (20, 30):
        reopened_store.upsert(
            LEDGER, make_ledger_df(spark, transaction("a", amount=amount))
        )
    assert dict(collect_rows(reopened_store.ledger, "transaction_id", "amount")) == {
        "a": 30,
        "b": 10,
    }
    assert [Path(folder).name for folder in reopened_store.superseded(LEDGER)] == ["v1"]


def test_materialize_writes_to_configured_shared_folder(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert all(
        spark.conf.get(workspace.SHARED_FOLDER_SETTING) in file for file in files
    )


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_join_with_empty_table_is_optimized_away(awkward, store):
    store.create(LEDGER)
    joined_df = lookup_join(
        awkward.alerts, store.ledger.select("user_id", "amount"), ["user_id"]
    )
    assert "Join" not in get_physical_plan(joined_df)


def test_single_row_group_archive_is_partitioned_across_all_cores(large_sample):
    num_partitions = (
        large_sample.messages.selectExpr("spark_partition_id()").distinct().count()
    )
    assert num_partitions == large_sample.spark.sparkContext.defaultParallelism
