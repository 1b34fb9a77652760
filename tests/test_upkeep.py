"""Tests for maintenance jobs: rerunning after a crash gives the same result as a clean run."""

from __future__ import annotations

import hmac
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_alert,
    at,
    make_dataframe,
    messages,
    payload,
    read_rows,
    transaction,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    track_rows_read,
)
from tests.failures import CRASH_MESSAGE, CrashingStore
from tests.parallel import run_cases
from txnwatch.functions.hashing import hmac_key, hmac_sha256
from txnwatch.jobs import daily_totals, privacy, repair, retention
from txnwatch.jobs.messages import route_messages
from txnwatch.jobs.setup import create_tables
from txnwatch.jobs.validation import run_validation
from txnwatch.operators.joins import non_fraud_transactions
from txnwatch.operators.rules import HighValueRule
from txnwatch.plans.catalog import sql_statements
from txnwatch.schemas import (
    ALERTS,
    CORE_TABLES,
    ERASURE_REQUESTS,
    LEDGER,
    MESSAGES,
    QUARANTINE,
    VALIDATED,
)
from txnwatch.sources.parquet import ParquetStore

SQL = sql_statements()


def reopen_store_after_crash(source, folder, crash_after, job):
    """Run the job until a simulated crash, then return a new handle to the same store."""
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE):
        job(CrashingStore(source.spark, f"{folder}/store", source, crash_after))
    return ParquetStore(source.spark, f"{folder}/store", source)


def validation(source, folder):
    job = partial(run_validation, report_folder=f"{folder}/reports")
    store = reopen_store_after_crash(source, folder, VALIDATED, job)
    assert job(store).inserted == 0
    assert_matches_sql(
        store.read_with_origin(VALIDATED), SQL["validation_job"], source.folder
    )
    report_names = {path.stem for path in Path(folder, "reports").glob("[!.]*.csv")}
    assert report_names == {"passed_by_category", "fraud_by_category", "reconciliation"}


def resync(source, folder):
    store = reopen_store_after_crash(
        source, folder, repair.CHANGE_LOG, repair.resync_validated
    )
    changes_df = repair.resync_validated(store)
    assert_same_rows(
        collect_rows(store.read(repair.CHANGE_LOG), *changes_df.columns),
        collect_rows(changes_df),
    )
    expected_df = non_fraud_transactions(source.ledger, source.alerts)
    assert_same_rows(collect_rows(store.validated), collect_rows(expected_df))
    assert repair.resync_validated(store).isEmpty()


def backfill(source, folder):
    store = reopen_store_after_crash(source, folder, ALERTS, repair.backfill_alerts)
    assert repair.backfill_alerts(store).isEmpty()
    added_df = (
        store.read_with_origin(ALERTS)
        .filter("is_new")
        .select("transaction_id", "fraud_type")
    )
    expected_sql = f"SELECT transaction_id, fraud_type FROM ({SQL['alert_backfill']})"
    assert_matches_sql(added_df, expected_sql, source.folder)
    assert store.alerts.groupBy("alert_id").count().filter("count > 1").isEmpty()


def deduplication(source, folder):
    store = reopen_store_after_crash(source, folder, ALERTS, repair.deduplicate_alerts)
    assert repair.deduplicate_alerts(store).filter("copies > 1").isEmpty()
    expected_sql = (
        f"FROM fraud_alerts SEMI JOIN ({SQL['alert_dedup']}) USING (alert_id)"
    )
    assert_matches_sql(store.alerts, expected_sql, source.folder)


def merging_daily_totals(source, folder):
    def job(store, messages=source.messages):
        daily_totals.initialize_daily_totals(store)
        daily_totals.merge_messages(store, messages)

    initial_job = partial(job, messages=source.messages.filter("message_id < 0"))
    store = reopen_store_after_crash(
        source, folder, daily_totals.MERGED_TRANSACTIONS, initial_job
    )
    job(store)
    job(store)
    assert_matches_sql(
        daily_totals.read_daily_totals(store), SQL["daily_totals_upsert"], source.folder
    )


def erasure(source, folder):
    job = partial(privacy.erase_users, requests=source.read(ERASURE_REQUESTS))
    store = reopen_store_after_crash(source, folder, privacy.ERASED_TRANSACTIONS, job)
    # Simulate a later crash point, where only the alerts and reviews remain to be erased.
    for table in (LEDGER, VALIDATED):
        store.replace(table, store.read(table).filter("user_id NOT IN ('ann', 'cy')"))
    expected_sql = f"SELECT table_name, rows_after FROM ({SQL['user_erasure']})"
    assert_matches_sql(
        job(store).select("table_name", "rows_after"), expected_sql, source.folder
    )
    assert job(store).filter("rows_removed > 0").isEmpty()


def archiving(source, folder):
    archive_path = f"{folder}/archive"
    job = partial(
        retention.archive_before, archive=archive_path, cutoff=date(2024, 2, 26)
    )
    # Simulate a previous run that archived some rows but failed before deleting them.
    prearchived_df = source.alerts.filter(
        "transaction_id IS NULL AND date(detection_time) = '2024-02-25'"
    )
    prearchived_df.write.parquet(f"{archive_path}/{ALERTS.name}/row_date=2024-02-25")
    store = reopen_store_after_crash(source, folder, LEDGER, job)
    job(store)
    counts_df = retention.count_rows_by_tier(store, archive_path)
    assert_matches_sql(counts_df, SQL["retention_archive"], source.folder)
    for table in CORE_TABLES:
        archived_df = retention.read_archive(source.spark, archive_path, table).drop(
            "row_date"
        )
        assert_same_rows(
            collect_rows(store.read(table).union(archived_df)),
            collect_rows(source.read(table)),
        )


SCENARIOS = {
    scenario.__name__: scenario
    for scenario in (
        validation,
        resync,
        backfill,
        deduplication,
        merging_daily_totals,
        erasure,
        archiving,
    )
}


@pytest.fixture(scope="module")
def reruns(request, awkward, tmp_path_factory):
    folder = tmp_path_factory.mktemp("reruns")
    return run_cases(request, lambda name: SCENARIOS[name](awkward, folder / name))


@pytest.mark.parametrize("name", SCENARIOS)
def test_rerun_after_crash_is_idempotent(reruns, name):
    reruns[name].result()


def test_archived_alert_ids_are_not_reused(spark, store, tmp_path):
    archive_path = str(tmp_path / "archive")
    create_tables(store)
    for transaction_id in ("first", "second"):
        store.insert(
            LEDGER,
            make_dataframe(spark, LEDGER, [transaction(transaction_id, amount=6000)]),
        )
        repair.backfill_alerts(store, [HighValueRule()])
        retention.archive_before(store, archive_path, date(2024, 2, 1))
    archived_df = retention.read_archive(spark, archive_path, ALERTS).orderBy(
        "alert_id"
    )
    assert collect_rows(archived_df, "transaction_id") == [("first",), ("second",)]


def test_daily_totals_include_transactions_already_ingested_by_detector(spark, store):
    future_dated = {**transaction("old"), "processing_time": at("2999-01-01")}
    store.insert(LEDGER, make_dataframe(spark, LEDGER, [future_dated]))
    daily_totals.initialize_daily_totals(store)
    undated = {**transaction("b"), "processing_time": None}
    store.insert(LEDGER, make_dataframe(spark, LEDGER, [transaction("a"), undated]))
    message_rows = messages(
        [payload(transaction_id) for transaction_id in ("old", "a", "b")]
    )
    daily_totals.merge_messages(store, make_dataframe(spark, MESSAGES, message_rows))
    assert collect_rows(
        daily_totals.read_daily_totals(store), "tx_count", "added_count"
    ) == [(3, 2)]


def test_validation_scans_ledger_once_and_writes_expected_reports(
    spark, store, tmp_path
):
    validated_rows = [transaction(str(i)) for i in range(2000)]
    new_rows = [transaction("new", category="Food"), transaction("bad", amount=6000)]
    store.append(LEDGER, make_dataframe(spark, LEDGER, validated_rows + new_rows))
    store.append(VALIDATED, make_dataframe(spark, VALIDATED, validated_rows))
    store.append(
        ALERTS,
        make_dataframe(spark, ALERTS, [make_alert(1, "bad"), make_alert(2, "bad")]),
    )
    with track_rows_read(spark) as rows_read:
        assert run_validation(store, str(tmp_path)).inserted == 1
    # The validated table is scanned twice: for IDs before the insert, and for amounts after it.
    assert 3 * len(validated_rows) < sum(rows_read) < 3 * len(validated_rows) + 100

    def read_report_lines(name):
        return sorted((tmp_path / f"{name}.csv").read_text().splitlines()[1:])

    assert read_report_lines("fraud_by_category") == ["Gas,1,2,12000.00"]
    expected_passed = [",true,20010.00", "Food,false,10.00", "Gas,false,20000.00"]
    assert read_report_lines("passed_by_category") == expected_passed
    assert read_report_lines("reconciliation") == [
        "alert,26010.00,12000.00,20010.00,-6000.00,false",
        "transaction,26010.00,6000.00,20010.00,0.00,true",
    ]


def test_erasure_deletes_quarantined_rows_and_lists_stale_versions(spark, store):
    create_tables(store)
    store.append(
        LEDGER,
        make_dataframe(
            spark, LEDGER, [transaction("a", "ann"), transaction("b", "bob")]
        ),
    )
    # These payloads are intentionally truncated.
    malformed_messages = messages(
        [payload("c", "ann")[:-9], payload("d", "bob")[:-9], None]
    )
    route_messages(make_dataframe(spark, MESSAGES, malformed_messages), store)
    privacy.erase_users(store, spark.createDataFrame([("ann",)], ["user_id"]))
    assert sorted(collect_rows(store.read(QUARANTINE), "message_id")) == [(1,), (2,)]
    stale_tables = [
        Path(folder).parent.name for folder in privacy.list_stale_version_folders(store)
    ]
    assert stale_tables == [LEDGER.name, QUARANTINE.name]


def test_masking_key_is_not_exposed_in_query_plan(spark):
    # Dummy secret. With an all-zero key, the XOR-padded key equals the HMAC pad itself.
    tokens_df = spark.range(1).select(
        hmac_sha256(F.lit("text"), hmac_key(spark, bytes(8)))
    )
    assert "36363636" not in tokens_df._jdf.queryExecution().toString()


# Both are dummy secrets. The second exceeds the SHA-256 block size.
@pytest.mark.parametrize(
    "secret", [b"made up", b"made up " * 20], ids=["short", "long"]
)
def test_masked_export_replaces_pii_with_hmac_tokens(awkward, tmp_path, secret):
    def compute_token(row, column):
        message = f"{column}:{row[column]}".encode()
        return (
            None
            if row[column] is None
            else hmac.new(secret, message, "sha256").hexdigest()
        )

    exported_df = privacy.export_masked(awkward, str(tmp_path / "export"), secret)
    flagged_ids = {row["transaction_id"] for row in read_rows(awkward.folder, ALERTS)}
    expected = [
        (
            row["transaction_id"],
            compute_token(row, "user_id"),
            compute_token(row, "location"),
            row["event_time"],
            row["merchant_category"],
            row["amount"],
            row["transaction_id"] in flagged_ids,
        )
        for row in read_rows(awkward.folder, LEDGER)
    ]
    assert_same_rows(collect_rows(exported_df), expected)


def test_masking_has_no_default_secret(monkeypatch):
    monkeypatch.delenv(privacy.SECRET_ENV_VAR)
    with pytest.raises(RuntimeError, match=privacy.SECRET_ENV_VAR):
        privacy.get_masking_secret()
