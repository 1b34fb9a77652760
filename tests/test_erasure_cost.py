"""Test that erasure shuffles only the rows that are candidates for deletion."""

from __future__ import annotations

from tests.builders import at, make_normal_transactions, make_dataframe, write_tables
from tests.compare import assert_same_rows, collect_rows, stage_figures
from txnwatch.jobs.privacy import erase_users
from txnwatch.plans.sandbox import Sandbox
from txnwatch.runtime.session import settings
from txnwatch.schemas import ERASURE_REQUESTS, LEDGER, VALIDATED


def test_retained_rows_are_not_shuffled(spark, tmp_path):
    transactions = make_normal_transactions(20_000, users=200)
    erased_user_id = transactions[0]["user_id"]
    request = {"request_id": 1, "user_id": erased_user_id, "requested_at": at("12:00")}
    sandbox = Sandbox(
        spark,
        write_tables(
            tmp_path, {LEDGER.name: transactions, VALIDATED.name: transactions}
        ),
    )
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        stage_figures(spark, "shuffleWriteRecords") as shuffle_record_counts,
    ):
        erase_users(sandbox.store, make_dataframe(spark, ERASURE_REQUESTS, [request]))
    assert sum(shuffle_record_counts) < 5000
    retained_rows = collect_rows(
        sandbox.given.ledger.filter(f"user_id <> '{erased_user_id}'")
    )
    assert len(retained_rows) == 19_900
    for table in (LEDGER, VALIDATED):
        assert_same_rows(collect_rows(sandbox.store.read(table)), retained_rows)
