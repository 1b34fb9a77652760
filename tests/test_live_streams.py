"""Test output timing, watermarks and state eviction in streaming queries."""

from __future__ import annotations

import time
from functools import partial

import pytest

from tests.builders import StreamSource, make_alert, at, payload, transaction
from tests.compare import collect_rows
from txnwatch.schemas import ALERTS, LEDGER, MESSAGES
from txnwatch.streaming import behaviour, carried, matching, monitors
from txnwatch.streaming.runner import StreamRun, StopCondition


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamSource(spark, tmp_path, MESSAGES)


@pytest.fixture
def catch_up(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"), StopCondition.CAUGHT_UP)


def test_validation_waits_for_both_watermarks_to_pass_hold_period(
    spark, store, catch_up, tmp_path
):
    ledger_source = StreamSource(spark, tmp_path, LEDGER)
    alert_source = StreamSource(spark, tmp_path, ALERTS)

    def run_validation():
        matching.validate_continuously(
            ledger_source.stream, alert_source.stream, store, catch_up
        )
        return collect_rows(store.validated, "transaction_id")

    ledger_source.deliver(
        [transaction("clean"), transaction("blocked"), transaction("new", time="11:00")]
    )
    alert_source.deliver([make_alert(1, "another")])
    assert run_validation() == []
    # Spark does not checkpoint per-input watermarks, so both inputs need new data after a restart.
    ledger_source.deliver([transaction("newer", time="11:01")])
    alert_source.deliver(
        [
            {**make_alert(2, "blocked"), "detection_time": at("10:15")},
            {**make_alert(3, "clean"), "detection_time": at("10:15:00.000001")},
            {**make_alert(4, "another"), "detection_time": at("11:00")},
        ]
    )
    assert run_validation() == [("clean",)]


def test_idle_alert_stream_does_not_block_validation(spark, store, catch_up, tmp_path):
    ledger_source = StreamSource(spark, tmp_path, LEDGER)
    alert_source = StreamSource(spark, tmp_path, ALERTS)
    ledger_source.deliver(
        [transaction(ts, time=ts) for ts in ("10:00", "19:42", "19:44", "21:00")]
    )
    matching.validate_continuously(
        ledger_source.stream, alert_source.stream, store, catch_up
    )
    assert sorted(collect_rows(store.validated, "transaction_id")) == [
        ("10:00",),
        ("19:42",),
    ]
    state_df = spark.read.format("statestore").load(f"{catch_up.checkpoint}/holding")
    assert state_df.count() == 2


def test_matching_writes_each_alert_once_and_evicts_its_state(
    spark, store, catch_up, tmp_path
):
    ledger_source = StreamSource(spark, tmp_path, LEDGER)
    alert_source = StreamSource(spark, tmp_path, ALERTS)

    def run_matching():
        matching.match_alerts(
            alert_source.stream, ledger_source.stream, store, catch_up
        )
        return sorted(
            collect_rows(store.read(matching.MATCHED_ALERTS), "alert_id", "is_matched")
        )

    def read_state():
        return spark.read.format("statestore").load(f"{catch_up.checkpoint}/matching")

    ledger_source.deliver([transaction("a")])
    alert_source.deliver(
        [
            make_alert(1, "a"),
            make_alert(2, "b"),
            *(make_alert(n, "hot") for n in range(10, 70)),
        ]
    )
    assert run_matching() == [(1, True)]
    assert (
        len(
            set(
                collect_rows(
                    read_state().filter("key.transaction_id = 'hot'"), "partition_id"
                )
            )
        )
        == 3
    )
    ledger_source.deliver(
        [transaction("b", time="10:10"), transaction("c", time="13:00")]
    )
    unmatched = [(alert_id, False) for alert_id in range(10, 70)]
    assert run_matching() == [(1, True), (2, True), *unmatched]
    # Both alerts arrive three hours late.
    alert_source.deliver([make_alert(3, "a"), make_alert(4, "unknown")])
    assert run_matching() == [(1, True), (2, True), (3, True), (4, False), *unmatched]
    assert read_state().isEmpty()


def test_micro_batch_writes_only_changed_locations(
    spark, inbox, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(carried, "_CHANGES_PER_FOLD", 2)
    inbox.send(*(payload(f"first {user}", str(user)) for user in range(30)))
    send_callbacks = [
        partial(inbox.send, payload(f"jump {n}", str(n), location="Y"))
        for n in range(2)
    ]
    run = StreamRun(
        str(tmp_path / "checkpoint"), StopCondition.CAUGHT_UP, feed=send_callbacks
    )
    behaviour.alert_location_jumps(inbox.stream, store, run)
    jumps_df = store.read(behaviour.LOCATION_JUMPS)
    actual = collect_rows(jumps_df, "transaction_id", "previous_transaction_id")
    assert sorted(actual) == [("jump 0", "first 0"), ("jump 1", "first 1")]
    assert spark.read.parquet(f"{run.checkpoint}/last_positions_changes/2").count() == 1


def test_watchlist_routes_payments_already_stored_by_detector(
    spark, inbox, store, catch_up
):
    def create_df(table, *rows):
        return spark.createDataFrame(list(rows), table.ddl)

    store.append(
        LEDGER, create_df(LEDGER, transaction("a"), transaction("b", time="2999-01-01"))
    )
    store.append(ALERTS, create_df(ALERTS, make_alert(1, "a"), make_alert(2, "b")))
    behaviour.route_watched_payments(inbox.stream, store, catch_up)
    store.append(
        LEDGER, create_df(LEDGER, {**transaction("new"), "processing_time": None})
    )
    inbox.send(payload("a"), payload("new"), payload("by another", user="v"))
    behaviour.route_watched_payments(inbox.stream, store, catch_up)
    queue_df = store.read(behaviour.WATCH_QUEUE)
    assert collect_rows(queue_df, "transaction_id", "flagged_count") == [("new", 2)]


def test_heavy_hitter_summary_stays_bounded_across_restarts(spark, inbox, catch_up):
    for batch_id in range(3):
        users = ["heavy"] * 30 + [f"light {batch_id}/{i}" for i in range(70)]
        inbox.send(*(payload("t", user) for user in users), None)
        heavy_hitters_df = monitors.monitor_heavy_users(
            inbox.stream, catch_up, share=0.25, summary_size=9
        )
    [(user, estimate, total)] = collect_rows(heavy_hitters_df)
    assert (user, total) == ("heavy", 300)
    assert 90 - total / 10 <= estimate <= 90
    assert (
        spark.read.parquet(f"{catch_up.checkpoint}/user_counts/after-2").count()
        <= 9 + 1
    )
