"""Test the reads, rejections and writes of incremental loads into a populated store."""

from __future__ import annotations

import pytest

from tests.builders import StreamSource, at, payload
from tests.compare import assert_matches_sql, collect_rows
from txnwatch.plans import streams
from txnwatch.plans.catalog import load_sql_statement
from txnwatch.schemas import ALERTS, LEDGER, MESSAGES, REVIEWS
from txnwatch.streaming import verdicts
from txnwatch.streaming.runner import StreamRun, StopCondition


def test_daily_batches_insert_only_new_rows_with_increasing_alert_ids(awkward):
    inserted_df = streams.incremental_insert_stream(awkward.spark, awkward.folder)
    expected_sql = load_sql_statement("expected_writes.sql")
    assert_matches_sql(inserted_df.drop("alert_id"), expected_sql, awkward.folder)
    new_alerts = sorted(
        collect_rows(inserted_df.filter("alerted"), "delivery_date", "alert_id")
    )
    ids = [
        max(collect_rows(awkward.alerts, "alert_id"))[0],
        *(alert_id for _, alert_id in new_alerts),
    ]
    assert len(ids) > 2 and ids == sorted(set(ids))


def test_late_review_corrects_stored_validity_intervals(spark, store, tmp_path):
    def make_reviews(*rows):
        return [
            dict(zip(REVIEWS.columns, (n, "t", at(time), verdict)))
            for n, time, verdict in rows
        ]

    def run_and_collect_history():
        run = StreamRun(str(tmp_path / "checkpoint"), StopCondition.CAUGHT_UP)
        verdicts.track_verdicts(review_source.stream, store, run)
        return sorted(
            collect_rows(verdicts.get_verdict_history(store).drop("transaction_id"))
        )

    review_source = StreamSource(spark, tmp_path, REVIEWS)
    review_source.deliver(
        make_reviews((1, "10:00", True), (4, "12:00", True), (5, "13:00", None))
    )
    assert run_and_collect_history() == [(1, True, 2, 1, at("10:00"), None)]
    review_source.deliver(
        make_reviews((3, "12:00", False), (1, "10:00", True), (2, "11:00", True))
    )
    assert run_and_collect_history() == [
        (1, True, 2, 1, at("10:00"), at("12:00")),
        (2, False, 1, 3, at("12:00"), at("12:00")),
        (3, True, 1, 4, at("12:00"), None),
    ]
