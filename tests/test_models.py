"""Tests for the machine learning jobs, evaluated on held-out data."""

from __future__ import annotations

import csv
import json
import math
import random
from pathlib import Path

import numpy as np
import pytest

from tests.builders import (
    StreamSource,
    at,
    make_dataframe,
    payload,
    read_rows,
    transaction,
    write_tables,
)
from tests.compare import assert_same_rows, collect_rows
from txnwatch.functions.times import DAY, MINUTE, time_literal
from txnwatch.models import fraud, segments
from txnwatch.models.anomaly import anomaly_scores
from txnwatch.models.forecast import hourly_forecast
from txnwatch.operators.backtest import latest_verdicts
from txnwatch.plans import learning
from txnwatch.plans.learning import DEFAULT_TRAINING_CUTOFF
from txnwatch.runtime.workspace import get_shared_folder
from txnwatch.schemas import LEDGER, MESSAGES, REVIEWS
from txnwatch.sources.tables import TableFolder
from txnwatch.streaming.runner import StreamRun, StopCondition
from txnwatch.streaming.scoring import SCORES, score_messages


def reference_auc(scores_df, tables):
    labeled_scores = collect_rows(
        scores_df.join(latest_verdicts(tables.reviews), "transaction_id"),
        "score",
        "verdict",
    )
    positives = np.array([score for score, is_fraud in labeled_scores if is_fraud])
    negatives = np.array([score for score, is_fraud in labeled_scores if not is_fraud])
    return (1 + np.sign(positives[:, None] - negatives).mean()) / 2


def test_classifier_ranks_holdout_fraud_high_and_reports_auc(large_sample, tmp_path):
    scores_df = fraud.classify_transactions(
        large_sample, DEFAULT_TRAINING_CUTOFF, str(tmp_path)
    )
    holdout_rows = [
        row
        for row in read_rows(large_sample.folder, LEDGER)
        if row["event_time"] >= DEFAULT_TRAINING_CUTOFF
    ]
    assert scores_df.where("score BETWEEN 0 AND 1").count() == len(holdout_rows)
    auc = reference_auc(scores_df, large_sample)
    assert auc >= 0.82
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)


def test_triage_ranks_confirmed_alerts_first(large_sample):
    queue_df = learning.alert_triage_model(large_sample.spark, large_sample.folder)
    assert reference_auc(queue_df, large_sample) >= 0.8


def test_streaming_scores_rank_fraud_high(large_sample):
    scores_df = learning.model_scoring_stream(large_sample.spark, large_sample.folder)
    assert reference_auc(scores_df, large_sample) >= 0.7


def test_reviews_at_or_after_cutoff_do_not_affect_scores(awkward, tmp_path):
    tables = {
        LEDGER.name: read_rows(awkward.folder, LEDGER),
        REVIEWS.name: [
            r
            for r in read_rows(awkward.folder, REVIEWS)
            if r["reviewed_at"] < DEFAULT_TRAINING_CUTOFF
        ],
    }
    filtered_tables = TableFolder(
        awkward.spark, write_tables(tmp_path / "tables", tables)
    )
    assert_same_rows(
        collect_rows(
            fraud.classify_transactions(
                awkward, DEFAULT_TRAINING_CUTOFF, str(tmp_path / "with")
            )
        ),
        collect_rows(
            fraud.classify_transactions(
                filtered_tables, DEFAULT_TRAINING_CUTOFF, str(tmp_path / "without")
            )
        ),
    )


def test_identical_payments_get_same_score_across_restart(awkward, store, tmp_path):
    model_path = str(tmp_path / "model")
    source = StreamSource(awkward.spark, tmp_path, MESSAGES)
    fraud.fit_payment_scorer(awkward, DEFAULT_TRAINING_CUTOFF).save(
        awkward.spark, model_path
    )
    unseen = payload("unseen", amount=1e30, location="Atlantis", category=None)
    for batch in ([payload("a"), unseen], [payload("a", amount=9000), payload("b")]):
        source.send(*batch)
        run = StreamRun(str(tmp_path / "checkpoint"), StopCondition.CAUGHT_UP)
        score_messages(source.stream, store, run, model_path)
    score_a, score_b, unseen_score = (
        row.score for row in sorted(store.read(SCORES).collect())
    )
    assert score_a == score_b
    assert 0 <= unseen_score <= 1


def test_segments_explain_sufficient_feature_variance(sample):
    users = learning.user_segments(sample.spark, sample.folder).toPandas()
    features = users[list(segments.SEGMENT_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(users.segment).transform("mean")
    assert set(users.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.55 * (scaled**2).to_numpy().sum()


def test_segmentation_with_fewer_distinct_feature_vectors_than_segments(
    spark, tmp_path
):
    ledger = [
        transaction("a", "owl", "05:59", amount=-9, location="X"),
        transaction("b", "owl", "06:00", amount=None, location="Y"),
        transaction("c", "twin 1", amount=None, location=None),
        transaction("d", "twin 2", amount=None, location=None),
    ]
    folder = write_tables(tmp_path, {LEDGER.name: ledger})
    night_user, identical_user_1, identical_user_2 = sorted(
        learning.user_segments(spark, folder).collect()
    )
    assert night_user[1:5] == pytest.approx((math.log(2), math.log(10), 0.5, 0.5))
    assert identical_user_1[1:5] == (0, 0, 0, 0)
    assert night_user.segment != identical_user_1.segment == identical_user_2.segment


def test_forecast_captures_seasonality_without_data_leakage(large_sample):
    ledger_df = large_sample.ledger
    hours = hourly_forecast(ledger_df, DEFAULT_TRAINING_CUTOFF, 21 * DAY).collect()
    error = sum(abs(hour.forecast_count - hour.actual_count) for hour in hours)
    tolerance = sum(
        0.05 * h.actual_count + 1.3 * math.sqrt(h.actual_count + 1) for h in hours
    )
    assert len(hours) == 168
    assert error <= tolerance
    train_df = ledger_df.where(
        ledger_df.event_time < time_literal(DEFAULT_TRAINING_CUTOFF)
    )
    train_only_forecast = collect_rows(
        hourly_forecast(train_df, DEFAULT_TRAINING_CUTOFF, 21 * DAY),
        "hour_start",
        "forecast_count",
    )
    assert_same_rows(
        train_only_forecast, [(hour.hour_start, hour.forecast_count) for hour in hours]
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(1)
    user_profiles = {"small": (10, "X", "Gas"), "large": (4000, "Y", "Travel")}
    baseline = [
        transaction(
            f"{user}/{day}",
            user,
            at("10:00") + day * DAY,
            round(amount * rng.uniform(0.8, 1.2), 2),
            location,
            category,
        )
        for user, (amount, location, category) in user_profiles.items()
        for day in range(1, 80)
    ]
    anomalies = [
        transaction("amount", "small", "10:00", amount=4000),
        transaction("location", "small", "10:20", location="Y"),
        transaction("category", "small", "10:40", category=None),
        transaction("time", "small", "03:00", amount=None),
        *(
            transaction(f"pace {n}", "small", at("11:00") + n * MINUTE)
            for n in range(5)
        ),
    ]
    scored_rows = anomaly_scores(
        make_dataframe(spark, LEDGER, baseline + anomalies)
    ).collect()
    top_rows = sorted(scored_rows, key=lambda row: -row.score)[: len(anomalies)]
    assert len(scored_rows) == len(baseline) + len(anomalies)
    assert all(row.transaction_id.startswith(row.main_reason) for row in top_rows)


def test_new_locations_get_equally_high_surprise_scores(spark):
    locations = ["Belquoria"] * 40 + ["Galdrune", "Norway"]
    rows = [
        transaction(str(day), time=at("10:00") + day * DAY, location=location)
        for day, location in enumerate(locations)
    ]
    scores_df = anomaly_scores(make_dataframe(spark, LEDGER, rows))
    surprise_by_id = dict(
        collect_rows(scores_df, "transaction_id", "location_surprise")
    )
    assert surprise_by_id["0"] < 0.1
    assert (
        surprise_by_id["40"]
        == surprise_by_id["41"]
        == pytest.approx(-math.log(3 / 42 / 44))
    )


def test_fit_converges_with_one_weight_per_feature(large_sample):
    vectorizer, classifier = fraud.fit_payment_scorer(
        large_sample, DEFAULT_TRAINING_CUTOFF
    ).model.stages
    assert classifier.summary.totalIterations < classifier.getMaxIter()
    assert classifier.numFeatures == len(set(vectorizer.vocabulary))


def test_segment_csv_summarizes_returned_users(sample):
    users = learning.user_segments(sample.spark, sample.folder).collect()
    files = Path(get_shared_folder(sample.spark)).glob("txnwatch/run-*/segments.csv")
    latest_file = max(files, key=lambda path: path.stat().st_mtime)
    summary_rows = list(csv.DictReader(latest_file.read_text().splitlines()))
    assert [row["segment"] for row in summary_rows] == list("01234")
    for row in summary_rows:
        members = [user for user in users if user.segment == int(row["segment"])]
        payment_count = sum(math.exp(user.log_count) for user in members)
        assert int(row["user_count"]) == len(members)
        for feature in segments.SEGMENT_FEATURES:
            assert float(row[feature]) == pytest.approx(
                np.mean([user[feature] for user in members])
            )
        flagged_count = sum(user.flagged_count for user in members)
        assert float(row["flagged_share"]) == pytest.approx(
            flagged_count / payment_count
        )
