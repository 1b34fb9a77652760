"""Test that drill optimisations limit data movement without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import at
from tests.compare import assert_same_rows, collect_rows
from txnwatch.functions.times import time_literal
from txnwatch.operators import skew
from txnwatch.operators.rules import TravelRule
from txnwatch.runtime.session import settings
from txnwatch.schemas import LEDGER


@pytest.mark.parametrize(("words", "most"), [(1000, 1300), (8, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(skew, "_MAX_FILTER_WORDS", words)
    df = spark.range(10_000).select("id", F.nullif("id", F.lit(0)).alias("key"))
    bloom_filter = skew.KeyBloomFilter.of(df.filter("id % 10 = 0").select("key"))
    candidate_ids, rejected_ids = (
        [row.id for row in split_df.collect()] for split_df in bloom_filter.split(df)
    )
    assert sorted(candidate_ids + rejected_ids) == list(range(10_000))
    assert (
        set(range(0, 10_000, 10)) <= set(candidate_ids) and len(candidate_ids) <= most
    )


@pytest.mark.parametrize("busy_rows", ["0", "20", "10000"])
def test_travel_alerts_are_independent_of_hot_key_threshold(awkward, busy_rows):
    rule = TravelRule()
    now = time_literal(at("12:00"))
    with settings(awkward.spark, {skew.HOT_KEY_ROWS_SETTING: busy_rows}):
        alerts_df = rule.bare_alerts(awkward.ledger, now)
    expected = collect_rows(rule.alerts(awkward.ledger, now), *alerts_df.columns)
    assert expected
    assert_same_rows(collect_rows(alerts_df), expected)
