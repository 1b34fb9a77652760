"""Test the arithmetic helpers and skew-handling operators shared by the jobs."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import at
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from txnwatch.functions.money import CENT, rounded_ratio
from txnwatch.functions.times import HOUR, ceil_time, floor_time, format_iso_time
from txnwatch.operators import skew
from txnwatch.operators.velocity import with_velocity
from txnwatch.plans import analytics
from txnwatch.runtime.session import settings


def test_ratio_is_rounded_only_once_and_half_away_from_zero(spark):
    cases = [
        ("100.00", 20_001),
        ("100.00", 20_000),
        ("-0.05", 10),
        ("9999999999999999.99", 1),
    ]
    rows = [(Decimal(total), count) for total, count in cases]
    totals_df = spark.createDataFrame(
        [*rows, (CENT, 0)], "total decimal(38,2), count bigint"
    )
    expected = [
        ((total / count).quantize(CENT, ROUND_HALF_UP),) for total, count in rows
    ]
    assert collect_rows(totals_df.select(rounded_ratio("total", "count", 2))) == [
        *expected,
        (None,),
    ]


@pytest.mark.parametrize("hour", ["2024-03-10T02", "1969-12-31T23"])
def test_time_functions_handle_dst_gap_and_pre_epoch_timestamps(spark, hour):
    start = at(f"{hour}:00")
    iso_time = f"{hour}:30:00.250000"
    input_df = spark.createDataFrame([(at(iso_time),)], "time timestamp_ntz")
    result_df = input_df.select(
        floor_time("time", HOUR), ceil_time("time", HOUR), format_iso_time("time")
    )
    assert collect_rows(result_df) == [(start, start + HOUR, f"{iso_time}Z")]


def test_velocity_is_independent_of_hot_key_threshold(awkward):
    with settings(awkward.spark, {skew.HOT_KEY_ROWS_SETTING: "0"}):
        all_hot_df = with_velocity(awkward.ledger)
    assert_same_rows(
        collect_rows(all_hot_df), collect_rows(with_velocity(awkward.ledger))
    )


def test_splits_hot_keys_by_row_count(awkward):
    with settings(awkward.spark, {skew.HOT_KEY_ROWS_SETTING: "50"}):
        regular_df, hot_df = skew.split_hot_keys(awkward.ledger, "user_id")
    assert collect_rows(hot_df.select("user_id").distinct()) == [("hot",)]
    assert regular_df.count() + hot_df.count() == awkward.ledger.count()


def test_lookup_join_with_own_aggregate_uses_aqe_skew_join(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    max_count_df = skew.lookup_join(df, df.groupBy("key").count(), ["key"]).agg(
        F.max("count")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert collect_rows(max_count_df) == [(20_000,)]
    assert "skew=true" in get_physical_plan(max_count_df)


def test_prefilter_is_skipped_when_batch_is_too_large_to_broadcast(spark):
    table_df = spark.range(100)
    batch_df = spark.range(3)
    assert skew.prefilter_by_keys(table_df, batch_df, "id", batch_size=3).count() == 3
    assert (
        skew.prefilter_by_keys(table_df, batch_df, "id", batch_size=10**9) is table_df
    )


def test_fraud_report_prunes_ledger_columns_and_joins_only_flagged_rows(awkward):
    plan = get_physical_plan(analytics.fraud_by_merchant(awkward.spark, awkward.folder))
    assert (
        "struct<transaction_id:string,merchant_category:string,amount:decimal(18,2)>"
        in plan
    )
    assert "LeftOuter" not in plan
