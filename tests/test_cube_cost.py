"""Test that the fraud cube's per-task input size stays constant as the ledger grows."""

from __future__ import annotations

import re

from tests.compare import get_physical_plan
from txnwatch.operators.timeline import fraud_cube


def test_user_count_partitions_scale_linearly_with_ledger_size(spark, awkward):
    def get_num_partitions(num_rows):
        ledger_df = spark.range(num_rows).selectExpr(
            "string(id) AS user_id",
            "string(id % 3) AS merchant_category",
            "string(id % 5) AS location",
            "timestamp_seconds(id) AS event_time",
        )
        plan = get_physical_plan(fraud_cube(awkward.activity(), ledger_df))
        return int(
            re.search(r"hashpartitioning\(user_id#\d+, event_date#\d+, (\d+)\)", plan)[
                1
            ]
        )

    assert get_num_partitions(10_000_000) == 10 * get_num_partitions(1_000_000)
