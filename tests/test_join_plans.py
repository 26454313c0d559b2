"""Joins against rows that outgrow their estimated size must not send them to the driver."""

from __future__ import annotations

from barlake.operators.payloads import latest_feed_bars
from barlake.plans.validation import differences
from barlake.session import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_asked_days_are_not_broadcast(spark, small_dir):
    found = differences(read_table(spark, small_dir, "daily_bars"), read_table(spark, small_dir, "api_responses"))
    assert "Broadcast" not in plan(found)
