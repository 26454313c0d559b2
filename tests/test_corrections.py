"""Requests over stored holidays, range limits, explicit empty lists, and streams of folders."""

from __future__ import annotations

import datetime as dt

import pytest

from barlake import jobs
from barlake.functions.conform import conform
from barlake.operators import stage
from barlake.operators import table as TBL


def test_a_bar_stored_on_a_holiday_does_not_split_a_request(spark):
    days = [dt.datetime(2024, 7, d) for d in (1, 4, 6, 9)]  # Monday, holiday, Saturday, Tuesday
    bars = spark.createDataFrame([("T", d) for d in days], "TICKER string, OHLC_DATE timestamp_ntz")
    holidays = spark.createDataFrame([(dt.date(2024, 7, 4), "Independence Day", False)],
                                     "holiday_date date, description string, early_close boolean")
    got = [tuple(r) for r in TBL.gap_fill_requests(bars, holidays).collect()]
    assert got == [("T", dt.date(2024, 7, 2), dt.date(2024, 7, 8), 4)]


def test_a_volume_of_two_to_the_63_is_out_of_range(spark):
    at = dt.datetime(2024, 1, 2)
    rows = [("T", at, 1.0, 1.0, 1.0, 1.0, v, at) for v in (2.0**63, 2.0**62)]
    bars = spark.createDataFrame(rows, "TICKER string, OHLC_DATE timestamp_ntz, OPEN_PRICE double, "
                                 "HIGH_PRICE double, LOW_PRICE double, CLOSE_PRICE double, "
                                 "TRADING_VOLUME double, OHLC_TIMESTAMP timestamp_ntz")
    assert [r["accepted"] for r in conform(bars).collect()] == [False, True]


def test_an_empty_expected_list_stays_empty(spark, small_dir):
    assert jobs.expected_tickers(spark, small_dir, []).count() == 0


def test_streams_read_tables_kept_as_folders(spark, small_dir, scratch_dir):
    folder = f"{scratch_dir}/folder-tables"
    spark.read.parquet(f"{small_dir}/run_logs.parquet").repartition(3).write.parquet(f"{folder}/run_logs.parquet")
    one, several = jobs.stream_run_stats(spark, small_dir), jobs.stream_run_stats(spark, folder)
    assert sorted(map(str, one.collect())) == sorted(map(str, several.collect()))


@pytest.mark.parametrize("describe", [stage.describe_bars, stage.approx_describe_bars])
def test_columns_without_values_are_described_too(spark, describe):
    columns = "OPEN_PRICE double, HIGH_PRICE double, LOW_PRICE double, CLOSE_PRICE double, TRADING_VOLUME double"
    rows = spark.createDataFrame([(1.0, None, 1.0, 1.0, 5.0), (3.0, None, 1.0, 1.0, 5.0)], columns)
    got = {r["column"]: (r["count"], r["min"], r["max"]) for r in describe(rows).collect()}
    assert len(got) == 5 and got["OPEN_PRICE"] == (2, 1.0, 3.0) and got["HIGH_PRICE"] == (0, None, None)
    assert [r["count"] for r in describe(rows.limit(0)).collect()] == [0] * 5
