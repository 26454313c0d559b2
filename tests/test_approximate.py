"""Queries whose results are approximate or have no fixed row order, checked against exact
computations and round trips."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from barlake import jobs
from barlake.operators import payloads as PL
from barlake.schema import NUMERIC_COLUMNS
from tests.compare import rows_of_spark


@pytest.mark.parametrize("which", ["odd_dir", "medium_dir"])
def test_approx_table_stats_is_close_and_otherwise_exact(spark, request, which):
    folder = request.getfixturevalue(which)
    approx = jobs.approx_table_stats(spark, folder).first()
    exact = jobs.table_stats(spark, folder).first()
    assert approx["row_count"] == exact["row_count"]
    assert (approx["first_date"], approx["last_date"]) == (exact["first_date"], exact["last_date"])
    assert abs(approx["tickers_approx"] - exact["tickers"]) <= 0.05 * exact["tickers"]


@pytest.mark.parametrize("which", ["odd_dir", "medium_dir"])
def test_approx_quartiles_are_column_values_of_nearby_rank(spark, request, which):
    folder = request.getfixturevalue(which)
    staged = spark.read.parquet(f"{folder}/staged_bars.parquet")
    approx = {r["column"]: r for r in jobs.approx_describe_bars(spark, folder).collect()}
    exact = {r["column"]: r for r in jobs.describe_bars(spark, folder).collect()}
    for column in NUMERIC_COLUMNS:
        values = sorted(r[0] for r in staged.select(column).dropna().collect())
        n = len(values)
        a, e = approx[column], exact[column]
        assert a["count"] == e["count"] == n
        for key in ("mean", "stddev", "min", "max"):
            assert a[key] == pytest.approx(e[key], rel=1e-9, abs=1e-9)
        for key, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            v = a[key]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, (column, key, v)
            # Some rank held by v lies within 1% of n of the exact rank p * n.
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (column, key)


def test_per_ticker_files_round_trip(spark, small_dir):
    responses = spark.read.parquet(f"{small_dir}/api_responses.parquet")
    written = jobs.write_per_ticker(spark, small_dir)
    bars = PL.run_bars(responses, PL.default_run_id(responses))
    expected = bars.select(
        F.concat("TICKER", F.lit("_2023_2025.parquet")).alias("object_key"),
        *[c for c in written.columns if c not in ("row_in_file", "object_key")],
    )
    assert sorted(rows_of_spark(written.drop("row_in_file")), key=repr) == sorted(
        rows_of_spark(expected), key=repr)
    positions = written.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_in_file").alias("lo"),
        F.max("row_in_file").alias("hi"), F.count_distinct("row_in_file").alias("d"))
    assert positions.filter("lo != 1 OR hi != n OR d != n").count() == 0
