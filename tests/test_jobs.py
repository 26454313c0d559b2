"""Writers, loads and streams: what they write, and that reruns and restarts add nothing."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barlake.operators import payloads as PL
from barlake.plans import backfill as BF
from barlake.plans import layout as LY
from barlake.plans import refresh as RF
from barlake.plans import staging as SG
from barlake.schema import FILE_COLUMNS
from barlake.streaming import jobs as SJ
from barlake.streaming import table_stream
from tests.compare import rows_of_spark


def t(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def multiset(df):
    return sorted(rows_of_spark(df), key=repr)


def test_monthly_files_are_exact_and_reruns_replace_them(spark, small_dir, scratch_dir):
    responses = t(spark, small_dir, "api_responses")
    bars = PL.run_bars(responses, PL.default_run_id(responses))
    root = f"{scratch_dir}/monthly"
    first = SG.stage(bars, root, layout="monthly")
    rows_once = multiset(SG.read_back(first))
    second = SG.stage(bars, root, layout="monthly")
    assert multiset(SG.read_back(second)) == rows_once
    files = sorted(glob.glob(f"{root}/*.parquet"))
    assert len(files) == first.manifest.count()
    meta = pq.ParquetFile(files[0])
    schema = meta.schema_arrow
    assert schema.names == FILE_COLUMNS
    assert str(schema.field("OHLC_DATE").type) == "timestamp[us]"
    assert meta.metadata.row_group(0).column(0).compression == "SNAPPY"
    assert not glob.glob(f"{root}/.*inprogress")


def test_nested_and_per_ticker_layouts(spark, small_dir, scratch_dir):
    responses = t(spark, small_dir, "api_responses")
    bars = PL.run_bars(responses, PL.default_run_id(responses))
    nested = SG.read_back(SG.stage(bars, f"{scratch_dir}/nested", layout="nested"))
    assert nested.filter(~F.col("object_key").rlike(r"^[^/]+/[^/]+_\d{4}_\d{2}\.parquet$")).count() == 0
    per = SG.read_back(SG.stage(bars, f"{scratch_dir}/per", layout="consolidated"), with_position=True)
    rows = per.select("object_key", "row_in_file", "OHLC_DATE").collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["object_key"], []).append((r["row_in_file"], r["OHLC_DATE"]))
    for key, pairs in by_key.items():
        dates = [d for _, d in sorted(pairs)]
        assert dates == sorted(dates), key
        assert key.endswith("_2023_2025.parquet")


def test_increments_never_overwrite(spark, small_dir, scratch_dir):
    responses = t(spark, small_dir, "api_responses")
    bars = PL.run_bars(responses, PL.default_run_id(responses))
    root = f"{scratch_dir}/increment"
    first = SG.stage(bars, root, layout="range", mode="create")
    stamps = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/*.parquet")}
    again = SG.stage(bars, root, layout="range", mode="create")
    assert {r["status"] for r in again.manifest.collect()} == {"EXISTS"}
    assert {p: os.path.getmtime(p) for p in glob.glob(f"{root}/*.parquet")} == stamps
    assert first.manifest.filter(F.col("status") == "WRITTEN").count() == len(stamps)


def test_backfill_isolates_failed_requests(spark, medium_dir, scratch_dir):
    responses = t(spark, medium_dir, "api_responses")
    result = BF.backfill(responses, PL.default_run_id(responses), f"{scratch_dir}/backfill")
    problems = {r["label"] for r in result.problems.collect()}
    assert problems <= {"ERROR", "NO_DATA"}
    outcomes = result.outcomes.collect()
    assert outcomes and all(r["succeeded"] == (r["produced_file"] and r["error_requests"] == 0)
                            for r in outcomes)


def test_stream_payloads_count_each_request_once(spark, small_dir, scratch_dir):
    responses = t(spark, small_dir, "api_responses")
    arrivals = f"{scratch_dir}/payload-stream/arrivals"
    work = f"{scratch_dir}/payload-stream"
    early, late = responses.randomSplit([0.6, 0.4], seed=3)
    # The late batch repeats some requests of the early one.
    late = late.unionByName(early.limit(20))
    for i, part in enumerate([early, late]):
        part.coalesce(1).write.mode("overwrite").parquet(f"{arrivals}/tmp{i}")
        for f in glob.glob(f"{arrivals}/tmp{i}/*.parquet"):
            os.replace(f, f"{arrivals}/api_responses-{i}.parquet")
        SJ.stream_payload_bars(table_stream(spark, arrivals, "api_responses", responses.schema),
                               f"{work}/out", f"{work}/checkpoint")
    got = SJ.read_payload_bars(spark, f"{work}/out")
    assert multiset(got) == multiset(PL.bar_normalize(responses))
    rejects = SJ.read_payload_rejects(spark, f"{work}/out")
    errors = PL.payload_gate(responses).filter("label = 'ERROR'")
    assert rejects.count() == errors.count()


def test_weekly_catchup_matches_one_refresh_for_tickers_with_history(spark, small_dir, scratch_dir):
    universe, bars = t(spark, small_dir, "ticker_universe"), t(spark, small_dir, "daily_bars")
    responses = t(spark, small_dir, "api_responses")
    replay = RF.weekly_catchup(universe, bars, responses, dt.date(2025, 8, 16),
                               dt.date(2025, 9, 13), f"{scratch_dir}/catchup")
    stored = bars.select("TICKER").distinct()
    feed = RF.newest_feed(responses)
    once = RF.refresh_rows(universe, bars, feed, dt.date(2025, 9, 13))
    lhs = replay.drop("run_as_of").join(stored, "TICKER", "left_semi")
    rhs = once.join(stored, "TICKER", "left_semi")
    assert multiset(lhs) == multiset(rhs)


def test_layout_reads_back_whole_and_prunes(spark, small_dir, scratch_dir):
    bars = t(spark, small_dir, "daily_bars")
    root = f"{scratch_dir}/layout"
    LY.write_layout(bars, root)
    assert multiset(LY.table_rows(spark, root)) == multiset(bars)
    plan = LY.read_layout(spark, root).filter("year = 2025 AND month = 9")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan


def test_run_stats_stream_handles_lines_in_any_order(spark, small_dir, scratch_dir):
    logs = t(spark, small_dir, "run_logs")
    arrivals = f"{scratch_dir}/runs-stream/arrivals"
    work = f"{scratch_dir}/runs-stream"
    # Later lines arrive first: the batch with the highest line numbers lands before the rest.
    late, early = logs.filter("line_no > 10"), logs.filter("line_no <= 10")
    for i, part in enumerate([late, early]):
        part.coalesce(1).write.mode("overwrite").parquet(f"{arrivals}/tmp{i}")
        for f in glob.glob(f"{arrivals}/tmp{i}/*.parquet"):
            os.replace(f, f"{arrivals}/run_logs-{i}.parquet")
        SJ.stream_run_stats(table_stream(spark, arrivals, "run_logs", logs.schema),
                            f"{work}/out", f"{work}/checkpoint")
    got = SJ.latest_rows(spark, f"{work}/out", "run_id", SJ.RUN_STATS_SCHEMA)
    from barlake.operators.runs import log_parse

    expected = SJ.run_stats_aggregate(log_parse(logs)).select(*got.columns)
    assert multiset(got) == multiset(expected)


def test_odd_tickers_survive_staging_and_listing(spark, scratch_dir):
    from barlake.sources.stage import list_stage, read_stage_rows

    # Made-up tickers with characters that paths and URL encoding treat specially.
    tickers = ["abc ", "BRK+B", "X%2", "ÆØÅ", "LONGTICKERNAME11", "W[1]*"]
    bars = spark.createDataFrame(
        [(tk, dt.datetime(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10.0, dt.datetime(2024, 1, 2, 5))
         for tk in tickers],
        "TICKER string, OHLC_DATE timestamp_ntz, OPEN_PRICE double, HIGH_PRICE double, "
        "LOW_PRICE double, CLOSE_PRICE double, TRADING_VOLUME double, OHLC_TIMESTAMP timestamp_ntz")
    root = f"{scratch_dir}/odd-tickers"
    run = SG.stage(bars, root, layout="monthly")
    expected = {f"{tk}_2024_01.parquet" for tk in tickers}
    assert {r["object_key"] for r in SG.read_back(run).collect()} == expected
    assert {r["object_key"] for r in list_stage(spark, root).collect()} == expected
    assert {r["object_key"] for r in read_stage_rows(spark, root, sorted(expected)).collect()} \
        == expected


def test_the_driver_lists_none_of_the_staged_files_it_has_read(spark, small_dir, scratch_dir):
    from barlake.plans.loading import from_stage
    from barlake.sources.stage import list_stage, read_stage_rows

    root = f"{scratch_dir}/many-files"
    run = SG.stage(t(spark, small_dir, "staged_bars"), root)
    every = read_stage_rows(spark, root)
    assert len(every.inputFiles()) > 1
    expected = multiset(every)
    for rows in (run.rows, from_stage(list_stage(spark, root), root)[1]):
        assert not [path for path in rows.inputFiles() if root in path]
        assert multiset(rows) == expected


def test_stage_progress_stream_counts_each_object_once(spark, small_dir, scratch_dir):
    from barlake.operators.stage import distinct_tickers, file_name_parse

    listing = t(spark, small_dir, "stage_objects")
    arrivals = f"{scratch_dir}/progress-stream/arrivals"
    work = f"{scratch_dir}/progress-stream"
    # Newer objects arrive first, then the older ones.
    cut = listing.agg(F.expr("percentile_approx(last_modified, 0.5)")).first()[0]
    for i, part in enumerate([listing.filter(F.col("last_modified") >= F.lit(cut)),
                              listing.filter(F.col("last_modified") < F.lit(cut))]):
        part.coalesce(1).write.mode("overwrite").parquet(f"{arrivals}/tmp{i}")
        for f in glob.glob(f"{arrivals}/tmp{i}/*.parquet"):
            os.replace(f, f"{arrivals}/stage_objects-{i}.parquet")
        SJ.stream_stage_progress(table_stream(spark, arrivals, "stage_objects", listing.schema),
                                 f"{work}/out", f"{work}/checkpoint")
    got = SJ.latest_rows(spark, f"{work}/out", "ticker", SJ.STAGE_PROGRESS_SCHEMA)
    newest = file_name_parse(listing).join(listing, "object_key").groupBy("ticker").agg(
        F.max("last_modified").alias("last_file_at"))
    expected = distinct_tickers(listing).join(newest, "ticker")
    assert multiset(got) == multiset(expected.select(*got.columns))


class Interrupted(Exception):
    """Stands for a lost driver in these tests."""


def interrupt(monkeypatch, target, name):
    """Make the next call of ``target.name`` fail."""
    def fail(*args, **kwargs):
        monkeypatch.undo()
        raise Interrupted
    monkeypatch.setattr(target, name, fail)
