"""Edge cases of single operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barlake.functions import time as TM
from barlake.functions.conform import conform
from barlake.operators import payloads as PL
from barlake.operators import quality as Q
from barlake.operators import runs as RN
from barlake.operators import stage as ST
from barlake.schema import BAR_FILE_SCHEMA

RESPONSES_SCHEMA = (
    "request_id bigint, run_id bigint, ticker string, start_date date, end_date date, "
    "requested_at timestamp, http_status int, body string, error string"
)
LISTING_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp"
FOOTER_SCHEMA = ("object_key string, num_rows bigint, column_names array<string>, "
                 "column_types array<string>, compression string")
UTC = dt.timezone.utc


def bar(t, o=1.0, h=2.0, lo=0.5, c=1.5, v=100.0):
    return {"v": v, "vw": 1.2, "o": o, "c": c, "h": h, "l": lo, "t": t, "n": 7}


def body(results, status="OK"):
    """A made-up API payload in the provider's response shape."""
    doc = {"ticker": "TEST", "queryCount": len(results), "resultsCount": len(results),
           "adjusted": True, "status": status, "request_id": "x", "count": len(results)}
    if results:
        doc["results"] = results
    return json.dumps(doc)


def responses(spark, rows):
    at = dt.datetime(2025, 9, 13, 10, tzinfo=UTC)
    full = [
        (i, 1, r.get("ticker", "TEST"), dt.date(2024, 1, 1), dt.date(2024, 1, 31),
         r.get("at", at), r.get("http", 200), r.get("body"), r.get("error"))
        for i, r in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(full, RESPONSES_SCHEMA)


def test_bar_times_follow_the_exchange_calendar(spark):
    df = spark.createDataFrame([(1704171600000,), (1704171599999,), (1693454400000,)], "t bigint")
    got = df.select(
        "t", TM.bar_timestamp(F.col("t")).alias("ts"), TM.trade_date(F.col("t")).alias("d")
    ).collect()
    by_t = {r["t"]: r for r in got}
    assert by_t[1704171600000]["ts"] == dt.datetime(2024, 1, 2, 5, 0, 0)
    assert by_t[1704171600000]["d"] == dt.date(2024, 1, 2)
    assert by_t[1704171599999]["d"] == dt.date(2024, 1, 1)
    assert by_t[1693454400000]["d"] == dt.date(2023, 8, 31)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_normalized_bars_do_not_depend_on_the_session_zone(spark, small_dir, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        bars = PL.bar_normalize(spark.read.parquet(f"{small_dir}/api_responses.parquet"))
        got = bars.agg(F.min("OHLC_DATE"), F.max("OHLC_TIMESTAMP"), F.count(F.lit(1))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = PL.bar_normalize(spark.read.parquet(f"{small_dir}/api_responses.parquet")).agg(
        F.min("OHLC_DATE"), F.max("OHLC_TIMESTAMP"), F.count(F.lit(1))).first()
    assert tuple(got) == tuple(expected)


def test_last_complete_day_and_lookback(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 9, 13),), (dt.date(2025, 9, 14),), (dt.date(2025, 9, 15),)], "d date"
    )
    got = [r[0] for r in df.select(TM.last_complete_day(F.col("d"))).orderBy("d").collect()]
    assert sorted(got) == [dt.date(2025, 9, 12), dt.date(2025, 9, 12), dt.date(2025, 9, 14)]
    one = spark.createDataFrame([(dt.date(2025, 9, 13),)], "d date")
    assert one.select(TM.lookback_start(F.col("d"))).first()[0] == dt.date(2023, 9, 14)


def test_month_pieces_tile_the_range(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 15), dt.date(2024, 3, 10)), (2, dt.date(2024, 5, 2), dt.date(2024, 5, 1))],
        "request_id bigint, start_date date, end_date date",
    )
    got = sorted(tuple(r) for r in PL.month_ranges(df).collect())
    assert got == [
        (1, dt.date(2024, 1, 15), dt.date(2024, 1, 31)),
        (1, dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
        (1, dt.date(2024, 3, 1), dt.date(2024, 3, 10)),
    ]


def test_payload_gate_labels(spark):
    t = 1704171600000
    df = responses(spark, [
        {"body": body([bar(t)])},
        {"body": body([bar(t)], status="DELAYED")},
        {"body": body([])},
        {"body": body([bar(t)])[:-5]},
        {"body": json.dumps({"status": "OK", "results": [{"t": t, "o": 1, "h": 1, "l": 1, "c": 1,
                                                           "vol": 5}]})},
        {"http": 429, "body": body([bar(t)])},
        {"http": None, "body": None, "error": "Read timed out. (read timeout=30)"},
        {"http": 502, "body": "<html><body>502 Bad Gateway</body></html>"},
    ])
    got = {r["request_id"]: (r["label"], r["n_results"]) for r in PL.payload_gate(df).collect()}
    assert got == {1: ("OK", 1), 2: ("NO_DATA", 1), 3: ("NO_DATA", 0), 4: ("ERROR", None),
                   5: ("ERROR", 1), 6: ("ERROR", 1), 7: ("ERROR", None), 8: ("ERROR", None)}
    reasons = {r["reason"] for r in PL.request_failures(df).collect()}
    assert reasons == {"OK", "STATUS_DELAYED", "EMPTY", "INVALID_JSON", "MISSING_FIELD",
                       "HTTP_429", "TRANSPORT", "HTTP_502"}


def test_repeated_request_counts_once(spark):
    t = 1704171600000
    df = responses(spark, [{"body": body([bar(t), bar(t + 86400000)])}])
    twice = df.unionByName(df)
    assert PL.bar_normalize(twice).count() == 2


def staged(spark, rows):
    """Staged rows: (object_key, file_row, ticker, date, o, h, l, c, v, ts)."""
    schema = "object_key string, file_row int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in BAR_FILE_SCHEMA)
    return spark.createDataFrame(rows, schema)


def test_month_guard_drops_rows_outside_the_named_month(spark):
    rows = [("X_2024_02.parquet", i, "X", dt.datetime(2024, 2, 1 + i), 1.0, 2.0, 0.5, 1.5, 9.0,
             dt.datetime(2024, 2, 1 + i, 5)) for i in range(19)]
    rows.append(("X_2024_02.parquet", 19, "X", dt.datetime(2024, 1, 31), 1.0, 2.0, 0.5, 1.5, 9.0,
                 dt.datetime(2024, 1, 31, 5)))
    got = ST.month_guard(staged(spark, rows)).first()
    assert (got["rows_kept"], got["rows_dropped"]) == (19, 1)


def test_file_names_and_parsing(spark):
    bars = spark.createDataFrame([("WMT", dt.datetime(2025, 9, 19))], "TICKER string, OHLC_DATE timestamp_ntz")
    assert ST.file_name(bars, "range").first()["object_key"] == "WMT_2025-09-19_2025-09-19.parquet"
    assert ST.file_name(bars, "nested").first()["object_key"] == "WMT/WMT_2025_09.parquet"
    assert ST.file_name(bars, "yearly").first()["object_key"] == "WMT_2025.parquet"
    listing = spark.createDataFrame(
        [("BRK.B_2023_2025.parquet", 1, dt.datetime(2025, 1, 1, tzinfo=UTC)),
         ("AAPL/AAPL_2024_01.parquet", 1, dt.datetime(2025, 1, 1, tzinfo=UTC)),
         ("AAPL/", 0, dt.datetime(2025, 1, 1, tzinfo=UTC)),
         ("x_2024_01.parquet.tmp", 1, dt.datetime(2025, 1, 1, tzinfo=UTC))], LISTING_SCHEMA)
    got = {r["object_key"]: r["ticker"] for r in ST.file_name_parse(listing).collect()}
    assert got == {"BRK.B_2023_2025.parquet": "BRK.B", "AAPL/AAPL_2024_01.parquet": "AAPL"}


@pytest.mark.parametrize("n,expected", [(2, [0, 1]), (3, [0, 1, 2]), (4, [0, 2, 3]),
                                        (11, [0, 5, 10])])
def test_sample_files_positions(spark, n, expected):
    at = dt.datetime(2025, 1, 1, tzinfo=UTC)
    listing = spark.createDataFrame(
        [(f"T{i:02d}_2024_01.parquet", 1, at) for i in range(n)] + [("notes.csv", 1, at)],
        LISTING_SCHEMA)
    got = sorted(r["position"] for r in Q.sample_files(listing).collect())
    assert got == expected


def test_recent_means_strictly_within_24_hours(spark):
    as_of = dt.datetime(2025, 9, 13, 16, tzinfo=UTC)
    listing = spark.createDataFrame(
        [("a", 1, as_of - dt.timedelta(hours=24)), ("b", 1, as_of - dt.timedelta(hours=23)),
         ("c", 1, as_of + dt.timedelta(hours=1))], LISTING_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(r["object_key"] for r in Q.recent_files(listing, as_of).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["b", "c"]


def test_table_conform_rounding_and_limits(spark):
    ts = dt.datetime(2024, 1, 2, 5)
    d = dt.datetime(2024, 1, 2)
    rows = staged(spark, [
        ("k", 0, "OK", d, 1.23455, 2.0, 1.0, 1.5, 10.5, ts),
        ("k", 1, "BIG", d, 1.0, 1e8, 1.0, 1.5, 1.0, ts),
        ("k", 2, "LONGTICKER11", d, 1.0, 2.0, 1.0, 1.5, 1.0, ts),
        ("k", 3, "NUL", d, None, 2.0, 1.0, 1.5, 1.0, ts),
        ("k", 4, "NEG", d, 1.0, 0.5, 1.0, -1.5, 1.0, ts),
    ])
    got = {r["TICKER"]: r for r in conform(rows, keep=["file_row"]).collect()}
    assert float(got["OK"]["OPEN_PRICE"]) == 1.2346 and got["OK"]["TRADING_VOLUME"] == 11
    assert got["BIG"]["reject_reason"] == "OUT_OF_RANGE" and got["BIG"]["HIGH_PRICE"] is None
    assert got["LONGTICKER11"]["reject_reason"] == "TICKER_TOO_LONG"
    assert got["NUL"]["reject_reason"] == "NULL_VALUE"
    assert got["NEG"]["accepted"] and float(got["NEG"]["CLOSE_PRICE"]) == -1.5


def test_format_check_statuses(spark):
    at = dt.datetime(2025, 1, 1, tzinfo=UTC)
    listing = spark.createDataFrame(
        [("A_2024_01.parquet", 1, at), ("B_2024_01.parquet", 1, at), ("C_2024_01.parquet", 0, at)],
        LISTING_SCHEMA)
    names = ["TICKER", "OHLC_DATE", "OPEN_PRICE", "HIGH_PRICE", "LOW_PRICE", "CLOSE_PRICE",
             "TRADING_VOLUME"]
    footers = spark.createDataFrame(
        [("A_2024_01.parquet", 5, names, ["string"] * 7, "SNAPPY"),
         ("B_2024_01.parquet", 5, [n for n in names if n != "OPEN_PRICE"] + ["OHLC_TIMESTAMP"],
          ["string"] * 7, "SNAPPY")], FOOTER_SCHEMA)
    got = {r["object_key"]: r for r in Q.format_check(listing, footers).collect()}
    assert got["A_2024_01.parquet"]["file_status"] == "PASSED"
    assert got["A_2024_01.parquet"]["schema_ok"] is False
    assert got["B_2024_01.parquet"]["file_status"] == "FAILED"
    assert got["C_2024_01.parquet"]["file_status"] == "FAILED"
    assert got["C_2024_01.parquet"]["readable"] is False
    assert Q.format_status(Q.format_check(listing, footers)).first()["status"] == "PARTIAL"


def test_rollup_of_empty_stage_and_partial_check(spark):
    empty = spark.createDataFrame([], LISTING_SCHEMA)
    no_footers = spark.createDataFrame([], FOOTER_SCHEMA)
    assert Q.quality_rollup(empty, no_footers).first()["overall"] == "WARNING"
    statuses = spark.createDataFrame([("a", "PASSED"), ("b", "PARTIAL"), ("c", "WARNING")],
                                     "check string, status string")
    got = Q.rollup(statuses).first()
    assert (got["passed"], got["warnings"], got["failed"], got["overall"]) == (1, 1, 1, "FAILED")


def test_ticker_outcome_rules(spark):
    t = 1704171600000
    rows = [{"body": body([bar(t + i * 86400000)])} for i in range(11)] + [{"body": body([])}]
    df = responses(spark, rows)
    for rule, expected in [("produced", True), ("any", True), ("requested", False)]:
        assert RN.ticker_outcome(df, rule).first()["succeeded"] is expected


def test_log_lines_without_prefix_keep_the_whole_line(spark):
    logs = spark.createDataFrame([
        (1, 1, "2025-03-01 09:23:15,786 - INFO - Processing ticker 1/2: BRK.B"),
        (1, 2, "Traceback (most recent call last):"),
        (1, 3, "2025-03-01 09:23:16,001 - INFO - BRK.B: fetching from 2025-03-01 to 2025-03-07"),
    ], "run_id bigint, line_no int, line string")
    got = {r["line_no"]: r for r in RN.log_parse(logs).collect()}
    assert got[1]["ts"] == dt.datetime(2025, 3, 1, 9, 23, 15, 786000)
    assert (got[1]["progress_i"], got[1]["progress_n"], got[1]["ticker"]) == (1, 2, "BRK.B")
    assert got[2]["ts"] is None and got[2]["message"] == "Traceback (most recent call last):"
    assert got[3]["range_start"] == dt.date(2025, 3, 1)
    stats = RN.log_run_stats(logs).first()
    assert stats["failed_run"] and stats["date_range"] == "2025-03-01 to 2025-03-07"
    assert len(stats["tail"]) == 3


def test_purge_manifest_batches_and_leftovers(spark):
    from barlake.operators import loads as LD

    at = dt.datetime(2025, 1, 1, tzinfo=UTC)
    keys = [f"K{i:05d}_2024_01.parquet" for i in range(2503)]
    listing = spark.createDataFrame([(k, 1, at) for k in keys], LISTING_SCHEMA)
    ledger = spark.createDataFrame([], "object_key string, target_table string, status string")
    manifest = LD.purge_manifest(listing, ledger)
    batches = {r["object_key"]: r["batch"] for r in manifest.collect()}
    assert batches[keys[0]] == 0 and batches[keys[999]] == 0 and batches[keys[1000]] == 1
    assert batches[keys[2502]] == 2 and len(batches) == len(keys)
    after = listing.filter(F.col("object_key") >= keys[2500])
    assert sorted(r["object_key"] for r in LD.purge_leftovers(manifest, after).collect()) == keys[2500:]


def test_run_report_renders_one_json_document_per_run(spark):
    logs = spark.createDataFrame([
        (7, 1, "2025-03-01 09:00:00,000 - INFO - Processing ticker 1/1: ABC"),
        (7, 2, "2025-03-01 09:00:01,000 - INFO - ABC: fetching from 2025-02-22 to 2025-02-28"),
        (7, 3, "2025-03-01 10:02:03,500 - INFO - Total tickers analyzed: 1"),
        (7, 4, "2025-03-01 10:02:03,600 - INFO - Successfully processed: 1"),
        (7, 5, "2025-03-01 10:02:03,700 - INFO - Failed: 0"),
        (7, 6, "2025-03-01 10:02:04,900 - INFO - Files uploaded: 1"),
    ], "run_id bigint, line_no int, line string")
    report = RN.run_report(logs).first()
    assert (report["status"], report["execution_time"], report["success_rate"]) == (
        "SUCCESS", "01:02:04", 100.0)
    doc = json.loads(RN.run_report_json(RN.run_report(logs)).first()["json"])
    assert doc["date_range"] == "2025-02-22 to 2025-02-28" and doc["files_uploaded"] == 1


def test_guarded_file_keeps_only_its_month(spark):
    rows = [("X_2024_02.parquet", 0, "X", dt.datetime(2024, 2, 1), 1.0, 2.0, 0.5, 1.5, 9.0,
             dt.datetime(2024, 2, 1, 5)),
            ("X_2024_02.parquet", 1, "X", dt.datetime(2024, 1, 31), 1.0, 2.0, 0.5, 1.5, 9.0,
             dt.datetime(2024, 1, 31, 5)),
            ("X_2024.parquet", 0, "X", dt.datetime(2024, 1, 31), 1.0, 2.0, 0.5, 1.5, 9.0,
             dt.datetime(2024, 1, 31, 5))]
    kept = ST.guarded_rows(staged(spark, rows)).collect()
    assert [(r["object_key"], r["file_row"]) for r in kept] == [("X_2024_02.parquet", 0)]


def make_fake_transport():
    """A stand-in for the market-data API, made up for the test: one ticker times out, one
    fails with a message that carries a made-up credential, the rest answer with one bar."""

    def transport(ticker, start, end):
        if ticker == "SLOW":
            raise TimeoutError("Read timed out. (read timeout=30)")
        if ticker == "KEY":
            raise ConnectionError("GET https://api.example.test/v2?apiKey=not-a-real-key failed")
        doc = {"status": "OK", "results": [{"t": 1704171600000, "o": 1, "h": 2, "l": 0.5,
                                            "c": 1.5, "v": 10}]}
        return 200, json.dumps(doc), None

    return transport


def test_run_eta_uses_observed_pace_or_the_default(spark):
    logs = spark.createDataFrame([
        (1, 1, "2025-03-01 09:00:00,000 - INFO - Processing ticker 1/10: AAA"),
        (1, 2, "2025-03-01 09:00:20,000 - INFO - Processing ticker 2/10: BBB"),
        (1, 3, "2025-03-01 09:00:40,000 - INFO - Processing ticker 3/10: CCC"),
        (2, 1, "2025-03-01 09:00:00,000 - INFO - Processing ticker 1/4: AAA"),
    ], "run_id bigint, line_no int, line string")
    got = {r["run_id"]: r for r in RN.run_eta(logs).collect()}
    assert (got[1]["tickers_left"], got[1]["seconds_per_ticker"], got[1]["eta_seconds"]) == (
        7, 20.0, 140.0)
    assert (got[2]["tickers_left"], got[2]["seconds_per_ticker"], got[2]["eta_seconds"]) == (
        3, None, 45.0)
    assert not got[1]["finished"]
