"""Properties checked on generated inputs: month pieces tile their range, conformance rounds
like decimal arithmetic on the value's text, key parsing inverts key building."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake.functions import keys as K
from barlake.functions import time as TM
from barlake.functions.conform import conform
from barlake.schema import BAR_FILE_SCHEMA

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

dates = st.dates(min_value=dt.date(1999, 1, 1), max_value=dt.date(2030, 12, 31))


@SETTINGS
@given(st.lists(st.tuples(dates, dates), min_size=1, max_size=60))
def test_month_pieces_tile_each_range(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                               "i int, s date, e date")
    pieces = df.select("i", "s", "e", F.inline(TM.month_pieces(F.col("s"), F.col("e")))).collect()
    by = {}
    for r in pieces:
        by.setdefault(r["i"], []).append((r["piece_start"], r["piece_end"]))
    for i, (a, b) in enumerate(pairs):
        got = sorted(by.get(i, []))
        if a > b:
            assert got == []
            continue
        assert got[0][0] == a and got[-1][1] == b
        for (s1, e1), (s2, _) in zip(got, got[1:]):
            assert s2 == e1 + dt.timedelta(days=1)
        for s, e in got:
            assert (s.year, s.month) == (e.year, e.month) and s <= e


prices = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False).map(lambda x: round(x, 6))


@SETTINGS
@given(st.lists(prices, min_size=1, max_size=80))
def test_conformed_prices_round_half_away_from_zero_on_the_text(spark, values):
    ts, d = dt.datetime(2024, 1, 2, 5), dt.datetime(2024, 1, 2)
    rows = [("k", i, "T", d, v, v, v, v, 1.0, ts) for i, v in enumerate(values)]
    schema = "object_key string, file_row int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in BAR_FILE_SCHEMA)
    got = {r["file_row"]: r for r in conform(spark.createDataFrame(rows, schema),
                                             keep=["file_row"]).collect()}
    for i, v in enumerate(values):
        expected = Decimal(repr(v)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        if abs(expected) >= Decimal(100_000_000):
            assert got[i]["reject_reason"] == "OUT_OF_RANGE"
        else:
            assert got[i]["OPEN_PRICE"] == expected, (v, got[i]["OPEN_PRICE"], expected)


tickers = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ.", min_size=1, max_size=8).filter(
    lambda t: "_" not in t)


@SETTINGS
@given(st.lists(st.tuples(tickers, dates), min_size=1, max_size=40))
def test_parsed_keys_give_back_ticker_and_period(spark, items):
    df = spark.createDataFrame([(t, dt.datetime(d.year, d.month, d.day)) for t, d in items],
                               "t string, d timestamp_ntz")
    out = df.select(
        "t", "d",
        K.parsed_ticker(K.layout_key("nested", F.col("t"), F.col("d"))).alias("p"),
        K.monthly_period(K.layout_key("monthly", F.col("t"), F.col("d"))).alias("m"),
    ).collect()
    for r in out:
        assert r["p"] == r["t"]
        assert (r["m"]["year"], r["m"]["month"]) == (r["d"].year, r["d"].month)
