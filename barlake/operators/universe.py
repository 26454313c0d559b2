"""The ticker universe: listing, membership, sectors and backfill planning.

Tickers are compared exactly as stored: case and surrounding spaces matter, so 'ABC' and
'abc ' are two tickers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import time as TM
from barlake.functions.ordinal import with_ordinal

# Default backfill window of the monthly request plan.
GRID_START = dt.date(2024, 1, 1)
GRID_END = dt.date(2025, 7, 31)

# Default window and pace of the request estimate (free tier: one call per 12.5 s).
ESTIMATE_START = dt.date(2023, 8, 1)
ESTIMATE_END = dt.date(2025, 8, 29)
SECONDS_PER_CALL = 12.5


def universe_tickers(universe: DataFrame) -> DataFrame:
    """Distinct ``TICKER_SYMBOL`` values as ``ticker``."""
    return universe.select(F.col("TICKER_SYMBOL").alias("ticker")).distinct()


def universe_scan(universe: DataFrame) -> DataFrame:
    """Distinct tickers with their 1-based position in binary order."""
    ranked = with_ordinal(universe_tickers(universe), [F.col("ticker")], name="ordinal")
    return ranked.select("ticker", F.col("ordinal").cast("int").alias("ordinal"))


def expected_tickers(universe: DataFrame, expected: list[str]) -> DataFrame:
    """Split an expected list into tickers found in the universe and those missing."""
    spark = universe.sparkSession
    wanted = spark.createDataFrame([(t,) for t in dict.fromkeys(expected)], "ticker string")
    present = universe_tickers(universe).withColumn("found", F.lit(True))
    return wanted.join(present, on="ticker", how="left").select(
        "ticker", F.coalesce(F.col("found"), F.lit(False)).alias("found")
    )


def sector_counts(universe: DataFrame) -> DataFrame:
    """Universe rows per sector, largest first; null sectors form one group.

    The ranking window runs over the aggregated sectors (a handful of rows), not the universe.
    """
    counts = universe.groupBy(F.col("SP_SECTOR").alias("sector")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    order = Window.orderBy(F.col("rows").desc(), F.col("sector").asc_nulls_last())
    return counts.select("sector", "rows", F.row_number().over(order).cast("int").alias("rank"))


def request_grid(universe: DataFrame, start=GRID_START, end=GRID_END) -> DataFrame:
    """Every universe ticker crossed with every month piece of ``[start, end]``.

    The pieces are a literal array expanded per ticker, so no join is planned.
    """
    s, e = F.lit(TM.to_date_py(start)), F.lit(TM.to_date_py(end))
    return universe_tickers(universe).select(
        "ticker", F.inline(TM.month_pieces(s, e))
    ).select("ticker", F.col("piece_start").alias("start_date"), F.col("piece_end").alias("end_date"))


def month_count(start: dt.date, end: dt.date) -> int:
    """Number of calendar-month pieces of ``[start, end]``."""
    if start > end:
        return 0
    return (end.year - start.year) * 12 + end.month - start.month + 1


def request_estimate(universe: DataFrame, start=ESTIMATE_START, end=ESTIMATE_END,
                     seconds_per_call: float = SECONDS_PER_CALL) -> DataFrame:
    """API calls and hours a monthly backfill of the whole universe takes at a fixed pace."""
    months = month_count(TM.to_date_py(start), TM.to_date_py(end))
    tickers = universe.agg(F.count_distinct("TICKER_SYMBOL").alias("tickers"))
    calls = F.col("tickers") * F.lit(months)
    return tickers.select(
        F.col("tickers").cast("long").alias("tickers"),
        F.lit(months).cast("int").alias("months"),
        calls.cast("long").alias("calls"),
        (calls * F.lit(float(seconds_per_call)) / F.lit(3600.0)).cast("double").alias("hours"),
    )


# ---------------------------------------------------------------------------- result SQL
# DuckDB statements of what the operators above return, over the tables registered as views.

UNIVERSE_SCAN_SQL = """
SELECT ticker, CAST(row_number() OVER (ORDER BY ticker) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT TICKER_SYMBOL AS ticker FROM ticker_universe)
"""

EXPECTED_TICKERS_SQL = """
WITH expected(ticker) AS (VALUES ('AAPL'), ('MSFT'), ('GOOGL'), ('AMZN'), ('TSLA'))
SELECT DISTINCT e.ticker,
       EXISTS (SELECT 1 FROM ticker_universe u WHERE u.TICKER_SYMBOL = e.ticker) AS found
FROM expected e
"""

SECTOR_COUNTS_SQL = """
WITH c AS (SELECT SP_SECTOR AS sector, count(*) AS rows FROM ticker_universe GROUP BY SP_SECTOR)
SELECT sector, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, sector ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""

REQUEST_GRID_SQL = """
WITH t AS (SELECT DISTINCT TICKER_SYMBOL AS ticker FROM ticker_universe),
m AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-07-01', INTERVAL 1 MONTH)) AS m
)
SELECT ticker, CAST(greatest(m, DATE '2024-01-01') AS DATE) AS start_date,
       CAST(least(last_day(m), DATE '2025-07-31') AS DATE) AS end_date
FROM t, m
"""

REQUEST_ESTIMATE_SQL = """
WITH t AS (SELECT count(DISTINCT TICKER_SYMBOL) AS tickers FROM ticker_universe)
SELECT tickers, CAST(25 AS INTEGER) AS months, tickers * 25 AS calls,
       tickers * 25 * 12.5 / 3600.0 AS hours
FROM t
"""
