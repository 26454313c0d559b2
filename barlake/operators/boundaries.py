"""Checks of the exchange-date conversion on intraday instants.

Bars are dated by the exchange's calendar, not UTC's: an instant late in the UTC evening (or
early in the UTC morning) falls on another New York date, and at month or year ends on
another month or year. This report shows, per instant, both dates and which parts differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import time as TM


def trade_date_boundaries(events: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Per distinct instant (UTC wall time): UTC date, exchange date, epoch ms, what differs."""
    ts = events.select(F.col(ts_col).cast("timestamp_ntz").alias("ts")).filter(
        F.col("ts").isNotNull()
    ).distinct()
    utc = F.to_date(F.col("ts"))
    eastern = TM.exchange_date(F.col("ts"))
    t_ms = F.timestamp_diff("MILLISECOND", F.expr(TM.EPOCH_NTZ), F.col("ts"))
    return ts.select(
        "ts",
        t_ms.alias("t_ms"),
        utc.alias("utc_date"),
        eastern.alias("eastern_date"),
        (eastern != utc).alias("differs"),
        (F.month(eastern) != F.month(utc)).alias("month_differs"),
        (F.year(eastern) != F.year(utc)).alias("year_differs"),
    )


# DuckDB statement of ``trade_date_boundaries`` over the events table.
TRADE_DATE_BOUNDARIES_SQL = """
WITH t AS (SELECT DISTINCT ts FROM events WHERE ts IS NOT NULL),
d AS (
    SELECT ts, epoch_us(ts) // 1000 AS t_ms, CAST(ts AS DATE) AS utc_date,
           CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) AS eastern_date
    FROM t
)
SELECT ts, t_ms, utc_date, eastern_date, eastern_date <> utc_date AS differs,
       month(eastern_date) <> month(utc_date) AS month_differs,
       year(eastern_date) <> year(utc_date) AS year_differs
FROM d
"""
