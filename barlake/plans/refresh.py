"""Incremental refresh and its weekly replay.

A refresh works out each universe ticker's missing range from the bar table, takes the bars of
those ranges from everything the API returned (the newest response winning per ticker-day),
stages them as new ``T_first_last.parquet`` files without touching earlier ones, loads only
the staged files not loaded before, records them in the ledger, reports per-ticker outcomes
and verifies the stage.

The replay applies refreshes Saturday after Saturday. The feed is parsed and reduced to one
bar per ticker-day once, written to the checkpoint folder, and reused by every step; the
table state between steps is the base table plus the step outputs written so far, so each
step's plan stays short.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import time as TM
from barlake.functions.conform import accepted_rows
from barlake.operators import quality as Q
from barlake.operators.incremental import (
    DEFAULT_AS_OF,
    INCREMENTAL_RANGES_CTE,
    high_water_mark,
    in_ranges,
    incremental_ranges,
    latest_per_day,
    ranges_for,
)
from barlake.operators.payloads import NORMALIZED_BARS_CTE, normalized
from barlake.operators.runs import run_verdict, summarize_outcomes
from barlake.operators.universe import universe_tickers
from barlake.plans.loading import bulk_load
from barlake.plans.staging import stage
from barlake.schema import FILE_COLUMNS
from barlake.sinks import table as TB
from barlake.sources.stage import list_stage, read_footers


def newest_feed(responses: DataFrame) -> DataFrame:
    """One bar per ticker and day from every OK response, the newest response winning."""
    return latest_per_day(normalized(responses, keep=["requested_at"]))


@dataclass
class RefreshResult:
    rows: DataFrame
    outcomes: DataFrame
    summary: DataFrame
    checks: DataFrame
    verdict: DataFrame
    load_id: int | None


def refresh_rows(universe: DataFrame, bars: DataFrame, feed: DataFrame, as_of) -> DataFrame:
    """Conformed bars a refresh at ``as_of`` appends (``feed`` one row per ticker-day)."""
    ranges = incremental_ranges(universe, bars, as_of)
    return accepted_rows(in_ranges(feed, ranges))


def incremental_refresh(universe: DataFrame, bars: DataFrame, responses: DataFrame, as_of,
                        stage_root: str, table_root: str, ledger_root: str,
                        run_id: int = 0, verify_at=None) -> RefreshResult:
    """Run one refresh at ``as_of`` end to end; ``bars`` is the table before the run.

    The rows returned include those that an interrupted run had staged and this one loaded.

    ``verify_at`` is the instant the stage checks judge freshness against (default: 16:00 UTC
    on ``as_of``).
    """
    spark = universe.sparkSession
    as_of = TM.to_date_py(as_of)

    def load_waiting(listing: DataFrame):
        return bulk_load(listing, None, None, TB.read_ledger(spark, ledger_root), table_root,
                         ledger_root, stage_root=stage_root)

    # What an interrupted run staged but did not load comes first, so its days are not due again.
    left = load_waiting(list_stage(spark, stage_root))
    bars = bars.select("TICKER", "OHLC_DATE").unionByName(left.rows.select("TICKER", "OHLC_DATE"))
    ranges = incremental_ranges(universe, bars, as_of).persist()
    # Only responses for tickers with a range are parsed, and bars are cut to the ranges
    # before the newest response per ticker-day is picked.
    due = responses.join(ranges.select("ticker"), on="ticker", how="left_semi")
    feed = latest_per_day(in_ranges(normalized(due, keep=["requested_at"]), ranges))
    # Stage: one new range-named file per ticker-month; existing files stay untouched.
    stage(feed.select(*FILE_COLUMNS), stage_root, layout="range", mode="create")
    # Load: only the files that no committed load took are opened.
    listing = list_stage(spark, stage_root).persist()
    loaded = load_waiting(listing)
    appended = left.rows.unionByName(loaded.rows)
    # Report: a due ticker succeeds when it got at least one bar.
    got = loaded.rows.select(F.col("TICKER").alias("ticker")).distinct().withColumn("got", F.lit(True))
    outcomes = ranges.join(got, on="ticker", how="left").select(
        F.lit(run_id).cast("long").alias("run_id"), "ticker",
        F.coalesce(F.col("got"), F.lit(False)).alias("succeeded"),
    )
    summary = summarize_outcomes(outcomes)
    # Verify the stage this run wrote to, from the same listing.
    footers = read_footers(Q.sample_files(listing), stage_root)
    if verify_at is None:
        verify_at = dt.datetime.combine(as_of, dt.time(16), dt.timezone.utc)
    checks = Q.stage_verification(listing, footers, verify_at)
    overall = checks.filter(F.col("check") == Q.OVERALL).select("status").first()
    verdict = run_verdict(summary, overall[0] if overall else "WARNING")
    return RefreshResult(appended, outcomes, summary, checks, verdict, loaded.load_id)


def saturdays(first, last) -> list[dt.date]:
    """Every Saturday from ``first`` to ``last`` inclusive (both Saturdays)."""
    d, end = TM.to_date_py(first), TM.to_date_py(last)
    out = []
    while d <= end:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def weekly_catchup(universe: DataFrame, bars: DataFrame, responses: DataFrame,
                   first=dt.date(2025, 8, 16), last=DEFAULT_AS_OF, work_root: str = None) -> DataFrame:
    """Refresh once per Saturday from ``first`` to ``last``; each run sees the rows the previous
    runs appended. Returns every appended row with the Saturday that appended it.

    Only the last stored date per ticker matters to the next step, so the table state carried
    between steps is the high-water marks, updated with each step's rows.
    """
    spark = universe.sparkSession
    tickers = universe_tickers(universe).persist()
    feed_path = f"{work_root}/feed"
    newest_feed(responses).write.mode("overwrite").parquet(feed_path)
    feed = spark.read.parquet(feed_path)
    marks_path = f"{work_root}/marks-0"
    high_water_mark(bars).select("TICKER", "last_date").write.mode("overwrite").parquet(marks_path)
    outputs = []
    for step, saturday in enumerate(saturdays(first, last), start=1):
        marks = spark.read.parquet(marks_path)
        ranges = ranges_for(tickers, marks, saturday)
        rows = accepted_rows(in_ranges(feed, ranges)).withColumn("run_as_of", F.lit(saturday))
        out_path = f"{work_root}/runs/run-{step}"
        rows.write.mode("overwrite").parquet(out_path)
        written = spark.read.parquet(out_path)
        outputs.append(out_path)
        new_marks = marks.unionByName(
            written.groupBy("TICKER").agg(F.to_date(F.max("OHLC_DATE")).alias("last_date"))
        ).groupBy("TICKER").agg(F.max("last_date").alias("last_date"))
        marks_path = f"{work_root}/marks-{step}"
        new_marks.write.mode("overwrite").parquet(marks_path)
    result = spark.read.parquet(*outputs) if outputs else None
    if result is None:
        return accepted_rows(feed.limit(0)).withColumn("run_as_of", F.lit(None).cast("date"))
    return result.select("run_as_of", *FILE_COLUMNS)


# ---------------------------------------------------------------------------- result SQL
# DuckDB statement of the rows one refresh at 2025-09-13 appends.


INCREMENTAL_REFRESH_SQL = "WITH " + INCREMENTAL_RANGES_CTE + ",\n" + NORMALIZED_BARS_CTE + """,
inside AS (
    SELECT b.* FROM bars b JOIN ranges r ON r.ticker = b.TICKER
    WHERE CAST(b.OHLC_DATE AS DATE) BETWEEN r.start_date AND r.end_date
),
newest AS (
    SELECT * FROM inside
    QUALIFY row_number() OVER (PARTITION BY TICKER, OHLC_DATE
                               ORDER BY requested_at DESC, request_id DESC, pos) = 1
),
c AS (
    SELECT *,
        CASE WHEN TICKER IS NULL OR OHLC_DATE IS NULL OR OPEN_PRICE IS NULL OR HIGH_PRICE IS NULL
                  OR LOW_PRICE IS NULL OR CLOSE_PRICE IS NULL OR TRADING_VOLUME IS NULL
                  OR OHLC_TIMESTAMP IS NULL THEN 'NULL_VALUE'
             WHEN length(TICKER) > 10 THEN 'TICKER_TOO_LONG'
             WHEN NOT (abs(round(CAST(CAST(OPEN_PRICE AS VARCHAR) AS DECIMAL(38, 10)), 4)) < 1e8
                       AND abs(round(CAST(CAST(HIGH_PRICE AS VARCHAR) AS DECIMAL(38, 10)), 4)) < 1e8
                       AND abs(round(CAST(CAST(LOW_PRICE AS VARCHAR) AS DECIMAL(38, 10)), 4)) < 1e8
                       AND abs(round(CAST(CAST(CLOSE_PRICE AS VARCHAR) AS DECIMAL(38, 10)), 4)) < 1e8)
                  OR abs(TRADING_VOLUME) >= 9.2e18 THEN 'OUT_OF_RANGE'
        END AS reject_reason
    FROM newest
)
SELECT TICKER, OHLC_DATE,
       CAST(round(CAST(CAST(OPEN_PRICE AS VARCHAR) AS DECIMAL(38, 10)), 4) AS DECIMAL(12, 4))
           AS OPEN_PRICE,
       CAST(round(CAST(CAST(HIGH_PRICE AS VARCHAR) AS DECIMAL(38, 10)), 4) AS DECIMAL(12, 4))
           AS HIGH_PRICE,
       CAST(round(CAST(CAST(LOW_PRICE AS VARCHAR) AS DECIMAL(38, 10)), 4) AS DECIMAL(12, 4))
           AS LOW_PRICE,
       CAST(round(CAST(CAST(CLOSE_PRICE AS VARCHAR) AS DECIMAL(38, 10)), 4) AS DECIMAL(12, 4))
           AS CLOSE_PRICE,
       CAST(round(TRADING_VOLUME) AS BIGINT) AS TRADING_VOLUME, OHLC_TIMESTAMP
FROM c WHERE reject_reason IS NULL
"""
