"""Bar times and refresh windows as tables: every bar time in the landed payloads with its UTC
wall time and exchange date, and per run the dates a refresh on that day works with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import time as TM
from barlake.operators.payloads import LABELLED_REQUESTS_CTE, payload_parse


def bar_timestamps(responses: DataFrame) -> DataFrame:
    """Every results element's ``t`` (epoch ms) as zone-less UTC wall time."""
    return payload_parse(responses).select(
        "request_id", "pos", "t", TM.bar_timestamp(F.col("t")).alias("OHLC_TIMESTAMP")
    )


def trade_dates(responses: DataFrame) -> DataFrame:
    """Every results element's ``t`` as its US Eastern calendar date."""
    return payload_parse(responses).select(
        "request_id", "pos", "t", TM.trade_date(F.col("t")).alias("trade_date")
    )


def run_dates(responses: DataFrame) -> DataFrame:
    """Per run: the UTC date of its first request, taken as the run's day."""
    first = responses.groupBy("run_id").agg(F.min("requested_at").alias("_first"))
    # Microseconds since the epoch, as zone-less UTC wall time, then its date.
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(F.col("_first")), F.expr(TM.EPOCH_NTZ))
    return first.select("run_id", F.to_date(utc_wall).alias("as_of"))


def last_complete_days(responses: DataFrame) -> DataFrame:
    """Per run: its day and the last complete day a refresh on it fetches up to."""
    return run_dates(responses).select(
        "run_id", "as_of", TM.last_complete_day(F.col("as_of")).alias("end_date")
    )


def lookback_windows(responses: DataFrame, days: int = TM.LOOKBACK_DAYS) -> DataFrame:
    """Per run: its day and the first day fetched for a ticker with no stored history."""
    return run_dates(responses).select(
        "run_id", "as_of", TM.lookback_start(F.col("as_of"), days).alias("start_date")
    )


BAR_TIMESTAMP_SQL = "WITH " + LABELLED_REQUESTS_CTE + """,
flat AS (
    SELECT request_id, unnest(el) AS e, unnest(generate_series(0, len(el) - 1)) AS pos
    FROM lab WHERE valid
)
SELECT request_id, CAST(pos AS INTEGER) AS pos, CAST(json_extract(e, '$.t') AS BIGINT) AS t,
       epoch_ms(CAST(json_extract(e, '$.t') AS BIGINT)) AS OHLC_TIMESTAMP
FROM flat
"""

TRADE_DATE_SQL = "WITH " + LABELLED_REQUESTS_CTE + """,
flat AS (
    SELECT request_id, unnest(el) AS e, unnest(generate_series(0, len(el) - 1)) AS pos
    FROM lab WHERE valid
)
SELECT request_id, CAST(pos AS INTEGER) AS pos, CAST(json_extract(e, '$.t') AS BIGINT) AS t,
       CAST(timezone('America/New_York',
            to_timestamp(CAST(json_extract(e, '$.t') AS BIGINT) / 1000.0)) AS DATE) AS trade_date
FROM flat
"""

RUN_DATES_CTE = """
r AS (
    SELECT run_id, CAST(timezone('UTC', min(requested_at)) AS DATE) AS as_of
    FROM api_responses GROUP BY run_id
)"""

LAST_COMPLETE_DAY_SQL = "WITH " + RUN_DATES_CTE + """
SELECT run_id, as_of,
       CAST(as_of - CASE WHEN isodow(as_of) = 7 THEN 2 ELSE 1 END AS DATE) AS end_date
FROM r
"""

LOOKBACK_WINDOW_SQL = "WITH " + RUN_DATES_CTE + """
SELECT run_id, as_of, CAST(as_of - 730 AS DATE) AS start_date FROM r
"""
