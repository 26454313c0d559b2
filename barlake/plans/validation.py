"""Check the stored bars against what the API returns now, and correct the table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.conform import conform
from barlake.operators.payloads import LATEST_FEED_BARS_SQL, PAYLOAD_GATE_SQL, labelled, latest_feed_bars
from barlake.plans.fetching import ACCEPTED_SQL, price_sql
from barlake.schema import FILE_COLUMNS, OK
from barlake.sinks import table as TB

DAY = ["TICKER", "OHLC_DATE"]
VALUES = [c for c in FILE_COLUMNS if c not in DAY]
MISSING, CHANGED, REFUTED = "MISSING", "CHANGED", "REFUTED"


def asked_days(landed: DataFrame) -> DataFrame:
    """Each ticker's days that some OK request covers, once.

    Ranges are made distinct before they are spread into days, so a ticker asked for in every run
    costs no more than its different ranges.
    """
    ranges = labelled(landed).where((F.col("label") == OK) & F.expr("start_date <= end_date")).select(
        F.col("ticker").alias("TICKER"), "start_date", "end_date").distinct()
    return ranges.select("TICKER", F.explode(F.sequence("start_date", "end_date")).alias("day")).distinct()


def differences(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Each ticker's days on which stored rows and the newest answers disagree.

    ``finding`` is MISSING (answered, not stored), CHANGED (some stored row differs from the answer)
    or REFUTED (stored, and an OK request for the day brought no bar). ``bar`` holds the answered
    values. An answer that the table would reject proves nothing and gives no row.
    """
    answers = conform(latest_feed_bars(landed)).select(*DAY, "accepted", F.struct(*VALUES).alias("bar"))
    days = stored.groupBy(*DAY).agg(F.count(F.lit(1)).alias("stored_rows"), F.min(F.struct(*VALUES)).alias("least"),
                                    F.max(F.struct(*VALUES)).alias("greatest"))
    # Packed responses and ranges look small and unfold into very many days: these are never broadcast.
    both = days.join(answers.hint("merge"), DAY, "full")
    same = F.col("least").eqNullSafe(F.col("bar")) & F.col("greatest").eqNullSafe(F.col("bar"))
    answered = both.where("accepted").withColumn(
        "finding", F.when(F.col("stored_rows").isNull(), MISSING).when(~same, CHANGED)).where("finding is not null")
    refuted = both.where("accepted is null").withColumn("day", F.to_date("OHLC_DATE")).join(
        asked_days(landed).hint("merge"), ["TICKER", "day"], "left_semi").withColumn("finding", F.lit(REFUTED))
    columns = [*DAY, "finding", F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"), "bar"]
    return answered.select(*columns).unionByName(refuted.select(*columns))


def validate_history(landed: DataFrame, table_root: str, ledger_root: str, report_root: str) -> DataFrame:
    """Compare the table with the landed responses of a full run and correct it in one commit.

    Missing and changed days get the answered bar in place of all their rows. Refuted rows leave the
    table for its quarantine (``read_set_aside``). Everything else stays. Returns one row per finding;
    a second run with the same responses finds nothing.
    """
    spark = landed.sparkSession
    stored = TB.read_loads(spark, table_root, ledger_root)
    folder = f"{report_root.rstrip('/')}/findings/{uuid.uuid4().hex}"
    differences(stored, landed).write.parquet(folder)
    found = spark.read.parquet(folder)
    if not found.isEmpty():
        refuted = F.col("finding") == REFUTED
        answered = found.where(~refuted).select(*DAY, "bar.*").withColumn("reject_reason", F.lit(None).cast("string"))
        withdrawn = stored.join(found.where(refuted).hint("merge"), DAY, "left_semi").withColumn("reject_reason", F.lit(REFUTED))
        TB.replace_days(answered.unionByName(withdrawn), found, table_root, ledger_root)
    return found.select(*DAY, "finding", "stored_rows", F.col("bar.CLOSE_PRICE").alias("close"))


# ---------------------------------------------------------------------------- result SQL
# DuckDB statement of the findings, with the recorded responses as the full run.

VALIDATE_HISTORY_SQL = f"""
WITH feed AS ({LATEST_FEED_BARS_SQL}),
gate AS ({PAYLOAD_GATE_SQL}),
asked AS (
    SELECT DISTINCT ticker, start_date, end_date FROM api_responses
    WHERE request_id IN (SELECT request_id FROM gate WHERE label = 'OK')
),
answers AS (
    SELECT f.TICKER, f.OHLC_DATE, {price_sql("OPEN_PRICE")}, {price_sql("HIGH_PRICE")}, {price_sql("LOW_PRICE")},
           {price_sql("CLOSE_PRICE")}, CAST(round(f.TRADING_VOLUME) AS BIGINT) AS TRADING_VOLUME, f.OHLC_TIMESTAMP
    FROM feed f WHERE {ACCEPTED_SQL}
),
compared AS (
    SELECT a.TICKER, a.OHLC_DATE, count(d.TICKER) AS stored_rows, any_value(a.CLOSE_PRICE) AS close,
           count_if(d.TICKER IS NOT NULL AND (
               (d.OPEN_PRICE, d.HIGH_PRICE, d.LOW_PRICE, d.CLOSE_PRICE, d.TRADING_VOLUME, d.OHLC_TIMESTAMP)
               IS DISTINCT FROM
               (a.OPEN_PRICE, a.HIGH_PRICE, a.LOW_PRICE, a.CLOSE_PRICE, a.TRADING_VOLUME, a.OHLC_TIMESTAMP)
           )) AS different
    FROM answers a LEFT JOIN daily_bars d ON d.TICKER = a.TICKER AND d.OHLC_DATE = a.OHLC_DATE
    GROUP BY a.TICKER, a.OHLC_DATE
)
SELECT TICKER, OHLC_DATE, CASE WHEN stored_rows = 0 THEN 'MISSING' ELSE 'CHANGED' END AS finding, stored_rows, close
FROM compared WHERE stored_rows = 0 OR different > 0
UNION ALL
SELECT TICKER, OHLC_DATE, 'REFUTED', count(*), NULL FROM daily_bars d
WHERE NOT EXISTS (SELECT 1 FROM feed f WHERE f.TICKER = d.TICKER AND f.OHLC_DATE = d.OHLC_DATE)
  AND EXISTS (SELECT 1 FROM asked q WHERE q.ticker = d.TICKER
              AND CAST(d.OHLC_DATE AS DATE) BETWEEN q.start_date AND q.end_date)
GROUP BY TICKER, OHLC_DATE
"""
