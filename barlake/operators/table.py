"""Reports over the bar table: size and span, per-ticker and per-period counts, rule breaches,
duplicates, continuity gaps and ordered views.

All per-ticker results are hash aggregates with map-side partial aggregation, so a ticker
holding a large share of the table is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import time as TM
from barlake.functions.ordinal import with_ordinal
from barlake.operators.incremental import closures
from barlake.schema import FILE_COLUMNS, PRICE_COLUMNS

# Relative standard deviation of the approximate distinct count.
APPROX_RSD = 0.01


def table_stats(bars: DataFrame) -> DataFrame:
    """Rows, exact distinct tickers, first and last date."""
    return bars.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("TICKER").alias("tickers"),
        F.to_date(F.min("OHLC_DATE")).alias("first_date"),
        F.to_date(F.max("OHLC_DATE")).alias("last_date"),
    )


def approx_table_stats(bars: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``table_stats`` with a HyperLogLog++ ticker count: one pass, constant memory per task."""
    return bars.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("TICKER", rsd).cast("long").alias("tickers_approx"),
        F.to_date(F.min("OHLC_DATE")).alias("first_date"),
        F.to_date(F.max("OHLC_DATE")).alias("last_date"),
    )


def ticker_counts(bars: DataFrame, n: int = 5) -> DataFrame:
    """Rows per ticker for the first ``n`` tickers in binary order (a distributed top-k)."""
    return (
        bars.groupBy("TICKER")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("TICKER")
        .limit(n)
    )


def split_by_month(bars: DataFrame) -> DataFrame:
    """Bars and distinct days per ticker and exchange month (``yyyy-MM``)."""
    return bars.groupBy("TICKER", F.date_format("OHLC_DATE", "yyyy-MM").alias("period")).agg(
        F.count(F.lit(1)).alias("bars"), F.count_distinct("OHLC_DATE").alias("distinct_days")
    )


def split_by_year(bars: DataFrame) -> DataFrame:
    """Bars and distinct days per ticker and calendar year."""
    return bars.groupBy("TICKER", F.year("OHLC_DATE").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("bars"), F.count_distinct("OHLC_DATE").alias("distinct_days")
    )


def range_volume_stats(bars: DataFrame) -> DataFrame:
    """Average daily range (high minus low) and average volume per ticker.

    Means divide the exact decimal and integer sums by the row count, so they are not cut to
    the scale of a decimal average.
    """
    days = F.count(F.lit(1))
    return bars.groupBy("TICKER").agg(
        days.alias("days"),
        (F.sum(F.col("HIGH_PRICE") - F.col("LOW_PRICE")).cast("double") / days).alias("avg_range"),
        (F.sum(F.col("TRADING_VOLUME").cast("decimal(38,0)")).cast("double") / days).alias(
            "avg_volume"
        ),
    )


def bar_rules(bars: DataFrame) -> DataFrame:
    """Per ticker, rows breaking the bar rules: positive prices, consistent OHLC, non-negative
    volume, no nulls."""
    o, h, lo, c = (F.col(n) for n in PRICE_COLUMNS)
    nonpositive = F.lit(False)
    for n in PRICE_COLUMNS:
        nonpositive = nonpositive | F.coalesce(F.col(n) <= 0, F.lit(False))
    inconsistent = F.coalesce(lo > o, F.lit(False)) | F.coalesce(lo > c, F.lit(False)) | \
        F.coalesce(o > h, F.lit(False)) | F.coalesce(c > h, F.lit(False))
    negative_volume = F.coalesce(F.col("TRADING_VOLUME") < 0, F.lit(False))
    has_null = F.lit(False)
    for n in FILE_COLUMNS:
        has_null = has_null | F.col(n).isNull()
    failing = nonpositive | inconsistent | negative_volume | has_null
    return bars.groupBy("TICKER").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(nonpositive).alias("nonpositive_price"),
        F.count_if(inconsistent).alias("ohlc_inconsistent"),
        F.count_if(negative_volume).alias("negative_volume"),
        F.count_if(has_null).alias("null_values"),
        F.count_if(failing).alias("rows_failing"),
    )


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """Ticker-days stored more than once, and whether the copies agree."""
    others = [c for c in FILE_COLUMNS if c not in ("TICKER", "OHLC_DATE")]
    return (
        bars.groupBy("TICKER", "OHLC_DATE")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*others)).alias("versions"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("agree", F.col("versions") == 1)
    )


def preview_rows(bars: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by ticker, date and the remaining columns (a distributed top-k)."""
    return bars.orderBy(*[F.col(c).asc() for c in FILE_COLUMNS]).limit(n)


def sort_bars(bars: DataFrame) -> DataFrame:
    """Each ticker's bars numbered from 1 by date, then the remaining columns.

    Positions come from a range-partitioned sort on (ticker, date, ...), so a ticker with a
    very long history is spread over several tasks instead of one window partition.
    """
    order = [F.col(c).asc() for c in FILE_COLUMNS[1:]]
    numbered = with_ordinal(bars, order, name="seq", group=["TICKER"])
    return numbered.select("seq", *FILE_COLUMNS)


def stored_days(bars: DataFrame) -> DataFrame:
    """Distinct (TICKER, day) pairs: repeated rows collapse before any per-ticker work."""
    return bars.select("TICKER", F.to_date("OHLC_DATE").alias("day")).distinct()


def date_gaps(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Trading days missing between consecutive stored dates of each ticker.

    Dates are deduplicated first, so the per-ticker window sees at most one row per calendar
    day of history. The days inside each gap are generated from the pair of stored dates and
    filtered against the (small, broadcast) closure calendar.
    """
    days = stored_days(bars)
    w = Window.partitionBy("TICKER").orderBy("day")
    pairs = days.select(
        "TICKER", F.lag("day").over(w).alias("prev_date"), F.col("day").alias("next_date")
    ).filter(F.datediff("next_date", "prev_date") > 1)
    inside = pairs.select(
        "TICKER",
        F.explode(F.sequence(F.date_add("prev_date", 1), F.date_sub("next_date", 1))).alias(
            "missing_date"
        ),
        "prev_date",
        "next_date",
    ).filter(TM.is_weekday(F.col("missing_date")))
    return inside.join(
        F.broadcast(closures(holidays)),
        on=F.col("missing_date") == F.col("holiday_date"),
        how="left_anti",
    ).select("TICKER", "missing_date", "prev_date", "next_date")


def gap_fill_requests(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """One request range per run of missing trading days with no stored trading day between.

    Bars stored under a weekend or holiday date don't end a run: each missing day is numbered by
    the stored trading days before it, and equal numbers form one range.
    """
    missing = date_gaps(bars, holidays).select("TICKER", F.col("missing_date").alias("day"),
                                               F.lit(0).alias("stored"))
    trading = stored_days(bars).filter(TM.is_weekday(F.col("day"))).join(
        F.broadcast(closures(holidays)), on=F.col("day") == F.col("holiday_date"), how="left_anti"
    ).select("TICKER", "day", F.lit(1).alias("stored"))
    before = F.sum("stored").over(Window.partitionBy("TICKER").orderBy("day"))
    return missing.unionByName(trading).withColumn("before", before).filter("stored = 0").groupBy(
        "TICKER", "before").agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
    ).select("TICKER", "start_date", "end_date", "days")


# ---------------------------------------------------------------------------- result SQL
# DuckDB statements of what the operators above return, over the tables registered as views.

TABLE_STATS_SQL = """
SELECT count(*) AS row_count, count(DISTINCT TICKER) AS tickers,
       CAST(min(OHLC_DATE) AS DATE) AS first_date, CAST(max(OHLC_DATE) AS DATE) AS last_date
FROM daily_bars
"""

TICKER_COUNTS_SQL = """
SELECT TICKER, count(*) AS rows FROM daily_bars GROUP BY TICKER ORDER BY TICKER LIMIT 5
"""

SPLIT_BY_MONTH_SQL = """
SELECT TICKER, strftime(OHLC_DATE, '%Y-%m') AS period, count(*) AS bars,
       count(DISTINCT OHLC_DATE) AS distinct_days
FROM daily_bars GROUP BY ALL
"""

SPLIT_BY_YEAR_SQL = """
SELECT TICKER, CAST(year(OHLC_DATE) AS INTEGER) AS year, count(*) AS bars,
       count(DISTINCT OHLC_DATE) AS distinct_days
FROM daily_bars GROUP BY ALL
"""

RANGE_VOLUME_STATS_SQL = """
SELECT TICKER, count(*) AS days, avg(CAST(HIGH_PRICE - LOW_PRICE AS DOUBLE)) AS avg_range,
       avg(CAST(TRADING_VOLUME AS DOUBLE)) AS avg_volume
FROM daily_bars GROUP BY TICKER
"""

BAR_RULES_SQL = """
WITH f AS (
    SELECT TICKER,
        coalesce(OPEN_PRICE <= 0, false) OR coalesce(HIGH_PRICE <= 0, false)
            OR coalesce(LOW_PRICE <= 0, false) OR coalesce(CLOSE_PRICE <= 0, false) AS np,
        coalesce(LOW_PRICE > OPEN_PRICE, false) OR coalesce(LOW_PRICE > CLOSE_PRICE, false)
            OR coalesce(OPEN_PRICE > HIGH_PRICE, false)
            OR coalesce(CLOSE_PRICE > HIGH_PRICE, false) AS inc,
        coalesce(TRADING_VOLUME < 0, false) AS nv,
        TICKER IS NULL OR OHLC_DATE IS NULL OR OPEN_PRICE IS NULL OR HIGH_PRICE IS NULL
            OR LOW_PRICE IS NULL OR CLOSE_PRICE IS NULL OR TRADING_VOLUME IS NULL
            OR OHLC_TIMESTAMP IS NULL AS nul
    FROM daily_bars
)
SELECT TICKER, count(*) AS rows, CAST(count_if(np) AS BIGINT) AS nonpositive_price,
       CAST(count_if(inc) AS BIGINT) AS ohlc_inconsistent,
       CAST(count_if(nv) AS BIGINT) AS negative_volume, CAST(count_if(nul) AS BIGINT) AS null_values,
       CAST(count_if(np OR inc OR nv OR nul) AS BIGINT) AS rows_failing
FROM f GROUP BY TICKER
"""

DUPLICATE_BARS_SQL = """
SELECT TICKER, OHLC_DATE, count(*) AS copies,
       count(DISTINCT (OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE, TRADING_VOLUME,
                       OHLC_TIMESTAMP)) AS versions,
       count(DISTINCT (OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE, TRADING_VOLUME,
                       OHLC_TIMESTAMP)) = 1 AS agree
FROM daily_bars GROUP BY TICKER, OHLC_DATE HAVING count(*) > 1
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM daily_bars
ORDER BY TICKER, OHLC_DATE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE, TRADING_VOLUME,
         OHLC_TIMESTAMP
LIMIT 10
"""

SORT_BARS_SQL = """
SELECT row_number() OVER (PARTITION BY TICKER ORDER BY OHLC_DATE, OPEN_PRICE, HIGH_PRICE,
           LOW_PRICE, CLOSE_PRICE, TRADING_VOLUME, OHLC_TIMESTAMP) AS seq, *
FROM daily_bars
"""

DATE_GAPS_CTE = """
d AS (SELECT DISTINCT TICKER, CAST(OHLC_DATE AS DATE) AS day FROM daily_bars),
p AS (
    SELECT TICKER, lag(day) OVER (PARTITION BY TICKER ORDER BY day) AS prev_date,
           day AS next_date
    FROM d
),
g AS (
    SELECT TICKER, prev_date, next_date,
           CAST(unnest(generate_series(prev_date + 1, next_date - 1, INTERVAL 1 DAY)) AS DATE)
               AS missing_date
    FROM p WHERE next_date - prev_date > 1
),
gaps AS (
    SELECT TICKER, missing_date, prev_date, next_date FROM g
    WHERE isodow(missing_date) <= 5
      AND missing_date NOT IN (SELECT holiday_date FROM market_holidays WHERE NOT early_close)
)"""

DATE_GAPS_SQL = "WITH " + DATE_GAPS_CTE + """
SELECT * FROM gaps
"""

GAP_FILL_REQUESTS_SQL = "WITH " + DATE_GAPS_CTE + """
SELECT TICKER, min(missing_date) AS start_date, max(missing_date) AS end_date,
       count(*) AS days
FROM (
    SELECT g.TICKER, g.missing_date, count(t.day) AS before
    FROM gaps g LEFT JOIN (
        SELECT DISTINCT TICKER, CAST(OHLC_DATE AS DATE) AS day FROM daily_bars
        WHERE isodow(OHLC_DATE) < 6 AND CAST(OHLC_DATE AS DATE) NOT IN
            (SELECT holiday_date FROM market_holidays WHERE NOT early_close)
    ) t ON t.TICKER = g.TICKER AND t.day < g.missing_date
    GROUP BY ALL
) GROUP BY TICKER, before
"""
