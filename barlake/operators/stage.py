"""The stage: its object listing and the rows of its readable Parquet objects.

The listing (``stage_objects``: key, size, modification time) and the staged rows
(``staged_bars``: key, row position in the file, then the eight file columns) are plain
tables, so every report here is a scan plus an aggregate; filters on the key reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import keys as K
from barlake.functions.quantiles import exact_quantiles
from barlake.session import scalar
from barlake.schema import BAR_FILE_SCHEMA, FILE_COLUMNS, NUMERIC_COLUMNS, PRICE_COLUMNS


def file_inventory(listing: DataFrame) -> DataFrame:
    """Every stage object with its base name and whether it is a Parquet object."""
    key = F.col("object_key")
    return listing.select(
        "object_key",
        K.base_name(key).alias("base_name"),
        K.is_parquet(key).alias("is_parquet"),
        "size_bytes",
        "last_modified",
    )


def file_name_parse(listing: DataFrame) -> DataFrame:
    """Ticker of each Parquet object whose base name contains '_'."""
    parsed = listing.select("object_key", K.parsed_ticker(F.col("object_key")).alias("ticker"))
    return parsed.filter(F.col("ticker").isNotNull())


def distinct_tickers(listing: DataFrame) -> DataFrame:
    """Tickers with files in the stage and their object counts (case matters)."""
    return file_name_parse(listing).groupBy("ticker").agg(F.count(F.lit(1)).alias("files"))


def latest_tickers(listing: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` greatest tickers in binary order, with their file counts."""
    return distinct_tickers(listing).orderBy(F.col("ticker").desc()).limit(n)


def unreadable_objects(listing: DataFrame, footers: DataFrame) -> DataFrame:
    """Parquet objects without a readable footer, checked over every object."""
    parquet = listing.filter(K.is_parquet(F.col("object_key")))
    missing = parquet.join(footers.select("object_key"), on="object_key", how="left_anti")
    return missing.select(
        "object_key", "size_bytes", "last_modified", (F.col("size_bytes") == 0).alias("zero_bytes")
    )


def file_name(bars: DataFrame, layout: str = "monthly", label: str = "2023_2025") -> DataFrame:
    """The object key each group of stored bars would be written under in ``layout``."""
    t, d = F.col("TICKER"), F.col("OHLC_DATE")
    if layout in ("monthly", "nested", "range"):
        group = [t, F.date_format(d, "yyyy-MM").alias("_period")]
    elif layout == "yearly":
        group = [t, F.year(d).alias("_period")]
    elif layout == "consolidated":
        group = [t]
    else:
        raise ValueError(f"unknown layout {layout!r}; expected one of {K.LAYOUTS}")
    agg = bars.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"), F.min(d).alias("_first"), F.max(d).alias("_last")
    )
    key = K.layout_key(layout, F.col("TICKER"), F.col("_first"), F.col("_first"),
                       F.col("_last"), label)
    return agg.select("TICKER", key.alias("object_key"), "rows")


def month_guard(staged: DataFrame) -> DataFrame:
    """Rows of each monthly file inside and outside the year and month its name claims."""
    period = K.monthly_period(F.col("object_key"))
    tagged = staged.select("object_key", period.alias("p"), "OHLC_DATE").filter(
        F.col("p").isNotNull()
    )
    inside = (F.year("OHLC_DATE") == F.col("p.year")) & (F.month("OHLC_DATE") == F.col("p.month"))
    return tagged.groupBy("object_key").agg(
        F.count_if(inside).alias("rows_kept"), F.count_if(~inside).alias("rows_dropped")
    )


def guarded_rows(staged: DataFrame) -> DataFrame:
    """Rows of monthly files that lie in the month their file name claims."""
    period = K.monthly_period(F.col("object_key"))
    return staged.filter(
        period.isNotNull()
        & (F.year("OHLC_DATE") == period.getField("year"))
        & (F.month("OHLC_DATE") == period.getField("month"))
    )


def parquet_scan(staged: DataFrame, prefix: str = "") -> DataFrame:
    """Rows of every Parquet object whose key starts with ``prefix`` (nested keys included)."""
    key = F.col("object_key")
    selected = staged.filter(key.startswith(prefix) & K.is_parquet(key)) if prefix else \
        staged.filter(K.is_parquet(key))
    return selected.select("object_key", "file_row", *FILE_COLUMNS)


def file_profile(staged: DataFrame) -> DataFrame:
    """Per object: rows, first ticker, date range, price and volume extremes."""
    lowest = F.least(*[F.col(c) for c in PRICE_COLUMNS])
    highest = F.greatest(*[F.col(c) for c in PRICE_COLUMNS])
    return staged.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by("TICKER", "file_row").alias("first_ticker"),
        F.min("OHLC_DATE").alias("first_date"),
        F.max("OHLC_DATE").alias("last_date"),
        F.min(lowest).alias("price_min"),
        F.max(highest).alias("price_max"),
        F.min("TRADING_VOLUME").alias("volume_min"),
        F.max("TRADING_VOLUME").alias("volume_max"),
    )


def _long_values(staged: DataFrame) -> DataFrame:
    """Non-null numeric values as (column index, value) rows."""
    stack = ", ".join(f"{i}, `{c}`" for i, c in enumerate(NUMERIC_COLUMNS))
    return staged.selectExpr(f"stack({len(NUMERIC_COLUMNS)}, {stack}) as (col_idx, value)").filter(
        F.col("value").isNotNull()
    )


def _column_name(idx: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(c) for c in NUMERIC_COLUMNS]), idx + 1)


def _moments(values: DataFrame) -> DataFrame:
    return values.groupBy("col_idx").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


QUANTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def _every_column(described: DataFrame) -> DataFrame:
    """One row for each numeric column; a column without values has count 0 and no figures."""
    columns = described.sparkSession.createDataFrame([(n,) for n in NUMERIC_COLUMNS], "column string")
    return columns.join(described, on="column", how="left").fillna(0, ["count"])


def describe_bars(staged: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each numeric column.

    Quartiles interpolate linearly between order statistics at position p(n-1).
    """
    found = exact_quantiles(staged, NUMERIC_COLUMNS, list(QUANTILES.values()))
    quartiles = staged.sparkSession.createDataFrame(
        [(i, *found[c]) for i, c in enumerate(NUMERIC_COLUMNS)],
        "col_idx int, " + ", ".join(f"{q} double" for q in QUANTILES))
    return _every_column(_moments(_long_values(staged)).join(quartiles, on="col_idx").select(
        _column_name(F.col("col_idx")).alias("column"), "count", "mean", "stddev", "min", *QUANTILES, "max"))


def approx_describe_bars(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``describe_bars`` with Greenwald-Khanna quartiles (rank error at most n / accuracy)."""
    values = _long_values(staged)
    return _every_column(values.groupBy("col_idx").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("qs"),
        F.max("value").alias("max"),
    ).select(
        _column_name(F.col("col_idx")).alias("column"), "count", "mean", "stddev", "min",
        F.col("qs")[0].alias("q25"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q75"),
        "max",
    ))


def heavy_tickers(staged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tickers with most staged rows, their files and share of all rows.

    The per-ticker counts are pre-aggregated map-side and the top ``k`` is a distributed
    top-k; the total row count is a one-number aggregate fetched to the driver.
    """
    per = staged.groupBy("TICKER").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("object_key").alias("files")
    )
    top = per.orderBy(F.col("rows").desc(), F.col("TICKER").asc()).limit(k)
    total = scalar(staged.agg(F.count(F.lit(1))))
    return top.select(
        "TICKER", "rows", "files",
        (F.col("rows").cast("double") / F.lit(float(total or 0))).alias("share"),
    )


def basis_drift(staged: DataFrame) -> DataFrame:
    """Ticker-days whose positive close differs between staged files."""
    valid = staged.filter(F.col("CLOSE_PRICE") > 0)
    return (
        valid.groupBy("TICKER", "OHLC_DATE")
        .agg(
            F.count_distinct("object_key").alias("files"),
            F.count_distinct("CLOSE_PRICE").alias("versions"),
            F.min("CLOSE_PRICE").alias("min_close"),
            F.max("CLOSE_PRICE").alias("max_close"),
        )
        .filter(F.col("versions") >= 2)
        .withColumn("ratio", F.col("max_close") / F.col("min_close"))
    )


def stage_table_reconcile(staged: DataFrame, bars: DataFrame) -> DataFrame:
    """Per ticker: distinct days staged, stored, staged but not stored, stored but not staged.

    Both sides are reduced to distinct (ticker, day) pairs and unioned with side flags, so the
    comparison is two aggregates rather than a join of the raw tables.
    """
    s = staged.select(F.col("TICKER").alias("ticker"), F.to_date("OHLC_DATE").alias("day"),
                      F.lit(1).alias("s"), F.lit(0).alias("t"))
    t = bars.select(F.col("TICKER").alias("ticker"), F.to_date("OHLC_DATE").alias("day"),
                    F.lit(0).alias("s"), F.lit(1).alias("t"))
    days = s.unionByName(t).groupBy("ticker", "day").agg(
        F.max("s").alias("s"), F.max("t").alias("t")
    )
    return days.groupBy("ticker").agg(
        F.count_if(F.col("s") == 1).alias("staged_days"),
        F.count_if(F.col("t") == 1).alias("stored_days"),
        F.count_if((F.col("s") == 1) & (F.col("t") == 0)).alias("missing_in_table"),
        F.count_if((F.col("s") == 0) & (F.col("t") == 1)).alias("extra_in_table"),
    )


# ---------------------------------------------------------------------------- result SQL
# DuckDB statements of what the operators above return, over the tables registered as views.

PARSED_KEYS_CTE = """
k AS (
    SELECT *, regexp_replace(object_key, '^.*/', '') AS base FROM stage_objects
),
parsed AS (
    SELECT object_key, split_part(base, '_', 1) AS ticker, size_bytes, last_modified
    FROM k WHERE object_key LIKE '%.parquet' AND base LIKE '%\\_%' ESCAPE '\\'
)"""

FILE_INVENTORY_SQL = """
SELECT object_key, regexp_replace(object_key, '^.*/', '') AS base_name,
       object_key LIKE '%.parquet' AS is_parquet, size_bytes, last_modified
FROM stage_objects
"""

FILE_NAME_PARSE_SQL = "WITH " + PARSED_KEYS_CTE + """
SELECT object_key, ticker FROM parsed
"""

DISTINCT_TICKERS_SQL = "WITH " + PARSED_KEYS_CTE + """
SELECT ticker, count(*) AS files FROM parsed GROUP BY ticker
"""

LATEST_TICKERS_SQL = "WITH " + PARSED_KEYS_CTE + """
SELECT ticker, count(*) AS files FROM parsed GROUP BY ticker ORDER BY ticker DESC LIMIT 10
"""

UNREADABLE_OBJECTS_SQL = """
SELECT object_key, size_bytes, last_modified, size_bytes = 0 AS zero_bytes
FROM stage_objects
WHERE object_key LIKE '%.parquet'
  AND object_key NOT IN (SELECT object_key FROM file_footers)
"""

FILE_NAME_SQL = """
SELECT TICKER, TICKER || '_' || strftime(min(OHLC_DATE), '%Y_%m') || '.parquet' AS object_key,
       count(*) AS rows
FROM daily_bars GROUP BY TICKER, strftime(OHLC_DATE, '%Y-%m')
"""

MONTH_GUARD_SQL = """
WITH m AS (
    SELECT object_key, OHLC_DATE,
           regexp_extract(regexp_replace(object_key, '^.*/', ''),
                          '^(.+)_([0-9]{4})_([0-9]{2})\\.parquet$', ['t', 'y', 'm']) AS p
    FROM staged_bars
    WHERE regexp_matches(regexp_replace(object_key, '^.*/', ''),
                         '^(.+)_([0-9]{4})_([0-9]{2})\\.parquet$')
)
SELECT object_key,
       count_if(year(OHLC_DATE) = CAST(p.y AS INTEGER) AND month(OHLC_DATE) = CAST(p.m AS INTEGER))
           AS rows_kept,
       count_if(NOT (year(OHLC_DATE) = CAST(p.y AS INTEGER)
                     AND month(OHLC_DATE) = CAST(p.m AS INTEGER))) AS rows_dropped
FROM m GROUP BY object_key
"""

PARQUET_SCAN_SQL = """
SELECT object_key, file_row, TICKER, OHLC_DATE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE,
       TRADING_VOLUME, OHLC_TIMESTAMP
FROM staged_bars WHERE object_key LIKE '%.parquet'
"""

FILE_PROFILE_SQL = """
SELECT object_key, count(*) AS rows, arg_min(TICKER, file_row) AS first_ticker,
       min(OHLC_DATE) AS first_date, max(OHLC_DATE) AS last_date,
       min(least(OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE)) AS price_min,
       max(greatest(OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE)) AS price_max,
       min(TRADING_VOLUME) AS volume_min, max(TRADING_VOLUME) AS volume_max
FROM staged_bars GROUP BY object_key
"""

DESCRIBE_BARS_SQL = """
WITH v AS (
    UNPIVOT (SELECT OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE, TRADING_VOLUME
             FROM staged_bars)
    ON OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE, TRADING_VOLUME
    INTO NAME "column" VALUE value
)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM v GROUP BY "column"
"""

HEAVY_TICKERS_SQL = """
SELECT TICKER, count(*) AS rows, count(DISTINCT object_key) AS files,
       count(*) / (SELECT count(*) FROM staged_bars) AS share
FROM staged_bars GROUP BY TICKER ORDER BY rows DESC, TICKER LIMIT 10
"""

BASIS_DRIFT_SQL = """
SELECT TICKER, OHLC_DATE, count(DISTINCT object_key) AS files,
       count(DISTINCT CLOSE_PRICE) AS versions, min(CLOSE_PRICE) AS min_close,
       max(CLOSE_PRICE) AS max_close, max(CLOSE_PRICE) / min(CLOSE_PRICE) AS ratio
FROM staged_bars WHERE CLOSE_PRICE > 0
GROUP BY TICKER, OHLC_DATE HAVING count(DISTINCT CLOSE_PRICE) >= 2
"""

STAGE_TABLE_RECONCILE_SQL = """
WITH s AS (SELECT DISTINCT TICKER AS ticker, CAST(OHLC_DATE AS DATE) AS d FROM staged_bars),
t AS (SELECT DISTINCT TICKER AS ticker, CAST(OHLC_DATE AS DATE) AS d FROM daily_bars),
tk AS (SELECT ticker FROM s UNION SELECT ticker FROM t)
SELECT tk.ticker,
       (SELECT count(*) FROM s WHERE s.ticker = tk.ticker) AS staged_days,
       (SELECT count(*) FROM t WHERE t.ticker = tk.ticker) AS stored_days,
       (SELECT count(*) FROM s WHERE s.ticker = tk.ticker
           AND NOT EXISTS (SELECT 1 FROM t WHERE t.ticker = s.ticker AND t.d = s.d))
           AS missing_in_table,
       (SELECT count(*) FROM t WHERE t.ticker = tk.ticker
           AND NOT EXISTS (SELECT 1 FROM s WHERE s.ticker = t.ticker AND s.d = t.d))
           AS extra_in_table
FROM tk
"""



# ----------------------------------------------------------------------------- duplicate files


def stage_redundancy(staged: DataFrame) -> DataFrame:
    """Per staged object: rows, rows whose eight values also appear in another object, and
    whether every row does (the file adds nothing and can be purged before a reload).

    Rows are grouped by their value tuple to count the distinct objects holding it; a tuple
    staged in many files (a canary bar in every probe file) is counted by a distinct
    aggregation, never gathered into one list.
    """
    value = F.struct(*[F.col(c) for c in FILE_COLUMNS]).alias("_v")
    holders = staged.groupBy(value).agg(F.count_distinct("object_key").alias("_holders"))
    tagged = staged.select("object_key", value).join(holders, on="_v", how="inner")
    per_file = tagged.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_holders") > 1).alias("shared_rows"),
    )
    return per_file.withColumn("redundant", F.col("shared_rows") == F.col("rows"))


STAGE_REDUNDANCY_SQL = """
WITH v AS (
    SELECT object_key, (TICKER, OHLC_DATE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE,
                        TRADING_VOLUME, OHLC_TIMESTAMP) AS val
    FROM staged_bars
),
h AS (SELECT val, count(DISTINCT object_key) AS holders FROM v GROUP BY val)
SELECT v.object_key, count(*) AS rows, count_if(h.holders > 1) AS shared_rows,
       count_if(h.holders > 1) = count(*) AS redundant
FROM v JOIN h ON h.val IS NOT DISTINCT FROM v.val
GROUP BY v.object_key
"""


# ----------------------------------------------------------------------------- file schema


def schema_enforce(rows: DataFrame) -> DataFrame:
    """Staged rows forced to the eight-column file schema, in file order, with zone-less
    microsecond timestamps; the object key and row position are kept."""
    return rows.select(
        "object_key", "file_row",
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in BAR_FILE_SCHEMA],
    )


SCHEMA_ENFORCE_SQL = """
SELECT object_key, file_row, CAST(TICKER AS VARCHAR) AS TICKER,
       CAST(OHLC_DATE AS TIMESTAMP) AS OHLC_DATE, CAST(OPEN_PRICE AS DOUBLE) AS OPEN_PRICE,
       CAST(HIGH_PRICE AS DOUBLE) AS HIGH_PRICE, CAST(LOW_PRICE AS DOUBLE) AS LOW_PRICE,
       CAST(CLOSE_PRICE AS DOUBLE) AS CLOSE_PRICE, CAST(TRADING_VOLUME AS DOUBLE) AS TRADING_VOLUME,
       CAST(OHLC_TIMESTAMP AS TIMESTAMP) AS OHLC_TIMESTAMP
FROM staged_bars
"""
