"""The bar table stored partitioned by year and month and clustered by ticker and date.

Rows are range-partitioned on (year, month, ticker, date) before the write: each task takes a
contiguous slice of that order, so files inside a month folder are sorted by ticker and date
(tight Parquet min/max statistics for ticker and date filters) and a month or a ticker much
larger than the others is split across tasks instead of landing in one. Readers that filter
on ``year`` and ``month`` prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.schema import BAR_TABLE_SCHEMA, FILE_COLUMNS

# Upper bound on rows per written file, so a huge month still gives files of a sane size.
MAX_ROWS_PER_FILE = 5_000_000


def write_layout(bars: DataFrame, root: str, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
    """Write ``bars`` under ``root`` partitioned by year and month, sorted within files."""
    typed = bars.select(*[F.col(f.name).cast(f.dataType) for f in BAR_TABLE_SCHEMA])
    keyed = typed.withColumns(
        {"year": F.year("OHLC_DATE").cast("int"), "month": F.month("OHLC_DATE").cast("int")}
    )
    order = ["year", "month", "TICKER", "OHLC_DATE"]
    (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("year", "month")
        .parquet(root)
    )


def read_layout(spark: SparkSession, root: str) -> DataFrame:
    """The table as written, with its ``year`` and ``month`` partition columns."""
    return spark.read.parquet(root)


def layout_summary(table: DataFrame) -> DataFrame:
    """Rows and distinct tickers per year and month partition."""
    return table.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("TICKER").alias("tickers")
    )


def table_layout(bars: DataFrame, root: str) -> DataFrame:
    """Write the layout and summarize it as read back."""
    write_layout(bars, root)
    return layout_summary(read_layout(bars.sparkSession, root)).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "rows", "tickers"
    )


def table_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored bars, without partition columns."""
    return read_layout(spark, root).select(*FILE_COLUMNS)


# DuckDB statement of the per-partition summary of the stored layout.
TABLE_LAYOUT_SQL = """
SELECT CAST(year(OHLC_DATE) AS INTEGER) AS year, CAST(month(OHLC_DATE) AS INTEGER) AS month,
       count(*) AS rows, count(DISTINCT TICKER) AS tickers
FROM daily_bars GROUP BY ALL
"""
