"""Object-key expressions: base names, file kinds, tickers and periods encoded in names, and
the names each file layout writes.

Layouts of staged bar files (T is the ticker exactly as stored):

* monthly       ``T_YYYY_MM.parquet``
* nested        ``T/T_YYYY_MM.parquet``
* yearly        ``T_YYYY.parquet``
* consolidated  ``T_<label>.parquet`` (label ``2023_2025`` by default)
* range         ``T_<first>_<last>.parquet`` with ISO dates
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARQUET_SUFFIX = ".parquet"

# Base name of a monthly file: ticker, four-digit year, two-digit month.
MONTHLY_NAME = r"^(.+)_(\d{4})_(\d{2})\.parquet$"
# A date part inside a name: YYYY_MM, or an ISO date YYYY-MM-DD.
DATE_PART = r"(\d{4})(?:_(\d{2})|-(\d{2})-\d{2})"

LAYOUTS = ("monthly", "nested", "yearly", "consolidated", "range")


def base_name(key: Column) -> Column:
    """Text after the last '/', empty for folder markers ending in '/'."""
    return F.substring_index(key, "/", -1)


def is_parquet(key: Column) -> Column:
    """Key ends in '.parquet' (case-sensitive; 'x.parquet.tmp' is not Parquet)."""
    return key.endswith(PARQUET_SUFFIX)


def parsed_ticker(key: Column) -> Column:
    """Ticker encoded in a Parquet key: base-name text before its first '_'.

    Null for keys that are not Parquet or whose base name has no '_'. Nested keys
    (``AAPL/AAPL_2024_01.parquet``) give the base name's ticker, and dots survive
    (``BRK.B_2023_2025.parquet`` gives ``BRK.B``).
    """
    name = base_name(key)
    return F.when(is_parquet(key) & name.contains("_"), F.substring_index(name, "_", 1))


def monthly_period(key: Column) -> Column:
    """``struct(year, month)`` claimed by a monthly file's base name, null for other names."""
    name = base_name(key)
    matches = name.rlike(MONTHLY_NAME)
    return F.when(
        matches,
        F.struct(
            F.regexp_extract(name, MONTHLY_NAME, 2).cast("int").alias("year"),
            F.regexp_extract(name, MONTHLY_NAME, 3).cast("int").alias("month"),
        ),
    )


def first_period(key: Column) -> Column:
    """``struct(year, month)`` of the base name's first date part, null if it has none.

    A date part is ``YYYY_MM`` or an ISO date ``YYYY-MM-DD``; the leftmost one counts.
    """
    name = base_name(key)
    month = F.coalesce(
        F.nullif(F.regexp_extract(name, DATE_PART, 2), F.lit("")),
        F.nullif(F.regexp_extract(name, DATE_PART, 3), F.lit("")),
    )
    return F.when(
        name.rlike(DATE_PART),
        F.struct(
            F.regexp_extract(name, DATE_PART, 1).cast("int").alias("year"),
            month.cast("int").alias("month"),
        ),
    )


def layout_key(layout: str, ticker: Column, date: Column, first: Column = None,
               last: Column = None, label: str = "2023_2025") -> Column:
    """Object key a bar of ``ticker`` on ``date`` is written under in ``layout``.

    ``range`` needs the group's ``first`` and ``last`` dates.
    """
    if layout == "monthly":
        return F.concat(ticker, F.lit("_"), F.date_format(date, "yyyy_MM"), F.lit(PARQUET_SUFFIX))
    if layout == "nested":
        return F.concat(ticker, F.lit("/"), ticker, F.lit("_"), F.date_format(date, "yyyy_MM"),
                        F.lit(PARQUET_SUFFIX))
    if layout == "yearly":
        return F.concat(ticker, F.lit("_"), F.date_format(date, "yyyy"), F.lit(PARQUET_SUFFIX))
    if layout == "consolidated":
        return F.concat(ticker, F.lit(f"_{label}{PARQUET_SUFFIX}"))
    if layout == "range":
        return F.concat(ticker, F.lit("_"), F.date_format(first, "yyyy-MM-dd"), F.lit("_"),
                        F.date_format(last, "yyyy-MM-dd"), F.lit(PARQUET_SUFFIX))
    raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
