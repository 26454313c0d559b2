"""Conversion of staged file values to bar table types, with a reject reason.

Prices are rounded half away from zero to 4 decimals from the double's decimal text (so
1.23455 becomes 1.2346) and stored as DECIMAL(12,4); volume is rounded likewise to an integer
(10.5 becomes 11). A row is rejected for the first of: a null in any of the eight file
columns (NULL_VALUE), a ticker over 10 characters (TICKER_TOO_LONG), a rounded price of
absolute value 1e8 or more or a volume outside BIGINT (OUT_OF_RANGE).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.schema import FILE_COLUMNS, MAX_TICKER_LENGTH, PRICE_COLUMNS, PRICE_TYPE

PRICE_LIMIT = 1e8

NULL_VALUE = "NULL_VALUE"
TICKER_TOO_LONG = "TICKER_TOO_LONG"
OUT_OF_RANGE = "OUT_OF_RANGE"


def _price(name: str) -> str:
    return f"round(cast({name} as double), 4)"


_VOLUME = "round(cast(TRADING_VOLUME as double), 0)"
# The volume is compared as a double: a cast would turn 2^63 into the largest bigint.
_REASON = f"""CASE
    WHEN {" OR ".join(f"{name} IS NULL" for name in FILE_COLUMNS)} THEN '{NULL_VALUE}'
    WHEN char_length(TICKER) > {MAX_TICKER_LENGTH} THEN '{TICKER_TOO_LONG}'
    WHEN {" OR ".join(f"NOT abs({_price(name)}) < {PRICE_LIMIT}D" for name in PRICE_COLUMNS)}
      OR NOT ({_VOLUME} >= {-2.0**63}D AND {_VOLUME} < {2.0**63}D) THEN '{OUT_OF_RANGE}' END"""


def reject_reason() -> Column:
    """Why a staged row cannot enter the bar table, or null when it can."""
    return F.expr(_REASON)


def conform(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``accepted`` and ``reject_reason``; convert the eight columns to table types.

    Converted values are null on rejected rows. ``keep`` lists extra columns carried through.
    """
    ok = f"({_REASON}) IS NULL"
    return df.selectExpr(
        *(keep or []),
        f"{ok} AS accepted",
        f"{_REASON} AS reject_reason",
        "TICKER",
        "cast(OHLC_DATE as timestamp_ntz) AS OHLC_DATE",
        *[f"CASE WHEN {ok} THEN try_cast({_price(name)} AS {PRICE_TYPE.simpleString()}) END AS {name}"
          for name in PRICE_COLUMNS],
        f"CASE WHEN {ok} THEN try_cast({_VOLUME} AS bigint) END AS TRADING_VOLUME",
        "cast(OHLC_TIMESTAMP as timestamp_ntz) AS OHLC_TIMESTAMP",
    )


def accepted_rows(df: DataFrame) -> DataFrame:
    """Conformed rows that the bar table accepts, in table column order."""
    return conform(df).filter(F.col("accepted")).select(*FILE_COLUMNS)
