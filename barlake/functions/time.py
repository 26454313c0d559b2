"""Time expressions for bars.

Every expression here is independent of the session time zone: epoch milliseconds are turned
into zone-less UTC wall time by plain arithmetic on a TIMESTAMP_NTZ epoch, and the exchange
date comes from an explicit zone conversion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.schema import EXCHANGE_ZONE

# Days of history fetched for a ticker that has none stored.
LOOKBACK_DAYS = 730


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def bar_timestamp(epoch_ms: Column) -> Column:
    """Epoch milliseconds as zone-less UTC wall-clock time (microsecond precision)."""
    return F.timestamp_add("MILLISECOND", epoch_ms, F.expr(EPOCH_NTZ))


def exchange_date(utc_wall: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """Calendar date in ``zone`` of an instant given as zone-less UTC wall time."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall))


def trade_date(epoch_ms: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """Exchange calendar date of an epoch-millisecond bar time, daylight saving aware."""
    return exchange_date(bar_timestamp(epoch_ms), zone)


def midnight(date_col: Column) -> Column:
    """A date as a zone-less timestamp at midnight."""
    return date_col.cast("timestamp_ntz")


def last_complete_day(as_of: Column) -> Column:
    """End date of a refresh: two days back on Sunday, otherwise one day back."""
    return F.date_sub(as_of, F.when(F.dayofweek(as_of) == 1, 2).otherwise(1))


def last_complete_day_py(as_of: dt.date) -> dt.date:
    """``last_complete_day`` for a Python date."""
    return as_of - dt.timedelta(days=2 if as_of.weekday() == 6 else 1)


def lookback_start(as_of: Column, days: int = LOOKBACK_DAYS) -> Column:
    """First date fetched for a ticker with no stored history."""
    return F.date_sub(as_of, days)


def month_pieces(start: Column, end: Column) -> Column:
    """Array of ``struct(piece_start, piece_end)``: ``[start, end]`` cut into calendar months.

    The first piece begins at ``start``, the last ends at ``end``; empty when start > end.
    """
    months = F.sequence(F.trunc(start, "MM"), F.trunc(end, "MM"), F.expr("INTERVAL 1 MONTH"))
    pieces = F.transform(
        months,
        lambda m: F.struct(
            F.greatest(m, start).alias("piece_start"),
            F.least(F.last_day(m), end).alias("piece_end"),
        ),
    )
    return F.when(start <= end, pieces).otherwise(F.array().cast(pieces_type()))


def pieces_type() -> str:
    return "array<struct<piece_start:date,piece_end:date>>"


def is_weekday(date_col: Column) -> Column:
    """Monday to Friday."""
    return F.dayofweek(date_col).between(2, 6)


def to_date_py(value) -> dt.date:
    """Accept a date, a datetime or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def to_utc_instant_py(value) -> dt.datetime:
    """Accept an aware datetime, a naive datetime (taken as UTC) or an ISO string (UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC instant, whatever the session time zone."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (to_utc_instant_py(value) - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
