"""Expressions that read ingestion run logs.

Lines look like ``yyyy-MM-dd HH:mm:ss,SSS - LEVEL - message``; traceback lines carry no
prefix. Messages of interest: ``Processing ticker i/n: T``, ``... from YYYY-MM-DD to
YYYY-MM-DD``, and the summary counters ``Total tickers analyzed: N``, ``Successfully
processed: N``, ``Failed: N``, ``Files uploaded: N``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - ([A-Za-z]+) - (.*)$"
PROGRESS = r"Processing ticker (\d+)/(\d+): (.*)$"
RANGE = r"from (\d{4}-\d{2}-\d{2}) to (\d{4}-\d{2}-\d{2})"

# Summary counters written at the end of a run, with the names log readers report them by.
COUNTERS = {
    "Total tickers analyzed": "total_tickers",
    "Successfully processed": "successful",
    "Failed": "failed",
    "Files uploaded": "files_uploaded",
}
COUNTER_AT_START = r"^(Total tickers analyzed|Successfully processed|Failed|Files uploaded): (-?\d+)"


def _group(text: Column, pattern: str, idx: int) -> Column:
    """Regex group ``idx`` when ``pattern`` matches, else null."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, idx))


def line_ts(line: Column) -> Column:
    """Zone-less millisecond timestamp of a prefixed line, null for other lines."""
    text = _group(line, PREFIX, 1)
    return F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        F.concat(F.substring(text, 18, 2), F.lit("."), F.substring(text, 21, 3)).cast("decimal(8,6)"),
    )


def line_level(line: Column) -> Column:
    return _group(line, PREFIX, 2)


def line_message(line: Column) -> Column:
    return F.coalesce(_group(line, PREFIX, 3), line)


def progress(message: Column) -> tuple[Column, Column, Column]:
    """(i, n, ticker) of a ``Processing ticker i/n: T`` message."""
    return (
        _group(message, PROGRESS, 1).try_cast("int"),
        _group(message, PROGRESS, 2).try_cast("int"),
        _group(message, PROGRESS, 3),
    )


def date_range(text: Column) -> tuple[Column, Column]:
    """(start, end) of the first ``from D to D`` in the text."""
    return (
        _group(text, RANGE, 1).try_cast("date"),
        _group(text, RANGE, 2).try_cast("date"),
    )


def counter(message: Column) -> tuple[Column, Column]:
    """(name, value) of a summary counter message."""
    return (
        _group(message, COUNTER_AT_START, 1),
        _group(message, COUNTER_AT_START, 2).try_cast("bigint"),
    )


def counter_anywhere(line: Column, name: str) -> Column:
    """Integer after the first ``<name>: `` anywhere in a line, else null."""
    pattern = name + r": (-?\d+)"
    return _group(line, pattern, 1).try_cast("bigint")


def hms(seconds: Column) -> Column:
    """Whole seconds as ``HH:MM:SS``; hours are not capped at 24."""
    s = seconds.cast("bigint")
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)
