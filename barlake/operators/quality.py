"""Stage verification: contents, format and freshness checks, their roll-up and the verdict.

The listing is read once and every check is an aggregate over it, so verification scans the
stage listing (and the footers of the sampled files) and never the staged data. Every
instant is compared in UTC, whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import keys as K
from barlake.functions import time as TM
from barlake.functions.ordinal import with_ordinal
from barlake.schema import FAILED, FILE_COLUMNS, PARTIAL, PASSED, REQUIRED_FILE_COLUMNS, WARNING
from barlake.session import scalar

DEFAULT_AS_OF = dt.datetime(2025, 9, 13, 16, 0, 0, tzinfo=dt.timezone.utc)
RECENT_HOURS = 24
DEFAULT_SAMPLE = 3

STAGE_CHECK = "stage_check"
FORMAT_CHECK = "format_check"
FRESHNESS_CHECK = "freshness_check"
OVERALL = "overall"


def _recent_bound(as_of) -> F.Column:
    return TM.instant_literal(TM.to_utc_instant_py(as_of) - dt.timedelta(hours=RECENT_HOURS))


def is_recent(last_modified: F.Column, as_of=DEFAULT_AS_OF) -> F.Column:
    """Modified strictly after ``as_of`` minus 24 hours (later instants count too)."""
    return last_modified > _recent_bound(as_of)


def recent_files(listing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Objects of any kind modified within the 24 hours before ``as_of``."""
    return listing.filter(is_recent(F.col("last_modified"), as_of)).select(
        "object_key", "last_modified"
    )


def period_flags(as_of_date: dt.date) -> tuple[F.Column, F.Column]:
    """(substring_match, exact_match) of keys against the month of ``as_of_date``."""
    key = F.col("object_key")
    yyyy, mm = f"{as_of_date.year:04d}", f"{as_of_date.month:02d}"
    substring = key.contains(yyyy) & key.contains(mm)
    period = K.first_period(key)
    exact = F.coalesce(
        (period.getField("year") == as_of_date.year) & (period.getField("month") == as_of_date.month),
        F.lit(False),
    )
    return substring, exact


def current_period_files(listing: DataFrame, as_of=dt.date(2025, 9, 13)) -> DataFrame:
    """Keys that belong to the month of ``as_of`` by the substring test or the parsed period."""
    substring, exact = period_flags(TM.to_date_py(as_of))
    flagged = listing.select(
        "object_key", substring.alias("substring_match"), exact.alias("exact_match")
    )
    return flagged.filter(F.col("substring_match") | F.col("exact_match"))


def sample_files(listing: DataFrame, sample_count=DEFAULT_SAMPLE) -> DataFrame:
    """The Parquet files that stand for the stage: first, middle and last by key.

    With ``n`` Parquet keys in binary order, all are picked when ``n <= sample_count``,
    otherwise positions 0, n div 2 and n - 1. ``sample_count='all'`` picks every file.
    """
    parquet = listing.filter(K.is_parquet(F.col("object_key"))).select("object_key")
    ranked = with_ordinal(parquet, [F.col("object_key")], name="_pos1")
    pos = (F.col("_pos1") - 1).alias("position")
    if sample_count == "all":
        return ranked.select("object_key", pos)
    n = scalar(parquet.agg(F.count(F.lit(1)))) or 0
    if n <= int(sample_count):
        return ranked.select("object_key", pos)
    return ranked.filter((F.col("_pos1") - 1).isin(0, n // 2, n - 1)).select("object_key", pos)


def format_check(listing: DataFrame, footers: DataFrame, sample_count=DEFAULT_SAMPLE) -> DataFrame:
    """Per sampled file: readable, rows, columns, whether all eight bar columns are present.

    A file fails when it has no footer or lacks any of the seven required columns (exact
    case); a missing OHLC_TIMESTAMP alone passes with ``schema_ok`` false.
    """
    picked = sample_files(listing, sample_count)
    f = footers.select("object_key", "num_rows", "column_names")
    joined = picked.join(f, on="object_key", how="left")
    names = F.col("column_names")
    readable = names.isNotNull()
    has_all = F.size(F.array_except(F.array(*[F.lit(c) for c in FILE_COLUMNS]), names)) == 0
    has_required = F.size(
        F.array_except(F.array(*[F.lit(c) for c in REQUIRED_FILE_COLUMNS]), names)
    ) == 0
    return joined.select(
        "object_key",
        readable.alias("readable"),
        F.col("num_rows").alias("rows"),
        F.when(readable, F.size(names)).cast("int").alias("columns"),
        F.coalesce(has_all, F.lit(False)).alias("schema_ok"),
        F.when(readable & F.coalesce(has_required, F.lit(False)), F.lit(PASSED))
        .otherwise(F.lit(FAILED))
        .alias("file_status"),
    )


def format_status(checked: DataFrame) -> DataFrame:
    """One row: WARNING with no picked file, PASSED if all pass, else PARTIAL."""
    return checked.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("file_status") == PASSED).alias("_ok"),
    ).select(
        F.lit(FORMAT_CHECK).alias("check"),
        F.when(F.col("_n") == 0, F.lit(WARNING))
        .when(F.col("_ok") == F.col("_n"), F.lit(PASSED))
        .otherwise(F.lit(PARTIAL))
        .alias("status"),
    )


def stage_check(listing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Object count, tickers with files and recently written ticker files."""
    ticker = K.parsed_ticker(F.col("object_key"))
    return listing.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_distinct(ticker).alias("unique_tickers"),
        F.count_if(ticker.isNotNull() & is_recent(F.col("last_modified"), as_of)).alias(
            "recent_ticker_files"
        ),
    ).withColumn(
        "status", F.when(F.col("total_files") == 0, F.lit(WARNING)).otherwise(F.lit(PASSED))
    )


def freshness_check(listing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recent objects and objects naming the current month; PASSED when anything is recent."""
    substring, _ = period_flags(TM.to_utc_instant_py(as_of).date())
    return listing.agg(
        F.count_if(is_recent(F.col("last_modified"), as_of)).alias("recent_files"),
        F.count_if(substring).alias("current_period_files"),
    ).withColumn(
        "status", F.when(F.col("recent_files") > 0, F.lit(PASSED)).otherwise(F.lit(WARNING))
    )


def check_statuses(listing: DataFrame, footers: DataFrame, as_of=DEFAULT_AS_OF,
                   sample_count=DEFAULT_SAMPLE) -> DataFrame:
    """(check, status) of the three stage checks over one listing."""
    stage = stage_check(listing, as_of).select(F.lit(STAGE_CHECK).alias("check"), "status")
    fmt = format_status(format_check(listing, footers, sample_count))
    fresh = freshness_check(listing, as_of).select(F.lit(FRESHNESS_CHECK).alias("check"), "status")
    return stage.unionByName(fmt).unionByName(fresh)


def rollup(statuses: DataFrame) -> DataFrame:
    """Counts of passed, warning and failed checks (any other status fails) and the overall."""
    s = F.col("status")
    counts = statuses.agg(
        F.count_if(s == PASSED).cast("int").alias("passed"),
        F.count_if(s == WARNING).cast("int").alias("warnings"),
        F.count_if(~s.isin(PASSED, WARNING)).cast("int").alias("failed"),
    )
    return counts.withColumn(
        "overall",
        F.when(F.col("failed") > 0, F.lit(FAILED))
        .when(F.col("warnings") > 0, F.lit(WARNING))
        .otherwise(F.lit(PASSED)),
    )


def quality_rollup(listing: DataFrame, footers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The three stage checks rolled up into counts and one overall status."""
    return rollup(check_statuses(listing, footers, as_of))


def exit_code(status: F.Column) -> F.Column:
    """0 for PASSED, 1 for WARNING, 2 for anything else."""
    return F.when(status == PASSED, F.lit(0)).when(status == WARNING, F.lit(1)).otherwise(F.lit(2))


def stage_verification(listing: DataFrame, footers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per check plus the overall verdict with its exit code.

    The listing is cached for the duration, so the stage is listed once for all checks.
    """
    listing = listing.persist()
    statuses = check_statuses(listing, footers, as_of).persist()
    overall = rollup(statuses).select(F.lit(OVERALL).alias("check"), F.col("overall").alias("status"))
    return statuses.select("check", "status", F.lit(None).cast("int").alias("exit_code")).unionByName(
        overall.select("check", "status", exit_code(F.col("status")).cast("int").alias("exit_code"))
    )


# ---------------------------------------------------------------------------- result SQL
# DuckDB statements of what the checks return at the default instant 2025-09-13 16:00 UTC.

RECENT_FILES_SQL = """
SELECT object_key, last_modified FROM stage_objects
WHERE last_modified > TIMESTAMPTZ '2025-09-12 16:00:00+00'
"""

CURRENT_PERIOD_FILES_SQL = """
WITH k AS (SELECT object_key, regexp_replace(object_key, '^.*/', '') AS base FROM stage_objects),
p AS (
    SELECT object_key, base,
           regexp_extract(base, '([0-9]{4})(_([0-9]{2})|-([0-9]{2})-[0-9]{2})', 1) AS y,
           coalesce(nullif(regexp_extract(base, '([0-9]{4})(_([0-9]{2})|-([0-9]{2})-[0-9]{2})', 3), ''),
                    regexp_extract(base, '([0-9]{4})(_([0-9]{2})|-([0-9]{2})-[0-9]{2})', 4)) AS m
    FROM k
),
f AS (
    SELECT object_key,
           contains(object_key, '2025') AND contains(object_key, '09') AS substring_match,
           coalesce(y = '2025' AND m = '09', false) AS exact_match
    FROM p
)
SELECT * FROM f WHERE substring_match OR exact_match
"""

SAMPLE_FILES_CTE = """
p AS (
    SELECT object_key, row_number() OVER (ORDER BY object_key) - 1 AS position,
           count(*) OVER () AS n
    FROM stage_objects WHERE object_key LIKE '%.parquet'
),
picked AS (
    SELECT object_key, position FROM p
    WHERE n <= 3 OR position IN (0, n // 2, n - 1)
)"""

SAMPLE_FILES_SQL = "WITH " + SAMPLE_FILES_CTE + """
SELECT object_key, CAST(position AS BIGINT) AS position FROM picked
"""

FORMAT_CHECK_CTE = SAMPLE_FILES_CTE + """,
checked AS (
    SELECT p.object_key, f.object_key IS NOT NULL AS readable, f.num_rows AS rows,
           CAST(len(f.column_names) AS INTEGER) AS columns,
           coalesce(list_has_all(f.column_names, ['TICKER', 'OHLC_DATE', 'OPEN_PRICE', 'HIGH_PRICE',
               'LOW_PRICE', 'CLOSE_PRICE', 'TRADING_VOLUME', 'OHLC_TIMESTAMP']), false) AS schema_ok,
           CASE WHEN f.object_key IS NOT NULL
                     AND list_has_all(f.column_names, ['TICKER', 'OHLC_DATE', 'OPEN_PRICE',
                         'HIGH_PRICE', 'LOW_PRICE', 'CLOSE_PRICE', 'TRADING_VOLUME'])
                THEN 'PASSED' ELSE 'FAILED' END AS file_status
    FROM picked p LEFT JOIN file_footers f ON f.object_key = p.object_key
)"""

FORMAT_CHECK_SQL = "WITH " + FORMAT_CHECK_CTE + """
SELECT * FROM checked
"""

STAGE_CHECK_SQL = """
WITH k AS (SELECT *, regexp_replace(object_key, '^.*/', '') AS base FROM stage_objects),
t AS (
    SELECT *, CASE WHEN object_key LIKE '%.parquet' AND contains(base, '_')
                   THEN split_part(base, '_', 1) END AS ticker
    FROM k
)
SELECT count(*) AS total_files, count(DISTINCT ticker) AS unique_tickers,
       count_if(ticker IS NOT NULL AND last_modified > TIMESTAMPTZ '2025-09-12 16:00:00+00')
           AS recent_ticker_files,
       CASE WHEN count(*) = 0 THEN 'WARNING' ELSE 'PASSED' END AS status
FROM t
"""

FRESHNESS_CHECK_SQL = """
SELECT count_if(last_modified > TIMESTAMPTZ '2025-09-12 16:00:00+00') AS recent_files,
       count_if(contains(object_key, '2025') AND contains(object_key, '09'))
           AS current_period_files,
       CASE WHEN count_if(last_modified > TIMESTAMPTZ '2025-09-12 16:00:00+00') > 0
            THEN 'PASSED' ELSE 'WARNING' END AS status
FROM stage_objects
"""

CHECK_STATUSES_CTE = FORMAT_CHECK_CTE + """,
statuses AS (
    SELECT 'stage_check' AS check_name,
           CASE WHEN (SELECT count(*) FROM stage_objects) = 0 THEN 'WARNING' ELSE 'PASSED' END
               AS status
    UNION ALL
    SELECT 'format_check',
           CASE WHEN (SELECT count(*) FROM checked) = 0 THEN 'WARNING'
                WHEN (SELECT count(*) FROM checked WHERE file_status = 'PASSED')
                     = (SELECT count(*) FROM checked) THEN 'PASSED'
                ELSE 'PARTIAL' END
    UNION ALL
    SELECT 'freshness_check',
           CASE WHEN (SELECT count_if(last_modified > TIMESTAMPTZ '2025-09-12 16:00:00+00')
                      FROM stage_objects) > 0 THEN 'PASSED' ELSE 'WARNING' END
),
rolled AS (
    SELECT CAST(count_if(status = 'PASSED') AS INTEGER) AS passed,
           CAST(count_if(status = 'WARNING') AS INTEGER) AS warnings,
           CAST(count_if(status NOT IN ('PASSED', 'WARNING')) AS INTEGER) AS failed
    FROM statuses
),
rollup AS (
    SELECT *, CASE WHEN failed > 0 THEN 'FAILED' WHEN warnings > 0 THEN 'WARNING'
                   ELSE 'PASSED' END AS overall
    FROM rolled
)"""

QUALITY_ROLLUP_SQL = "WITH " + CHECK_STATUSES_CTE + """
SELECT * FROM rollup
"""

STAGE_VERIFICATION_SQL = "WITH " + CHECK_STATUSES_CTE + """
SELECT check_name AS "check", status, CAST(NULL AS INTEGER) AS exit_code FROM statuses
UNION ALL
SELECT 'overall', overall,
       CASE overall WHEN 'PASSED' THEN 0 WHEN 'WARNING' THEN 1 ELSE 2 END FROM rollup
"""
