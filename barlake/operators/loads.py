"""The load ledger: what was loaded, what failed, how fast, and what is left to load or purge.

``load_results`` holds one row per file per load and ``load_runs`` one row per load. The
ledger of runs is small (one row per load) and is the side Spark broadcasts; the per-file
ledger is aggregated per key with partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import keys as K
from barlake.functions.conform import conform
from barlake.functions.ordinal import with_ordinal
from barlake.schema import (
    BAR_TABLE,
    FILE_COLUMNS,
    LOAD_FAILED,
    LOADED,
    LOADED_STATUSES,
    LOADTEST_TABLE,
    PARTIALLY_LOADED,
)

PURGE_BATCH = 1000


def loaded_keys(ledger: DataFrame, target: str = BAR_TABLE) -> DataFrame:
    """Keys the ledger shows LOADED or PARTIALLY_LOADED into ``target``."""
    return ledger.filter(
        (F.col("target_table") == target) & F.col("status").isin(*LOADED_STATUSES)
    ).select("object_key").distinct()


def unloaded_files(listing: DataFrame, ledger: DataFrame, target: str = BAR_TABLE) -> DataFrame:
    """Parquet objects no load has put into ``target`` (failed-only files included)."""
    parquet = listing.filter(K.is_parquet(F.col("object_key")))
    return parquet.join(loaded_keys(ledger, target), on="object_key", how="left_anti").select(
        "object_key", "size_bytes", "last_modified"
    )


def _seconds(started: F.Column, finished: F.Column) -> F.Column:
    return ((F.unix_micros(finished) - F.unix_micros(started)) / F.lit(1e6)).cast("double")


def load_totals(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per load: files, failed files, rows loaded, seconds, rows per second, table growth."""
    per_load = ledger.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == LOAD_FAILED).alias("files_failed"),
        F.sum("rows_loaded").alias("rows_loaded"),
    )
    seconds = _seconds(F.col("started_at"), F.col("finished_at"))
    joined = runs.join(per_load, on="load_id", how="left")
    return joined.select(
        "load_id",
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
        F.coalesce(F.col("files_failed"), F.lit(0)).cast("long").alias("files_failed"),
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
        seconds.alias("seconds"),
        F.when(seconds > 0, F.coalesce(F.col("rows_loaded"), F.lit(0)) / seconds)
        .cast("double")
        .alias("rows_per_second"),
        (F.col("rows_after") - F.col("rows_before")).cast("long").alias("rows_delta"),
    )


def load_report(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """Per file and target: loads, times loaded, rows and errors, latest status."""
    started = runs.select("load_id", "started_at")
    joined = ledger.join(started, on="load_id", how="left")
    latest = F.struct(F.col("started_at"), F.col("load_id"))
    return joined.groupBy("object_key", "target_table").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_if(F.col("status").isin(*LOADED_STATUSES)).alias("times_loaded"),
        F.sum("rows_loaded").cast("long").alias("rows_loaded_total"),
        F.sum("errors_seen").cast("long").alias("errors_total"),
        F.max_by("status", latest).alias("last_status"),
    )


def load_compare(runs: DataFrame, ledger: DataFrame, target: str = LOADTEST_TABLE) -> DataFrame:
    """Finished loads into ``target`` without failed files: the fastest, each load's gap to it
    and how much slower it was.

    The window runs over one row per load of one target, a table that grows with the number
    of loads, not with data.
    """
    failed = ledger.filter(F.col("status") == LOAD_FAILED).select("load_id").distinct()
    loads = (
        runs.filter((F.col("target_table") == target) & F.col("finished_at").isNotNull())
        .join(failed, on="load_id", how="left_anti")
        .select("load_id", "load_mode", "target_table",
                _seconds(F.col("started_at"), F.col("finished_at")).alias("seconds"))
    )
    per_target = Window.partitionBy("target_table")
    fastest = F.min("seconds").over(per_target)
    gap = F.col("seconds") - F.col("fastest_seconds")
    return loads.withColumn("fastest_seconds", fastest).select(
        "load_id",
        "load_mode",
        "seconds",
        "fastest_seconds",
        gap.alias("gap_seconds"),
        F.when(F.col("fastest_seconds") != 0, F.greatest(gap / F.col("fastest_seconds") * 100,
                                                         F.lit(0.0)))
        .cast("double")
        .alias("pct_slower"),
        F.rank().over(per_target.orderBy("seconds")).cast("int").alias("rank"),
    )


def load_failures(ledger: DataFrame, runs: DataFrame, target: str = BAR_TABLE) -> DataFrame:
    """Files whose loads into ``target`` failed and that no later load put in the table."""
    started = runs.select("load_id", "started_at")
    rows = ledger.filter(F.col("target_table") == target).join(started, on="load_id", how="left")
    when_ = F.struct(F.col("started_at"), F.col("load_id"))
    failed = F.col("status") == LOAD_FAILED
    loaded = F.col("status").isin(*LOADED_STATUSES)
    per_key = rows.groupBy("object_key").agg(
        F.count_if(failed).alias("failures"),
        F.max_by(F.when(failed, F.struct("first_error", "started_at")), F.when(failed, when_)).alias(
            "last_fail"
        ),
        F.max(F.when(failed, when_)).alias("fail_at"),
        F.max(F.when(loaded, when_)).alias("load_at"),
    )
    open_ = (F.col("failures") > 0) & (F.col("load_at").isNull() | (F.col("load_at") < F.col("fail_at")))
    return per_key.filter(open_).select(
        "object_key",
        F.col("failures").cast("long").alias("failures"),
        F.col("last_fail.first_error").alias("last_error"),
        F.col("last_fail.started_at").alias("last_failed_at"),
    )


def purge_manifest(listing: DataFrame, ledger: DataFrame, only_loaded: bool = False,
                   target: str = BAR_TABLE, batch_size: int = PURGE_BATCH) -> DataFrame:
    """Stage objects to delete, in batches of ``batch_size`` keys in binary order.

    Nothing is deleted here: the caller deletes, lists the stage again and passes the new
    listing to ``purge_leftovers``.
    """
    keys = listing.select("object_key")
    if only_loaded:
        keys = keys.join(loaded_keys(ledger, target), on="object_key", how="left_semi")
    ranked = with_ordinal(keys, [F.col("object_key")], name="_rank")
    return ranked.select(
        "object_key", F.floor((F.col("_rank") - 1) / F.lit(batch_size)).cast("long").alias("batch")
    )


def purge_leftovers(manifest: DataFrame, listing_after: DataFrame) -> DataFrame:
    """Manifest keys still present in the stage after deletion."""
    return manifest.join(listing_after.select("object_key"), on="object_key", how="left_semi")


# ----------------------------------------------------------------------------- loading


def footer_verdict(footers: DataFrame) -> DataFrame:
    """Per footer: whether the loader can read it by exact column names.

    A file cannot load when a column is typed ``timestamp[ms]`` or any of the eight file
    columns is missing with exact case.
    """
    wanted = ", ".join(f"'{c}'" for c in FILE_COLUMNS)
    return footers.selectExpr(
        "object_key", "num_rows",
        f"size(array_except(array({wanted}), column_names)) = 0 "
        "AND NOT array_contains(column_types, 'timestamp[ms]') AS loadable",
    )


def load_candidates(listing: DataFrame, ledger: DataFrame, force: bool = False,
                    target: str = BAR_TABLE) -> DataFrame:
    """Parquet keys a load picks up: all of them when forced, else those not yet loaded."""
    parquet = listing.filter(K.is_parquet(F.col("object_key"))).select("object_key")
    if force:
        return parquet
    return parquet.join(loaded_keys(ledger, target), on="object_key", how="left_anti")


def load_plan(candidates: DataFrame, footers: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(verdict, rows) of loading ``candidates``.

    ``verdict`` has one row per candidate: the footer's number of rows and whether it can be
    loaded. ``rows`` are the conformed rows of the files that can, with ``object_key``,
    ``file_row``, ``accepted`` and ``reject_reason``.
    """
    verdict = candidates.join(footer_verdict(footers), on="object_key", how="left")
    good = verdict.filter(F.coalesce(F.col("loadable"), F.lit(False))).select("object_key")
    rows = conform(
        staged.join(good, on="object_key", how="left_semi"), keep=["object_key", "file_row"]
    )
    return verdict, rows


def file_report(verdict: DataFrame, written: DataFrame) -> DataFrame:
    """What became of every candidate, counted from the rows that the load wrote.

    LOAD_FAILED (no footer, millisecond timestamps or a missing column name; 1 error, 0 rows),
    else rows parsed, loaded and rejected with LOADED or PARTIALLY_LOADED.
    """
    counts = written.groupBy("object_key").agg(
        F.expr("count(*)").alias("_parsed"), F.expr("count_if(reject_reason is null)").alias("_loaded"))
    known = verdict.join(counts, on="object_key", how="left").selectExpr(
        "object_key", "num_rows", "coalesce(loadable, false) AS loadable",
        "coalesce(_parsed, 0) AS parsed", "coalesce(_loaded, 0) AS loaded")
    return known.selectExpr(
        "object_key",
        f"CASE WHEN NOT loadable THEN '{LOAD_FAILED}' WHEN parsed = loaded THEN '{LOADED}' "
        f"ELSE '{PARTIALLY_LOADED}' END AS status",
        "CASE WHEN loadable THEN parsed ELSE coalesce(num_rows, 0) END AS rows_parsed",
        "CASE WHEN loadable THEN loaded ELSE 0L END AS rows_loaded",
        "CASE WHEN loadable THEN parsed - loaded ELSE 1L END AS errors_seen",
    )


def table_conform(staged: DataFrame) -> DataFrame:
    """Every staged row converted to table types, or its reject reason."""
    return conform(staged, keep=["object_key", "file_row"])


# ---------------------------------------------------------------------------- result SQL
# DuckDB statements of what the operators above return, over the tables registered as views.

UNLOADED_FILES_SQL = """
SELECT object_key, size_bytes, last_modified FROM stage_objects s
WHERE object_key LIKE '%.parquet'
  AND NOT EXISTS (SELECT 1 FROM load_results r
                  WHERE r.object_key = s.object_key AND r.target_table = 'DAILY_BARS'
                    AND r.status IN ('LOADED', 'PARTIALLY_LOADED'))
"""

LOAD_TOTALS_SQL = """
WITH per AS (
    SELECT load_id, count(*) AS files, count_if(status = 'LOAD_FAILED') AS files_failed,
           sum(rows_loaded) AS rows_loaded
    FROM load_results GROUP BY load_id
),
j AS (
    SELECT r.load_id, coalesce(p.files, 0) AS files, coalesce(p.files_failed, 0) AS files_failed,
           coalesce(p.rows_loaded, 0) AS rows_loaded,
           (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS seconds,
           r.rows_after - r.rows_before AS rows_delta
    FROM load_runs r LEFT JOIN per p ON p.load_id = r.load_id
)
SELECT load_id, CAST(files AS BIGINT) AS files, CAST(files_failed AS BIGINT) AS files_failed,
       CAST(rows_loaded AS BIGINT) AS rows_loaded, seconds,
       CASE WHEN seconds > 0 THEN rows_loaded / seconds END AS rows_per_second, rows_delta
FROM j
"""

LOAD_REPORT_SQL = """
SELECT r.object_key, r.target_table, count(*) AS loads,
       count_if(r.status IN ('LOADED', 'PARTIALLY_LOADED')) AS times_loaded,
       CAST(sum(r.rows_loaded) AS BIGINT) AS rows_loaded_total,
       CAST(sum(r.errors_seen) AS BIGINT) AS errors_total,
       arg_max(r.status, (u.started_at, r.load_id)) AS last_status
FROM load_results r LEFT JOIN load_runs u ON u.load_id = r.load_id
GROUP BY r.object_key, r.target_table
"""

LOAD_COMPARE_SQL = """
WITH l AS (
    SELECT load_id, load_mode, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds
    FROM load_runs
    WHERE target_table = 'DAILY_BARS_LOADTEST' AND finished_at IS NOT NULL
      AND load_id NOT IN (SELECT load_id FROM load_results WHERE status = 'LOAD_FAILED')
),
f AS (SELECT *, min(seconds) OVER () AS fastest_seconds FROM l)
SELECT load_id, load_mode, seconds, fastest_seconds, seconds - fastest_seconds AS gap_seconds,
       CASE WHEN fastest_seconds <> 0
            THEN greatest((seconds - fastest_seconds) / fastest_seconds * 100, 0) END AS pct_slower,
       CAST(rank() OVER (ORDER BY seconds) AS INTEGER) AS rank
FROM f
"""

LOAD_FAILURES_SQL = """
WITH r AS (
    SELECT x.*, u.started_at FROM load_results x LEFT JOIN load_runs u ON u.load_id = x.load_id
    WHERE x.target_table = 'DAILY_BARS'
),
f AS (
    SELECT object_key, count(*) AS failures,
           arg_max(first_error, (started_at, load_id)) AS last_error,
           arg_max(started_at, (started_at, load_id)) AS last_failed_at,
           max((started_at, load_id)) AS fail_at
    FROM r WHERE status = 'LOAD_FAILED' GROUP BY object_key
),
ok AS (
    SELECT object_key, max((started_at, load_id)) AS load_at FROM r
    WHERE status IN ('LOADED', 'PARTIALLY_LOADED') GROUP BY object_key
)
SELECT f.object_key, f.failures, f.last_error, f.last_failed_at
FROM f LEFT JOIN ok ON ok.object_key = f.object_key
WHERE ok.load_at IS NULL OR ok.load_at < f.fail_at
"""

PURGE_MANIFEST_SQL = """
SELECT object_key, CAST((row_number() OVER (ORDER BY object_key) - 1) // 1000 AS BIGINT) AS batch
FROM stage_objects
"""

CONFORMED_CTE = """
c AS (
    SELECT *,
        CASE WHEN TICKER IS NULL OR OHLC_DATE IS NULL OR OPEN_PRICE IS NULL OR HIGH_PRICE IS NULL
                  OR LOW_PRICE IS NULL OR CLOSE_PRICE IS NULL OR TRADING_VOLUME IS NULL
                  OR OHLC_TIMESTAMP IS NULL THEN 'NULL_VALUE'
             WHEN length(TICKER) > 10 THEN 'TICKER_TOO_LONG'
             WHEN NOT (abs(round(CAST(CAST(OPEN_PRICE AS VARCHAR) AS DECIMAL(38, 10)), 4)) < 1e8
                       AND abs(round(CAST(CAST(HIGH_PRICE AS VARCHAR) AS DECIMAL(38, 10)), 4)) < 1e8
                       AND abs(round(CAST(CAST(LOW_PRICE AS VARCHAR) AS DECIMAL(38, 10)), 4)) < 1e8
                       AND abs(round(CAST(CAST(CLOSE_PRICE AS VARCHAR) AS DECIMAL(38, 10)), 4)) < 1e8)
                  OR abs(TRADING_VOLUME) >= 9.2e18 THEN 'OUT_OF_RANGE'
        END AS reject_reason
    FROM staged_bars
),
conformed AS (
    SELECT object_key, file_row, reject_reason IS NULL AS accepted, reject_reason, TICKER,
           OHLC_DATE,
           CASE WHEN reject_reason IS NULL THEN CAST(round(CAST(CAST(OPEN_PRICE AS VARCHAR)
               AS DECIMAL(38, 10)), 4) AS DECIMAL(12, 4)) END AS OPEN_PRICE,
           CASE WHEN reject_reason IS NULL THEN CAST(round(CAST(CAST(HIGH_PRICE AS VARCHAR)
               AS DECIMAL(38, 10)), 4) AS DECIMAL(12, 4)) END AS HIGH_PRICE,
           CASE WHEN reject_reason IS NULL THEN CAST(round(CAST(CAST(LOW_PRICE AS VARCHAR)
               AS DECIMAL(38, 10)), 4) AS DECIMAL(12, 4)) END AS LOW_PRICE,
           CASE WHEN reject_reason IS NULL THEN CAST(round(CAST(CAST(CLOSE_PRICE AS VARCHAR)
               AS DECIMAL(38, 10)), 4) AS DECIMAL(12, 4)) END AS CLOSE_PRICE,
           CASE WHEN reject_reason IS NULL THEN CAST(round(TRADING_VOLUME) AS BIGINT) END
               AS TRADING_VOLUME,
           OHLC_TIMESTAMP
    FROM c
)"""

TABLE_CONFORM_SQL = "WITH " + CONFORMED_CTE + """
SELECT * FROM conformed
"""

# Files a load checks: readable footers with all eight exact names and no millisecond type.
LOAD_VERDICT_CTE = """
verdict AS (
    SELECT s.object_key, f.num_rows,
           coalesce(f.object_key IS NOT NULL
                    AND list_has_all(f.column_names, ['TICKER', 'OHLC_DATE', 'OPEN_PRICE',
                        'HIGH_PRICE', 'LOW_PRICE', 'CLOSE_PRICE', 'TRADING_VOLUME',
                        'OHLC_TIMESTAMP'])
                    AND NOT list_contains(f.column_types, 'timestamp[ms]'), false) AS loadable
    FROM stage_objects s LEFT JOIN file_footers f ON f.object_key = s.object_key
    WHERE s.object_key LIKE '%.parquet'
)"""

RELOADED_ROWS_SQL = "WITH " + CONFORMED_CTE + ", " + LOAD_VERDICT_CTE + """
SELECT c.TICKER, c.OHLC_DATE, c.OPEN_PRICE, c.HIGH_PRICE, c.LOW_PRICE, c.CLOSE_PRICE,
       c.TRADING_VOLUME, c.OHLC_TIMESTAMP
FROM conformed c JOIN verdict v ON v.object_key = c.object_key
WHERE v.loadable AND c.accepted
"""

BULK_LOAD_SQL = "WITH " + CONFORMED_CTE + ", " + LOAD_VERDICT_CTE + """,
todo AS (
    SELECT * FROM verdict v
    WHERE NOT EXISTS (SELECT 1 FROM load_results r
                      WHERE r.object_key = v.object_key AND r.target_table = 'DAILY_BARS'
                        AND r.status IN ('LOADED', 'PARTIALLY_LOADED'))
),
counts AS (
    SELECT object_key, count(*) AS parsed, count_if(accepted) AS loaded
    FROM conformed GROUP BY object_key
)
SELECT t.object_key,
       CASE WHEN NOT t.loadable THEN 'LOAD_FAILED'
            WHEN coalesce(k.parsed, 0) = coalesce(k.loaded, 0) THEN 'LOADED'
            ELSE 'PARTIALLY_LOADED' END AS status,
       CAST(CASE WHEN t.loadable THEN coalesce(k.parsed, 0) ELSE coalesce(t.num_rows, 0) END
            AS BIGINT) AS rows_parsed,
       CAST(CASE WHEN t.loadable THEN coalesce(k.loaded, 0) ELSE 0 END AS BIGINT) AS rows_loaded,
       CAST(CASE WHEN t.loadable THEN coalesce(k.parsed, 0) - coalesce(k.loaded, 0) ELSE 1 END
            AS BIGINT) AS errors_seen
FROM todo t LEFT JOIN counts k ON k.object_key = t.object_key
"""


# ----------------------------------------------------------------------------- latency and copies


def load_latency(listing: DataFrame, ledger: DataFrame, runs: DataFrame,
                 target: str = BAR_TABLE) -> DataFrame:
    """Per staged Parquet object: when it landed, when a load first put it into ``target``,
    and the seconds in between (null while it was never loaded).

    A load may start before a file's recorded modification time when the file was copied in
    late; the latency is then negative, which is what the report should show.
    """
    started = runs.select("load_id", "started_at")
    loaded = (
        ledger.filter((F.col("target_table") == target) & F.col("status").isin(*LOADED_STATUSES))
        .join(started, on="load_id", how="left")
        .groupBy("object_key")
        .agg(F.min("started_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("loads"))
    )
    parquet = listing.filter(K.is_parquet(F.col("object_key"))).select("object_key", "last_modified")
    joined = parquet.join(loaded, on="object_key", how="left")
    return joined.select(
        "object_key",
        "last_modified",
        "first_loaded_at",
        _seconds(F.col("last_modified"), F.col("first_loaded_at")).alias("latency_seconds"),
        F.coalesce(F.col("loads"), F.lit(0)).cast("long").alias("loads"),
    )


LOAD_LATENCY_SQL = """
WITH l AS (
    SELECT r.object_key, min(u.started_at) AS first_loaded_at, count(*) AS loads
    FROM load_results r LEFT JOIN load_runs u ON u.load_id = r.load_id
    WHERE r.target_table = 'DAILY_BARS' AND r.status IN ('LOADED', 'PARTIALLY_LOADED')
    GROUP BY r.object_key
)
SELECT s.object_key, s.last_modified, l.first_loaded_at,
       (epoch_us(l.first_loaded_at) - epoch_us(s.last_modified)) / 1e6 AS latency_seconds,
       CAST(coalesce(l.loads, 0) AS BIGINT) AS loads
FROM stage_objects s LEFT JOIN l ON l.object_key = s.object_key
WHERE s.object_key LIKE '%.parquet'
"""


# Rows a load by exact column names appends: accepted rows of loadable files not yet loaded.
LOAD_BY_NAME_SQL = "WITH " + CONFORMED_CTE + ", " + LOAD_VERDICT_CTE + """
SELECT c.TICKER, c.OHLC_DATE, c.OPEN_PRICE, c.HIGH_PRICE, c.LOW_PRICE, c.CLOSE_PRICE,
       c.TRADING_VOLUME, c.OHLC_TIMESTAMP
FROM conformed c JOIN verdict v ON v.object_key = c.object_key
WHERE v.loadable AND c.accepted
  AND NOT EXISTS (SELECT 1 FROM load_results r
                  WHERE r.object_key = v.object_key AND r.target_table = 'DAILY_BARS'
                    AND r.status IN ('LOADED', 'PARTIALLY_LOADED'))
"""


# ----------------------------------------------------------------------------- history of the table


def _loaded_rows(files: DataFrame, staged: DataFrame) -> DataFrame:
    """The rows that loading ``files`` (ledger rows) put into the table, a file's once per load."""
    rows = conform(staged, keep=["object_key"]).where("accepted")
    return rows.join(files.select("object_key"), on="object_key").select(*FILE_COLUMNS)


def _into_table(ledger: DataFrame, target: str) -> DataFrame:
    return ledger.filter((F.col("target_table") == target) & F.col("status").isin(*LOADED_STATUSES))


def table_as_of(runs: DataFrame, ledger: DataFrame, staged: DataFrame, as_of: dt.datetime,
                target: str = BAR_TABLE) -> DataFrame:
    """The table as it stood at an instant, rebuilt from the loads that had taken effect by then.

    A load took effect when it finished, or when it started if its end is not on record. An
    ``as_of`` without a zone is in UTC.
    """
    instant = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    until = F.timestamp_micros(F.lit(int(instant.timestamp() * 1_000_000)))
    counting = runs.where((F.col("target_table") == target) & (F.coalesce("finished_at", "started_at") <= until))
    return _loaded_rows(_into_table(ledger, target).join(counting.select("load_id"), "load_id", "left_semi"), staged)


def ledger_audit(ledger: DataFrame, staged: DataFrame, bars: DataFrame, target: str = BAR_TABLE) -> DataFrame:
    """Per ticker, whether the table holds exactly the rows that its ledger accounts for.

    Counts are compared day by day, so a lost day and a doubled one don't cancel out.
    """
    def counted(rows, expected, stored):
        return rows.groupBy("TICKER", "OHLC_DATE").agg(
            F.count(F.lit(1)).alias("n")).select("TICKER", "OHLC_DATE", (F.col("n") * expected).alias("expected"),
                                                 (F.col("n") * stored).alias("stored"))

    days = counted(_loaded_rows(_into_table(ledger, target), staged), 1, 0).unionByName(counted(bars, 0, 1)) \
        .groupBy("TICKER", "OHLC_DATE").agg(F.sum("expected").alias("expected"), F.sum("stored").alias("stored"))
    more = F.col("expected") - F.col("stored")
    return days.groupBy("TICKER").agg(
        F.sum("expected").alias("expected_rows"), F.sum("stored").alias("stored_rows"),
        F.sum(F.greatest(more, F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-more, F.lit(0))).alias("extra_rows"),
        (F.max(F.abs(more)) == 0).alias("consistent"))


# The table at the start of 30 June 2025, UTC.
TABLE_AS_OF_SQL = "WITH " + CONFORMED_CTE + """
SELECT c.TICKER, c.OHLC_DATE, c.OPEN_PRICE, c.HIGH_PRICE, c.LOW_PRICE, c.CLOSE_PRICE, c.TRADING_VOLUME,
       c.OHLC_TIMESTAMP
FROM load_results r JOIN load_runs u ON u.load_id = r.load_id JOIN conformed c ON c.object_key = r.object_key
WHERE r.target_table = 'DAILY_BARS' AND u.target_table = 'DAILY_BARS' AND c.accepted
  AND r.status IN ('LOADED', 'PARTIALLY_LOADED')
  AND epoch_us(coalesce(u.finished_at, u.started_at)) <= epoch_us(TIMESTAMP '2025-06-30 00:00:00')
"""

LEDGER_AUDIT_SQL = "WITH " + CONFORMED_CTE + """,
days AS (
    SELECT TICKER, OHLC_DATE, sum(e) AS e, sum(s) AS s FROM (
        SELECT c.TICKER, c.OHLC_DATE, 1 AS e, 0 AS s
        FROM load_results r JOIN conformed c ON c.object_key = r.object_key
        WHERE r.target_table = 'DAILY_BARS' AND r.status IN ('LOADED', 'PARTIALLY_LOADED') AND c.accepted
        UNION ALL SELECT TICKER, OHLC_DATE, 0, 1 FROM daily_bars
    ) GROUP BY ALL
)
SELECT TICKER, CAST(sum(e) AS BIGINT) AS expected_rows, CAST(sum(s) AS BIGINT) AS stored_rows,
       CAST(sum(greatest(e - s, 0)) AS BIGINT) AS missing_rows, CAST(sum(greatest(s - e, 0)) AS BIGINT) AS extra_rows,
       bool_and(e = s) AS consistent
FROM days GROUP BY TICKER
"""
