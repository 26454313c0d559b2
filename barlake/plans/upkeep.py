"""Upkeep of the stage: mend files that the loader rejects, and merge many small files into few.

Both jobs first write the new rows below the checkpoint folder and only then touch the stage, so a
file may be replaced by one that was made from it. ``footers`` and ``staged`` are the stage's footer
and row tables; without them the files below ``stage_root`` are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import keys as K
from barlake.functions import time as TM
from barlake.operators.loads import LOAD_VERDICT_CTE, footer_verdict, load_candidates
from barlake.plans.loading import bulk_load, from_stage
from barlake.plans.staging import write_files
from barlake.schema import BAR_TABLE, EXCHANGE_ZONE, FILE_COLUMNS, LOADED
from barlake.session import fresh_folder
from barlake.sinks import table as TB
from barlake.sources.stage import read_footers, read_stage_rows

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _settled(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written down and read back, so that they no longer depend on the stage."""
    path = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


# ----------------------------------------------------------------------------- repair


@dataclass
class Repair:
    """``rows`` of the repaired files, read back; ``beyond`` has the other rejected files and why."""

    rows: DataFrame
    beyond: DataFrame


def repair_verdict(listing: DataFrame, footers: DataFrame) -> DataFrame:
    """Each readable Parquet object that the loader rejects: can it be repaired?

    Every file column must occur exactly once, whatever the case of its letters A to Z. Only
    OHLC_TIMESTAMP may be absent (``timed`` is false then). ``reason`` tells what is in the way,
    null for a file that can be repaired.
    """
    rejected = footer_verdict(footers).where(~F.coalesce("loadable", F.lit(False))).select("object_key")
    parquet = listing.where(K.is_parquet(F.col("object_key"))).select("object_key")
    names = F.transform("column_names", lambda name: F.translate(name, UPPER, LOWER))

    def found(column):
        return F.coalesce(F.size(F.filter(names, lambda name: name == column.lower())), F.lit(0))

    faults = [F.when(found(c) > 1, f"{c} repeated") for c in FILE_COLUMNS]
    faults += [F.when(found(c) == 0, f"{c} missing") for c in FILE_COLUMNS if c != "OHLC_TIMESTAMP"]
    reason = F.concat_ws(", ", *faults, F.when(F.col("num_rows") == 0, "no rows"))
    return footers.join(rejected, "object_key", "left_semi").join(parquet, "object_key", "left_semi").select(
        "object_key", (found("OHLC_TIMESTAMP") > 0).alias("timed"), F.nullif(reason, F.lit("")).alias("reason"))


def repair_stage(listing: DataFrame, footers: DataFrame | None, staged: DataFrame | None,
                 stage_root: str) -> Repair:
    """Rewrite rejected files under their own keys, as the loader wants them.

    The new files have the eight columns in order and zone-less microsecond timestamps. Rows keep
    their order and values, nulls included. A file without OHLC_TIMESTAMP gets it from its dates:
    midnight at the exchange, as UTC wall time.
    """
    if footers is None:
        footers = read_footers(listing, stage_root)
    verdict = _settled(repair_verdict(listing, footers), "repair-verdicts")
    good = verdict.where("reason is null")
    if staged is None:  # column names match whatever their case
        staged = read_stage_rows(listing.sparkSession, stage_root, good)
    midnight = F.convert_timezone(F.lit(EXCHANGE_ZONE), F.lit("UTC"), TM.midnight(F.to_date("OHLC_DATE")))
    rows = staged.join(good, "object_key").withColumn(
        "OHLC_TIMESTAMP", F.when(F.col("timed"), F.col("OHLC_TIMESTAMP")).otherwise(midnight))
    rows = _settled(rows.select("object_key", "file_row", *FILE_COLUMNS), "repairs")
    return Repair(write_files(rows, stage_root, order=("file_row",)).rows,
                  verdict.where("reason is not null").select("object_key", "reason"))


# ----------------------------------------------------------------------------- compaction


@dataclass
class Compaction:
    """``rows`` of the merged files, read back; ``replaced`` lists the files that can be deleted."""

    rows: DataFrame
    replaced: DataFrame


def merged_bars(listing: DataFrame, footers: DataFrame, staged: DataFrame) -> DataFrame:
    """Every distinct row of the loadable files once, keyed by its ticker's merged file.

    ``modified``, ``source`` and ``source_row`` tell where the newest copy of a row lies.
    """
    good = footer_verdict(footers).where("loadable").select("object_key")
    files = listing.where(K.is_parquet(F.col("object_key"))).select("object_key", "last_modified").join(
        good, "object_key", "left_semi")
    newest = F.max(F.struct(F.col("last_modified").alias("modified"), F.col("object_key").alias("source"),
                            F.col("file_row").alias("source_row")))
    distinct = staged.join(files, "object_key").groupBy(*FILE_COLUMNS).agg(newest.alias("newest")).withColumn(
        "name", F.coalesce("TICKER", F.lit("")))
    first, last = [F.coalesce(F.year(f("OHLC_DATE")).cast("string"), F.lit("undated")) for f in (F.min, F.max)]
    spans = distinct.groupBy("name").agg(F.concat(
        F.lit("compacted/"), F.col("name"), F.lit("_"), first, F.lit("_"), last, F.lit(K.PARQUET_SUFFIX)
    ).alias("object_key"))
    return distinct.join(spans, "name").select("object_key", *FILE_COLUMNS, "newest.*")


def compact_stage(listing: DataFrame, footers: DataFrame | None, staged: DataFrame | None, ledger: DataFrame,
                  stage_root: str, table_root: str, ledger_root: str, target: str = BAR_TABLE) -> Compaction:
    """Merge the loadable files into one per ticker, without exact repeats, oldest rows first.

    Files that wait for a load are loaded before. The merged files go into the ledger as loaded,
    with no new rows, before they appear in the stage, so no load ever takes their rows again.
    Nothing is deleted: ``replaced`` lists the files whose rows the merged ones now hold.
    """
    real = stage_root if staged is None else None
    bulk_load(listing, footers, staged, ledger, table_root, ledger_root, target=target, stage_root=real)
    if staged is None:
        footers, staged = from_stage(load_candidates(listing, ledger, force=True), stage_root)
    merged = _settled(merged_bars(listing, footers, staged), "merged")
    counts = merged.groupBy("object_key").agg(F.count(F.lit(1)).alias("rows_parsed"))
    spark = listing.sparkSession
    epoch = TB.current_epoch(spark, ledger_root)
    TB.write_ledger(counts.withColumns({"status": F.lit(LOADED), "rows_loaded": F.lit(0).cast("long"),
                                        "errors_seen": F.lit(0).cast("long")}),
                    ledger_root, TB.new_load_id(spark, ledger_root, epoch), target, epoch)
    run = write_files(merged, stage_root, order=("modified", "source", "source_row"))
    sources = load_candidates(listing, ledger, force=True).join(
        footer_verdict(footers).where("loadable"), "object_key", "left_semi")
    replaced = _settled(sources.join(run.manifest, "object_key", "left_anti"), "replaced-files")
    return Compaction(run.rows, replaced)


# ---------------------------------------------------------------------------- result SQL
# DuckDB statements of the rows of the repaired and of the merged files.

REPAIR_STAGE_SQL = "WITH " + LOAD_VERDICT_CTE + """,
named AS (
    SELECT f.object_key, list_transform(f.column_names, lambda n: translate(n,
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS names
    FROM file_footers f JOIN verdict v ON v.object_key = f.object_key WHERE NOT v.loadable
),
good AS (
    SELECT object_key, list_contains(names, 'ohlc_timestamp') AS timed FROM named
    WHERE len(list_filter(names, lambda n: n = 'ohlc_timestamp')) <= 1
      AND list_sort(list_filter(names, lambda n: n IN ('ticker', 'ohlc_date', 'open_price', 'high_price',
              'low_price', 'close_price', 'trading_volume')))
          = ['close_price', 'high_price', 'low_price', 'ohlc_date', 'open_price', 'ticker', 'trading_volume']
)
SELECT b.object_key, b.file_row, b.TICKER, b.OHLC_DATE, b.OPEN_PRICE, b.HIGH_PRICE, b.LOW_PRICE, b.CLOSE_PRICE,
       b.TRADING_VOLUME, CASE WHEN g.timed THEN b.OHLC_TIMESTAMP
           ELSE timezone('UTC', timezone('America/New_York', date_trunc('day', b.OHLC_DATE))) END AS OHLC_TIMESTAMP
FROM staged_bars b JOIN good g ON g.object_key = b.object_key
"""

COMPACT_STAGE_SQL = "WITH " + LOAD_VERDICT_CTE + """,
copies AS (
    SELECT b.*, s.last_modified,
           row_number() OVER (PARTITION BY TICKER, OHLC_DATE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE,
                                           TRADING_VOLUME, OHLC_TIMESTAMP
                              ORDER BY s.last_modified DESC, b.object_key DESC, b.file_row DESC) AS copy
    FROM staged_bars b JOIN verdict v ON v.object_key = b.object_key
    JOIN stage_objects s ON s.object_key = b.object_key WHERE v.loadable
)
SELECT 'compacted/' || TICKER || '_' || year(min(OHLC_DATE) OVER t) || '_' || year(max(OHLC_DATE) OVER t)
           || '.parquet' AS object_key,
       CAST(row_number() OVER (PARTITION BY TICKER ORDER BY last_modified, object_key, file_row) - 1 AS INTEGER)
           AS file_row,
       TICKER, OHLC_DATE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE, TRADING_VOLUME, OHLC_TIMESTAMP
FROM copies WHERE copy = 1 WINDOW t AS (PARTITION BY TICKER)
"""
