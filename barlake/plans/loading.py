"""Bulk loads of staged Parquet objects into the bar table, with a load ledger.

A load picks the Parquet keys of the stage listing that the ledger does not show loaded (all
of them when forced), checks each file's footer (exact column names, no millisecond
timestamps), conforms the rows of loadable files, appends the accepted rows and then writes
one ledger row per file. The ledger is written last and commits the load: after a crash before
it the table is as it was, and the next load takes the same files again under an id of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.operators.loads import RELOADED_ROWS_SQL, file_report, footer_verdict, load_candidates, load_plan
from barlake.schema import BAR_TABLE, BAR_TABLE_SCHEMA, FILE_COLUMNS
from barlake.sinks import table as TB
from barlake.sources.stage import read_footers, read_stage_rows


def from_stage(candidates: DataFrame, stage_root: str) -> tuple[DataFrame, DataFrame]:
    """(footers, rows) of the candidate objects of a real stage folder.

    Footers and rows are read on executors, rows from the loadable candidates only, so a file the
    loader rejects (wrong types, missing columns, not Parquet) is never opened for its rows. The
    driver holds no list of files, however many a load takes.
    """
    footers = read_footers(candidates, stage_root).persist()
    loadable = candidates.join(
        footer_verdict(footers).filter("loadable"), on="object_key", how="left_semi"
    )
    return footers, read_stage_rows(candidates.sparkSession, stage_root, loadable)


def key_span(candidates: DataFrame) -> Column | None:
    """A condition that holds for the candidates' keys and that a scan of a table of staged rows can
    skip row groups by: between the first key and the last. None without candidates."""
    first, last = candidates.agg(F.min("object_key"), F.max("object_key")).first()
    return None if first is None else F.col("object_key").between(first, last)


@dataclass
class LoadResult:
    load_id: int | None
    report: DataFrame
    rows: DataFrame


def load_files(candidates: DataFrame, footers: DataFrame | None, staged: DataFrame | None,
               table_root: str, ledger_root: str, target: str, stage_root: str | None,
               emptied: int | None = None) -> LoadResult:
    """Load the candidate objects under a new load id.

    The staged rows are read and converted once; the report is counted from what was written.
    ``emptied`` is the epoch that a truncation just started, whose first load this is.
    """
    spark = candidates.sparkSession
    epoch = TB.current_epoch(spark, ledger_root) if emptied is None else emptied
    load_id = TB.new_load_id(spark, ledger_root, epoch) if emptied is None else emptied
    if stage_root is not None:
        footers, staged = from_stage(candidates, stage_root)
    verdict, rows = load_plan(candidates, footers, staged)
    TB.write_load(rows, table_root, load_id, epoch)
    written = TB.read_load(spark, table_root, load_id, epoch)
    report = file_report(verdict, written)
    TB.write_ledger(report, ledger_root, load_id, target, epoch)
    if stage_root is not None:
        footers.unpersist()
    return LoadResult(load_id, TB.read_report(spark, ledger_root, load_id, epoch).select(*report.columns),
                      written.where("reject_reason is null").select(*FILE_COLUMNS))


def bulk_load(listing: DataFrame, footers: DataFrame | None, staged: DataFrame | None,
              ledger: DataFrame, table_root: str, ledger_root: str, force: bool = False,
              target: str = BAR_TABLE, stage_root: str | None = None) -> LoadResult:
    """Load every staged Parquet object not yet loaded into ``target``.

    ``ledger`` is the load history so far (earlier ledgers plus ``ledger_root``'s rows).
    ``footers`` and ``staged`` are the stage's footer and row tables; with ``stage_root`` they
    are read from the stage folder instead (see ``from_stage``). Returns the per-file report
    of this load and the rows it appended. With ``force`` every object is loaded again, and its
    rows are appended again.
    """
    spark = listing.sparkSession
    candidates = load_candidates(listing, ledger, force, target).persist()
    span = key_span(candidates)
    if span is None:
        result = LoadResult(None, spark.createDataFrame(
            [], "object_key string, status string, rows_parsed bigint, rows_loaded bigint, "
                "errors_seen bigint"), spark.createDataFrame([], BAR_TABLE_SCHEMA))
    else:
        if staged is not None:
            staged = staged.where(span)
        result = load_files(candidates, footers, staged, table_root, ledger_root, target, stage_root)
    candidates.unpersist()
    return result


def truncate_reload(listing: DataFrame, footers: DataFrame | None, staged: DataFrame | None,
                    table_root: str, ledger_root: str, target: str = BAR_TABLE,
                    stage_root: str | None = None) -> LoadResult:
    """Empty the table and its ledger, then load every staged Parquet object again.

    Table and ledger are emptied together, first. After a crash both are empty, and any later
    load takes all files. Earlier contents play no part, so the result does not depend on how
    often the job ran before.
    """
    spark = listing.sparkSession
    emptied = TB.truncate(spark, ledger_root)
    # Nothing is compared with the ledger, so the listing stands in for it.
    candidates = load_candidates(listing, listing, force=True, target=target)
    if stage_root is not None:  # listing a real stage is worth doing once
        candidates.persist()
    result = load_files(candidates, footers, staged, table_root, ledger_root, target, stage_root, emptied)
    candidates.unpersist()
    return result


# ---------------------------------------------------------------------------- result SQL
# DuckDB statements of what the loads return, over the tables registered as views.


TRUNCATE_RELOAD_SQL = RELOADED_ROWS_SQL
