"""Stage one run's bars as Parquet objects, in any of the file layouts, and read them back.

Bars are grouped per object key before a single write per key (see ``barlake.sinks.files``),
so a ticker-month whose rows arrive in several responses is still one file, and a rerun
replaces exactly the files it writes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import keys as K
from barlake.operators.payloads import NORMALIZED_BARS_CTE
from barlake.schema import FILE_COLUMNS
from barlake.session import fresh_folder
from barlake.sinks.files import WRITTEN, remove_leftovers, write_named_files
from barlake.sources.stage import read_stage_rows


@dataclass
class StagedRun:
    """What a staging write produced: the manifest of keys and the rows of the files this run
    wrote, read back (files of earlier runs in the same stage are not included)."""

    manifest: DataFrame
    rows: DataFrame


def keyed_rows(bars: DataFrame, layout: str, label: str = "2023_2025") -> DataFrame:
    """``bars`` with the ``object_key`` each row is staged under in ``layout``.

    The range layout names a ticker-month file after its own first and last dates, which are
    only known once the month's rows are together; its ``object_key`` is the ticker-month, and
    the writer names the file from the date-sorted rows it receives. A ticker's bars without a date
    have a file of their own, ``<ticker>_undated.parquet``.
    """
    t, d = F.col("TICKER"), F.col("OHLC_DATE")
    if layout == "range":
        return bars.withColumn(
            "object_key", F.concat(t, F.lit("\u0000"), F.coalesce(F.date_format(d, "yyyy-MM"), F.lit("")))
        )
    undated = F.concat(t, F.lit("_undated.parquet"))
    return bars.withColumn("object_key", F.coalesce(K.layout_key(layout, t, d, label=label), undated))


def write_files(keyed: DataFrame, root: str, **options) -> StagedRun:
    """Write ``keyed`` rows as one file per ``object_key`` and read those files back.

    The files are written before this returns. The manifest of this run is stored in a fresh
    folder below the checkpoint folder, which runs the writes exactly once and keeps a record
    of what each run wrote without adding objects to the stage. Temporary files that a failed
    task attempt of this run left behind are removed afterwards. Only the files of this run are
    opened again, however many the stage holds. ``options`` are those of ``write_named_files``.
    """
    spark = keyed.sparkSession
    token = uuid.uuid4().hex
    path = fresh_folder(spark, "manifests")
    write_named_files(keyed, root, token=token, **options).write.parquet(path)
    remove_leftovers(spark, root, token)
    manifest = spark.read.parquet(path)
    return StagedRun(manifest=manifest, rows=read_stage_rows(spark, root, manifest.where(F.col("status") == WRITTEN)))


def stage(bars: DataFrame, root: str, layout: str = "monthly", label: str = "2023_2025",
          mode: str = "replace") -> StagedRun:
    """Write ``bars`` under ``root`` in ``layout``; return the manifest and the rows read back."""
    return write_files(keyed_rows(bars, layout, label), root, mode=mode, range_names=layout == "range")


def read_back(run: StagedRun, with_position: bool = False) -> DataFrame:
    """Rows read back from the staged files, optionally with their 1-based row in the file."""
    cols = ["object_key", *FILE_COLUMNS]
    if with_position:
        return run.rows.select(
            (F.col("file_row") + 1).alias("row_in_file"), *cols
        )
    return run.rows.select(*cols)


# ---------------------------------------------------------------------------- result SQL
# DuckDB statements of the rows each layout stages for the earliest run, as read back.


_RUN_BARS = "WITH " + NORMALIZED_BARS_CTE + """,
run AS (SELECT * FROM bars WHERE run_id = (SELECT min(run_id) FROM api_responses))
"""
_FILE_COLUMNS_SQL = ("TICKER, OHLC_DATE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE, "
                     "TRADING_VOLUME, OHLC_TIMESTAMP")

WRITE_MONTHLY_SQL = _RUN_BARS + f"""
SELECT TICKER || '_' || strftime(OHLC_DATE, '%Y_%m') || '.parquet' AS object_key, {_FILE_COLUMNS_SQL}
FROM run
"""

WRITE_YEARLY_SQL = _RUN_BARS + f"""
SELECT TICKER || '_' || strftime(OHLC_DATE, '%Y') || '.parquet' AS object_key, {_FILE_COLUMNS_SQL}
FROM run
"""

WRITE_INCREMENT_SQL = _RUN_BARS + f"""
SELECT TICKER || '_' || strftime(min(OHLC_DATE) OVER w, '%Y-%m-%d') || '_'
           || strftime(max(OHLC_DATE) OVER w, '%Y-%m-%d') || '.parquet' AS object_key,
       {_FILE_COLUMNS_SQL}
FROM run
WINDOW w AS (PARTITION BY TICKER, strftime(OHLC_DATE, '%Y-%m'))
"""
