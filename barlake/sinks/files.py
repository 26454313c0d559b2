"""Staged bar files with exact object names.

Spark's own writer names files ``part-...``; staged objects instead carry names that encode the
ticker and period (``T_YYYY_MM.parquet`` and friends). ``write_named_files`` hash-partitions
rows by object key and sorts them by (key, date) inside each partition, so each key's rows
reach exactly one task already in date order; the task streams them, batch by batch, into a
single Snappy Parquet file with the eight file columns in order and zone-less microsecond
timestamps. Memory per task is one Arrow batch, not one group, so even a key holding a large
share of the rows is written without gathering it in memory.

Files are written to a temporary name and moved into place, so a retried task replaces its
own output and readers never see half a file. ``mode='replace'`` overwrites an existing key
(a rerun replaces the ticker-months it writes); ``mode='create'`` leaves existing keys
untouched and reports them as ``EXISTS``.
"""

from __future__ import annotations

from typing import Iterator, Tuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.schema import BAR_FILE_SCHEMA, FILE_COLUMNS
from barlake.session import shared_path

MANIFEST_SCHEMA = "object_key string, rows bigint, status string"

WRITTEN = "WRITTEN"
EXISTS = "EXISTS"


def _writer(root: str, mode: str, token: str, range_names: bool):
    """The per-group function: stream one key's batches into one file, return one manifest row.

    It refers to nothing outside itself but plain values and the Arrow module, so executors
    need not import this package to run it.
    """
    columns = list(FILE_COLUMNS)
    written, exists = WRITTEN, EXISTS
    temp_prefix = f".{token}-"

    def write(key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
              ) -> Iterator[pa.RecordBatch]:
        import uuid

        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        if "://" in root:
            fs, base = pafs.FileSystem.from_uri(root)
        else:
            fs, base = pafs.LocalFileSystem(), root
        base = base.rstrip("/")
        out_schema = pa.schema([("object_key", pa.string()), ("rows", pa.int64()),
                                ("status", pa.string())])

        def done(object_key, rows, status):
            return pa.RecordBatch.from_pydict(
                {"object_key": [object_key], "rows": [rows], "status": [status]}, schema=out_schema)

        def present(path):
            return fs.get_file_info(path).type != pafs.FileType.NotFound

        object_key = None if range_names else key[0].as_py()
        if object_key is not None and mode == "create" and present(f"{base}/{object_key}"):
            for _ in batches:
                pass
            yield done(object_key, 0, exists)
            return
        fs.create_dir(base, recursive=True)
        temp = f"{base}/{temp_prefix}{uuid.uuid4().hex}.inprogress"
        rows, writer, ticker, first, last = 0, None, None, None, None
        for batch in batches:
            body = batch.select(columns)
            if body.num_rows == 0:
                continue
            if writer is None:
                writer = pq.ParquetWriter(temp, body.schema, filesystem=fs, compression="snappy")
                ticker = body.column("TICKER")[0].as_py()
                first = body.column("OHLC_DATE")[0].as_py()
            last = body.column("OHLC_DATE")[body.num_rows - 1].as_py()
            writer.write_batch(body)
            rows += body.num_rows
        if writer is None:
            return
        writer.close()
        if range_names:
            # Rows arrive in date order: the first and last rows carry the group's date range.
            object_key = f"{ticker}_undated.parquet" if last is None else \
                f"{ticker}_{first:%Y-%m-%d}_{last:%Y-%m-%d}.parquet"
        target = f"{base}/{object_key}"
        if mode == "create" and present(target):
            fs.delete_file(temp)
            yield done(object_key, 0, exists)
            return
        fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
        fs.move(temp, target)
        yield done(object_key, rows, written)

    return write


def write_named_files(rows: DataFrame, root: str, mode: str = "replace", token: str = "",
                      range_names: bool = False, order: tuple[str, ...] = ("OHLC_DATE",)) -> DataFrame:
    """Write ``rows`` (``object_key`` plus the eight file columns) as one file per key under
    ``root``; returns the manifest (object_key, rows, status).

    The write runs when the manifest is evaluated, so callers evaluate it once (for example by
    writing it out). ``token`` names the run; it also keeps two runs' plans apart, so a cached
    manifest of an earlier run is never mistaken for this one's. With ``range_names`` the
    ``object_key`` column only groups rows, and each file is named
    ``<ticker>_<first date>_<last date>.parquet`` from the rows it receives. ``order`` names the
    columns that order a file's rows; they need not be file columns.
    """
    if mode not in ("replace", "create"):
        raise ValueError("mode must be 'replace' or 'create'")
    typed = rows.select(
        "object_key", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in BAR_FILE_SCHEMA],
        *[c for c in order if c not in FILE_COLUMNS]
    )
    ordered = typed.repartition("object_key").sortWithinPartitions("object_key", *order)
    writer = _writer(shared_path(rows.sparkSession, root), mode, token, range_names)
    return ordered.groupBy("object_key").applyInArrow(writer, MANIFEST_SCHEMA)


def remove_leftovers(spark, root: str, token: str) -> int:
    """Delete the temporary files run ``token`` left under ``root`` (from task attempts that
    failed before moving their file into place); returns how many were removed.

    Only names this run made are touched: ``.<token>-<uuid>.inprogress``. The scan runs in a
    task, so the stage listing never passes through the driver.
    """
    prefix, root = f".{token}-", shared_path(spark, root)

    def sweep(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        if "://" in root:
            fs, base = pafs.FileSystem.from_uri(root)
        else:
            fs, base = pafs.LocalFileSystem(), root
        removed = 0
        for _ in batches:
            infos = fs.get_file_info(pafs.FileSelector(base.rstrip("/"), allow_not_found=True))
            for info in infos:
                if info.base_name.startswith(prefix) and info.base_name.endswith(".inprogress"):
                    fs.delete_file(info.path)
                    removed += 1
        yield pa.RecordBatch.from_pydict({"removed": [removed]})

    one = spark.createDataFrame([(1,)], "x int")
    row = one.mapInArrow(sweep, "removed bigint").first()
    return int(row[0]) if row else 0
