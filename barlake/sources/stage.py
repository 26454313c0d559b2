"""A stage folder read as tables: its object listing and the footers of its Parquet objects.

The listing runs on executors with Arrow's filesystem layer: one task lists the entries at the
top of the stage, and every subfolder is then listed recursively by its own task. Unlike a
Spark file scan it keeps zero-byte objects and names starting with '_' or '.', which are
exactly the broken objects verification must see. Footers and the rows of chosen objects are read
on executors too: the Parquet keys are spread over tasks and each task opens only the objects of its
keys, so reading every file of a large stage is as parallel as the cluster, and the driver holds no
list of them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import shared_path

FOOTER_SCHEMA = (
    "object_key string, num_rows bigint, column_names array<string>, "
    "column_types array<string>, compression string"
)


def _relative(path_col, root: str):
    """Key of a file relative to ``root`` from Spark's URL-encoded file path ('+' is a plain
    character in a path, so it is protected from decoding as a space)."""
    plain = root.rstrip("/").split("://", 1)[-1]
    rel = F.element_at(F.split(path_col, re.escape(plain + "/"), 2), 2)
    return F.url_decode(F.regexp_replace(rel, r"\+", "%2B"))


LISTING_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp, is_dir boolean"


def _lister(root: str, recursive: bool):
    """Per task: list the given relative paths (a folder's own entries, or everything below)."""

    def run(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        if "://" in root:
            fs, base = pafs.FileSystem.from_uri(root)
        else:
            fs, base = pafs.LocalFileSystem(), root
        base = base.rstrip("/")
        schema = pa.schema([("object_key", pa.string()), ("size_bytes", pa.int64()),
                            ("last_modified", pa.timestamp("us", tz="UTC")),
                            ("is_dir", pa.bool_())])
        for batch in batches:
            for rel in batch.column("object_key").to_pylist():
                where = f"{base}/{rel}" if rel else base
                infos = fs.get_file_info(pafs.FileSelector(where, recursive=recursive, allow_not_found=True))
                rows = {n: [] for n in schema.names}
                for info in infos:
                    rows["object_key"].append(info.path[len(base) + 1:])
                    rows["size_bytes"].append(info.size or 0)
                    rows["last_modified"].append(info.mtime)
                    rows["is_dir"].append(info.type == pafs.FileType.Directory)
                yield pa.RecordBatch.from_pydict(rows, schema=schema)

    return run


def list_stage(spark: SparkSession, root: str, parallelism: int | None = None) -> DataFrame:
    """``object_key, size_bytes, last_modified`` of every file below ``root``, empty ones too.

    A stage that does not exist yet lists as empty. Folders themselves are not listed (an object store has no folder objects unless a marker
    was written, and a marker is then a file).
    """
    root = shared_path(spark, root)
    start = spark.createDataFrame([("",)], "object_key string")
    top = start.mapInArrow(_lister(root, recursive=False), LISTING_SCHEMA)
    parts = parallelism or spark.sparkContext.defaultParallelism
    folders = top.filter("is_dir").select("object_key").repartition(parts)
    below = folders.mapInArrow(_lister(root, recursive=True), LISTING_SCHEMA)
    files = top.filter(~F.col("is_dir")).unionByName(below.filter(~F.col("is_dir")))
    return files.select("object_key", "size_bytes", "last_modified")


def _spread(keys: DataFrame) -> DataFrame:
    """Deal keys out to all cores: a few bytes of keys stand for many files to open."""
    return keys.select("object_key").repartition(keys.sparkSession.sparkContext.defaultParallelism)


def _footer_reader(root: str):
    def read(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        if "://" in root:
            fs, base = pafs.FileSystem.from_uri(root)
        else:
            fs, base = pafs.LocalFileSystem(), root
        base = base.rstrip("/")
        out_schema = pa.schema([
            ("object_key", pa.string()), ("num_rows", pa.int64()),
            ("column_names", pa.list_(pa.string())), ("column_types", pa.list_(pa.string())),
            ("compression", pa.string()),
        ])
        for batch in batches:
            rows = {n: [] for n in out_schema.names}
            for key in batch.column("object_key").to_pylist():
                try:
                    with fs.open_input_file(f"{base}/{key}") as handle:
                        meta = pq.ParquetFile(handle).metadata
                        schema = meta.schema.to_arrow_schema()
                        codec = meta.row_group(0).column(0).compression if meta.num_row_groups else None
                except Exception:  # unreadable objects have no footer
                    continue
                rows["object_key"].append(key)
                rows["num_rows"].append(meta.num_rows)
                rows["column_names"].append(list(schema.names))
                rows["column_types"].append([str(t) for t in schema.types])
                rows["compression"].append(codec)
            yield pa.RecordBatch.from_pydict(rows, schema=out_schema)

    return read


def read_footers(listing: DataFrame, root: str) -> DataFrame:
    """Footers of the readable Parquet objects of a listing of ``root``."""
    parquet = listing.filter(F.col("object_key").endswith(".parquet"))
    return _spread(parquet).mapInArrow(_footer_reader(shared_path(listing.sparkSession, root)), FOOTER_SCHEMA)


def _row_reader(root: str, columns: list[str]):
    """Per task: the rows of the objects named, in file order, a bounded number at a time."""

    def read(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        if "://" in root:
            fs, base = pafs.FileSystem.from_uri(root)
        else:
            fs, base = pafs.LocalFileSystem(), root
        base = base.rstrip("/")
        kinds = {c: pa.float64() for c in columns} | {
            "TICKER": pa.string(), "OHLC_DATE": pa.timestamp("us"), "OHLC_TIMESTAMP": pa.timestamp("us")}
        for batch in batches:
            for key in batch.column("object_key").to_pylist():
                with fs.open_input_file(f"{base}/{key}") as handle:
                    file = pq.ParquetFile(handle)
                    names = file.schema_arrow.names
                    # The exact name counts first, then the same letters in another case.
                    found = {n.upper(): n for n in names} | {n: n for n in names}
                    row = 0
                    for part in file.iter_batches(1 << 14, columns=[found[c] for c in columns if c in found]):
                        n = part.num_rows
                        values = [part.column(found[c]).cast(kinds[c], safe=False) if c in found
                                  else pa.nulls(n, kinds[c]) for c in columns]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([key] * n, pa.string()), pa.array(range(row, row + n), pa.int32()), *values],
                            names=["object_key", "file_row", *columns])
                        row += n

    return read


def read_stage_rows(spark: SparkSession, root: str, keys: DataFrame | list[str] | None = None) -> DataFrame:
    """Rows of staged Parquet objects below ``root`` as ``object_key, file_row`` plus the eight
    file columns; only the objects named in ``keys`` when given.

    ``keys`` is a list or a table with ``object_key``. A table's objects are found and opened on
    executors alone, so a load of very many small files takes no memory on the driver. Columns are
    resolved by name, whatever the case of its letters, against the bar file schema, and a column
    that a file lacks is null; callers pass only objects whose footers passed their checks.
    """
    from barlake.schema import BAR_FILE_SCHEMA, FILE_COLUMNS

    root = shared_path(spark, root)
    if keys is None:
        df = spark.read.schema(BAR_FILE_SCHEMA).option("recursiveFileLookup", "true") \
            .option("pathGlobFilter", "*.parquet").parquet(root)
        return df.select(
            _relative(F.col("_metadata.file_path"), root).alias("object_key"),
            F.col("_metadata.row_index").cast("int").alias("file_row"),
            *FILE_COLUMNS,
        )
    if isinstance(keys, list):
        keys = spark.createDataFrame([(key,) for key in keys], "object_key string")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BAR_FILE_SCHEMA)
    return _spread(keys).mapInArrow(_row_reader(root, list(FILE_COLUMNS)), f"object_key string, file_row int, {fields}")
