"""Session helpers: where jobs keep their working files, and table loading by name."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write stage files, table increments, ledgers and stream checkpoints below it, so
    that lost executors never lose committed work. On a cluster the setting must exist. A
    local session without it (a laptop or a test run) gets a fresh temporary folder, set
    once on the session so every later call agrees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local context handle (Spark Connect)
        context = None
    if context is not None and root and not context.getCheckpointDir():
        # DataFrame.checkpoint() writes below the context's folder; make it the named one.
        context.setCheckpointDir(root)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if context is None or not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="barlake-"))
    return context.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def shared_path(spark: SparkSession, path: str) -> str:
    """``path`` as Spark's own readers and writers understand it, for code that opens files itself.

    A path without a scheme lies in the cluster's default file system. Local paths come out plain,
    all others with their scheme.
    """
    if path.startswith("file:"):
        return "/" + path[5:].strip("/")
    if "://" in path:
        return path.rstrip("/")
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    return path.rstrip("/") if default.startswith("file:") else default.rstrip("/") + path.rstrip("/")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scalar(df: DataFrame):
    """First column of the first row of a one-row aggregate, or None."""
    row = df.first()
    return None if row is None else row[0]
