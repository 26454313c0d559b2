"""The streaming jobs.

* ``stream_load``: each newly listed Parquet object is loaded into the bar table once.
* ``stream_payload_bars``: landed API responses become bars as they arrive, each request once.
* ``stream_run_stats``: per-run log counters kept current while log lines arrive in any order.
* ``stream_stage_progress``: files per ticker kept current as objects appear in the stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions import keys as K
from barlake.functions import logs as L
from barlake.operators.loads import RELOADED_ROWS_SQL
from barlake.operators.payloads import BAR_NORMALIZE_SQL, bars_of, labelled
from barlake.operators.runs import LOG_PARSE_CTE, log_parse
from barlake.plans.loading import key_span, load_files
from barlake.schema import BAR_TABLE
from barlake.sinks import table as TB
from barlake.streaming import run_available


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch-{batch_id:012d}"


def _read_or_empty(spark: SparkSession, root: str, schema: str) -> DataFrame:
    try:
        return spark.read.option("recursiveFileLookup", "true").schema(schema).parquet(root)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


# ----------------------------------------------------------------------------- stream_load


def stream_load(listing_stream: DataFrame, footers: DataFrame | None, staged: DataFrame | None,
                table_root: str, ledger_root: str, checkpoint: str, target: str = BAR_TABLE,
                stage_root: str | None = None):
    """Load each newly listed Parquet object once; runs over what is available and stops.

    Per micro-batch: the batch's Parquet keys, less keys an earlier batch already recorded in
    the ledger, are checked and conformed as a bulk load does; accepted rows go to the table
    and one ledger row per file is written last, which commits them. A batch that is repeated
    after a crash loads what it had not committed.

    With ``stage_root`` the objects are read from the stage itself: the footers of the batch's
    new objects are read on executors, and only the loadable objects are read, by path, so a
    batch costs what its own files cost however large the stage grows (a batch holds at most
    ``maxFilesPerTrigger`` objects). Otherwise ``footers`` and ``staged`` are tables of the
    stage's footers and rows, and a batch reads the row groups between its first key and its last.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = batch.filter(F.col("object_key").endswith(".parquet")).select("object_key").distinct()
        earlier = TB.read_ledger(spark, ledger_root).where(F.col("target_table") == target).select("object_key")
        fresh = keys.join(earlier, on="object_key", how="left_anti").persist()
        span = key_span(fresh)
        if span is not None:
            rows = None if staged is None else staged.where(span)
            load_files(fresh, footers, rows, table_root, ledger_root, target, stage_root)
        fresh.unpersist()

    builder = listing_stream.writeStream.foreachBatch(load_batch)
    return run_available(builder, checkpoint)


# ----------------------------------------------------------------------------- payloads

BARS_SCHEMA = (
    "request_id bigint, pos int, TICKER string, OHLC_DATE timestamp_ntz, OPEN_PRICE double, "
    "HIGH_PRICE double, LOW_PRICE double, CLOSE_PRICE double, TRADING_VOLUME double, "
    "OHLC_TIMESTAMP timestamp_ntz"
)
REJECTS_SCHEMA = "request_id bigint, run_id bigint, ticker string, label string, reason string"


def stream_payload_bars(responses_stream: DataFrame, out_root: str, checkpoint: str):
    """Parse landed responses into bars as they arrive.

    Repeated request ids are dropped by the stream's deduplication state (kept in the
    checkpoint), so a request landing twice, in one batch or in two, contributes once. ERROR
    requests are set aside with their reason under ``<out_root>/rejects``.
    """
    unique = responses_stream.dropDuplicates(["request_id"])

    def parse_batch(batch: DataFrame, batch_id: int) -> None:
        requests = labelled(batch).drop("body").persist()
        bars_of(requests).write.mode("overwrite").parquet(_batch_path(f"{out_root}/bars", batch_id))
        rejects = requests.filter(F.col("label") == "ERROR").select(
            "request_id", "run_id", "ticker", "label", "reason"
        )
        rejects.write.mode("overwrite").parquet(_batch_path(f"{out_root}/rejects", batch_id))
        requests.unpersist()

    builder = unique.writeStream.foreachBatch(parse_batch)
    return run_available(builder, checkpoint)


def read_payload_bars(spark: SparkSession, out_root: str) -> DataFrame:
    """Every bar the payload stream has produced so far."""
    return _read_or_empty(spark, f"{out_root}/bars", BARS_SCHEMA)


def read_payload_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    """Every ERROR request the payload stream has set aside, with its reason."""
    return _read_or_empty(spark, f"{out_root}/rejects", REJECTS_SCHEMA)


# ----------------------------------------------------------------------------- running aggregates


def _upsert_log(out_root: str):
    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            _batch_path(out_root, batch_id)
        )

    return write_updates


def latest_rows(spark: SparkSession, out_root: str, key: str, schema: str) -> DataFrame:
    """The newest emitted row per key across the update log of a running aggregate."""
    log = _read_or_empty(spark, out_root, f"{schema}, _batch bigint")
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    others = [c for c in cols if c != key]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*others), F.col("_batch")).alias("r"))
    return latest.select(key, *[F.col("r").getField(c).alias(c) for c in others])


RUN_STATS_SCHEMA = (
    "run_id bigint, lines bigint, total_tickers bigint, successful bigint, failed bigint, "
    "files_uploaded bigint, date_range string"
)


def run_stats_aggregate(parsed: DataFrame) -> DataFrame:
    """Per-run counters from parsed log lines; order-free, so it can run incrementally."""

    def last(name: str) -> F.Column:
        hit = F.col("counter") == name
        return F.coalesce(
            F.max_by(F.when(hit, F.col("counter_value")), F.when(hit, F.col("line_no"))), F.lit(0)
        ).cast("long")

    has_range = F.col("range_start").isNotNull() & F.col("range_end").isNotNull()
    text = F.concat_ws(" to ", F.date_format("range_start", "yyyy-MM-dd"),
                       F.date_format("range_end", "yyyy-MM-dd"))
    return parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[last(c).alias(a) for c, a in L.COUNTERS.items()],
        F.coalesce(F.min_by(F.when(has_range, text), F.when(has_range, F.col("line_no"))),
                   F.lit("Unknown")).alias("date_range"),
    )


def stream_run_stats(logs_stream: DataFrame, out_root: str, checkpoint: str):
    """Keep per-run log counters current; every batch emits the runs it changed."""
    agg = run_stats_aggregate(log_parse(logs_stream))
    builder = agg.writeStream.outputMode("update").foreachBatch(_upsert_log(out_root))
    return run_available(builder, checkpoint)


STAGE_PROGRESS_SCHEMA = "ticker string, files bigint, last_file_at timestamp"


def stream_stage_progress(listing_stream: DataFrame, out_root: str, checkpoint: str):
    """Keep files per ticker and the newest file time current as objects appear."""
    parsed = listing_stream.select("object_key", "last_modified")
    tickers = parsed.select(K.parsed_ticker(F.col("object_key")).alias("ticker"), "last_modified")
    agg = tickers.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("files"), F.max("last_modified").alias("last_file_at")
    )
    builder = agg.writeStream.outputMode("update").foreachBatch(_upsert_log(out_root))
    return run_available(builder, checkpoint)



# ---------------------------------------------------------------------------- result SQL
# DuckDB statements of the final result of each stream over the whole table.


STREAM_LOAD_SQL = RELOADED_ROWS_SQL
STREAM_PAYLOAD_BARS_SQL = BAR_NORMALIZE_SQL

STREAM_RUN_STATS_SQL = "WITH " + LOG_PARSE_CTE + """
SELECT run_id, count(*) AS lines,
    coalesce(arg_max(counter_value, line_no) FILTER (WHERE counter = 'Total tickers analyzed'), 0)
        AS total_tickers,
    coalesce(arg_max(counter_value, line_no) FILTER (WHERE counter = 'Successfully processed'), 0)
        AS successful,
    coalesce(arg_max(counter_value, line_no) FILTER (WHERE counter = 'Failed'), 0) AS failed,
    coalesce(arg_max(counter_value, line_no) FILTER (WHERE counter = 'Files uploaded'), 0)
        AS files_uploaded,
    coalesce(arg_min(strftime(range_start, '%Y-%m-%d') || ' to ' || strftime(range_end, '%Y-%m-%d'),
                     line_no) FILTER (WHERE range_start IS NOT NULL AND range_end IS NOT NULL),
             'Unknown') AS date_range
FROM parsed GROUP BY run_id
"""

STREAM_STAGE_PROGRESS_SQL = """
WITH k AS (SELECT *, regexp_replace(object_key, '^.*/', '') AS base FROM stage_objects)
SELECT split_part(base, '_', 1) AS ticker, count(*) AS files, max(last_modified) AS last_file_at
FROM k WHERE object_key LIKE '%.parquet' AND contains(base, '_') GROUP BY 1
"""
