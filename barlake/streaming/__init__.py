"""Structured Streaming jobs: keep the bar table and the run reports current as objects,
responses and log lines arrive.

Every job keeps its progress in a checkpoint folder and writes each micro-batch's output into
a folder named for the batch id with overwrite, so a batch retried after a failure replaces
its own output and a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``, one file or a folder of part files, read as a
    file stream. New part files and later arrivals beside it, such as ``<name>-7.parquet``, are
    picked up as they appear."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1000)
        .parquet(f"{folder.rstrip('/')}/{name}{{.parquet,-*.parquet}}")
    )


def run_available(query_builder, checkpoint: str):
    """Start a stream over everything available now, wait for it and return the query."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
