"""Publish the bar table that analysts read, as a whole.

Each publication has its own folders. One mark makes it the current one, and readers open the current
one alone, so they see a complete table at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from barlake.operators.market import judged_bars, newest_valid
from barlake.schema import BAR_TABLE_SCHEMA
from barlake.sinks import table as TB

_KEY = StructField("object_key", StringType())
BARS = StructType([*BAR_TABLE_SCHEMA, _KEY])
REJECTED = StructType([*BAR_TABLE_SCHEMA, _KEY, StructField("file_row", IntegerType()),
                       StructField("reason", StringType())])


def publish_bars(listing: DataFrame, footers: DataFrame, staged: DataFrame, root: str) -> None:
    """Publish one valid, current bar per ticker and day below ``root``, and the rejected rows."""
    spark = listing.sparkSession
    judged = judged_bars(listing, footers, staged)
    version = TB.id_after(TB.current_epoch(spark, root))
    newest_valid(judged, listing).write.parquet(f"{root}/bars/version={version}")
    judged.where("reason is not null").write.parquet(f"{root}/rejected/version={version}")
    TB.start_epoch(spark, root, version)


def _current(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    return TB.read_folder(spark, f"{root}/{name}/version={TB.current_epoch(spark, root)}", schema)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The current publication (empty before the first)."""
    return _current(spark, root, "bars", BARS)


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """The rows that the current publication set aside, with the reason."""
    return _current(spark, root, "rejected", REJECTED)
