"""Intermediate tables: what they leave on disk."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from barlake.llm.near_copies import _ruled_out
from barlake.llm.tables import SHUFFLE_CLEANUP, stored


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f.getName() for f in spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(disk.getAllFiles())
            if f.getName().startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "test")
    until = time.time() + 10
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert table.count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting


def test_parts_are_dealt_out_before_they_are_grouped(spark):
    # Sets 8 and 16 have three parts; two of set 8's are its own, and all of set 16's but one.
    parts = spark.createDataFrame([(8, 1), (8, 2), (8, 3), (16, 3), (16, 4), (16, 5)], "owner bigint, part bigint")
    sets = spark.createDataFrame([(8, 4, 1), (16, 12, 1)], "key bigint, n bigint, n_classes int")
    ruled_out = _ruled_out(parts, sets, "n_classes", 0.8)
    assert [r.key for r in ruled_out.collect()] == [8]
    plan = ruled_out._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" not in plan[plan.index("REPARTITION"):]
