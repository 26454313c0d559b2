"""Results do not depend on how work is split into partitions, nor on the session time zone."""

from __future__ import annotations

import pytest

from barlake import jobs
from tests.compare import rows_of_spark

PARTITION_SENSITIVE = ["universe_scan", "sort_bars", "purge_manifest", "sample_files",
                       "describe_bars", "latest_feed_bars", "date_gaps", "log_run_stats"]
ZONE_SENSITIVE = ["recent_files", "stage_check", "freshness_check", "load_totals",
                  "load_compare", "log_parse", "run_report", "trade_date_boundaries",
                  "bar_normalize", "file_inventory", "last_complete_day", "trade_date"]


def result(spark, name, folder):
    return sorted(rows_of_spark(getattr(jobs, name)(spark, folder)), key=repr)


@pytest.mark.parametrize("name", PARTITION_SENSITIVE)
def test_partition_count_does_not_change_results(spark, odd_dir, name):
    baseline = result(spark, name, odd_dir)
    for parts in ("1", "3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            assert result(spark, name, odd_dir) == baseline, parts
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_session_zone_does_not_change_results(spark, medium_dir, name):
    baseline = result(spark, name, medium_dir)
    for zone in ("America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = getattr(jobs, name)(spark, medium_dir)
            # Instants are compared as UTC epoch values, whatever zone renders them.
            rows = sorted(rows_of_spark(_as_utc(got)), key=repr)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert rows == sorted(rows_of_spark(_as_utc(getattr(jobs, name)(spark, medium_dir))),
                              key=repr), zone
    assert baseline


def _as_utc(df):
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    return df.select(*[
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType)
        else F.col(f.name)
        for f in df.schema
    ])
