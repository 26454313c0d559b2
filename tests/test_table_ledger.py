"""Epochs of the bar table: truncation, merged loads, and what loads read of the staged rows."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from barlake.plans.loading import bulk_load, key_span, truncate_reload
from barlake.session import read_table


@pytest.fixture
def places(scratch_dir):
    root = f"{scratch_dir}/{uuid.uuid4().hex}"
    return f"{root}/table", f"{root}/ledger"


@pytest.fixture
def staged_tables(spark, small_dir):
    return [read_table(spark, small_dir, n) for n in ("stage_objects", "file_footers", "staged_bars")]


def test_a_load_reads_the_row_groups_of_its_own_keys(staged_tables, capsys):
    listing, _, staged = staged_tables
    keys = [r[0] for r in listing.where("object_key like '%.parquet'").orderBy("object_key").limit(5).collect()]
    span = key_span(listing.where(F.col("object_key").isin(keys[1:3])))
    kept = staged.where(span)
    assert {r[0] for r in kept.select("object_key").distinct().collect()} <= set(keys[1:3])
    kept.explain("formatted")
    plan = capsys.readouterr().out
    assert f"GreaterThanOrEqual(object_key,{keys[1]})" in plan and f"LessThanOrEqual(object_key,{keys[2]})" in plan
    assert key_span(listing.where("false")) is None
