"""Response bodies that are nearly right, bars without a date, and paths with a scheme.

All bodies here are made up for the tests.
"""

from __future__ import annotations

import json
import uuid

import pytest

from barlake.operators import payloads
from barlake.plans import staging
from tests.test_jobs import multiset

BAR = {"t": 1704171600000, "o": 1.5, "h": 2, "l": 1, "c": 1.75, "v": 10}


def body(results, status="OK"):
    return json.dumps({"status": status, "results": results})


CASES = {
    body([BAR]): ("OK", 1),
    body([BAR]) + " ": ("OK", 1),
    body([BAR]) + " x": ("ERROR", None),
    body([BAR]) + body([BAR]): ("ERROR", None),
    body([BAR]) + "," + body([BAR]): ("ERROR", None),
    body([BAR]).replace('"', "'"): ("ERROR", None),
    body([BAR])[:-1]: ("ERROR", None),
    f"[{body([BAR])}]": ("ERROR", None),
    "": ("ERROR", None),
    "null": ("ERROR", None),
    body([None]): ("ERROR", 1),
    body([BAR, 5]): ("ERROR", 2),
    body([{**BAR, "v": None}]): ("OK", 1),
    body([{k: v for k, v in BAR.items() if k != "v"}]): ("ERROR", 1),
    body([]): ("NO_DATA", 0),
    "{}": ("NO_DATA", 0),
    body([BAR], "DELAYED"): ("NO_DATA", 1),
}


@pytest.fixture(scope="module")
def responses(spark):
    rows = [(k, 1, f"T{k}", 200, text) for k, text in enumerate(CASES)]
    return spark.createDataFrame(rows, "request_id bigint, run_id bigint, ticker string, http_status int, body string")


def test_labels_of_bodies_that_are_nearly_right(responses):
    found = {r["request_id"]: (r["label"], r["n_results"]) for r in payloads.payload_gate(responses).collect()}
    assert found == dict(enumerate(CASES.values()))


def test_times_written_as_decimals_are_read(spark):
    text = body([BAR]).replace("1704171600000", "1704171600000.0")
    one = spark.createDataFrame([(1, "T", 200, text)], "request_id bigint, ticker string, http_status int, body string")
    assert str(payloads.normalized(one).first()["OHLC_DATE"]) == "2024-01-02 00:00:00"


def test_bodies_are_not_shuffled(responses):
    plan = payloads.payload_gate(responses)._jdf.queryExecution().executedPlan().toString()
    assert all("body" not in line.replace("_body", "") for line in plan.splitlines() if "Exchange" in line or "Sort" in line)


@pytest.mark.parametrize("layout", ["monthly", "nested", "yearly", "consolidated", "range"])
@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_every_bar_comes_back_also_without_a_date(spark, scratch_dir, layout, scheme):
    rows = [("A", "2024-01-02", 1.0), ("A", None, 2.0), ("A", None, 3.0), ("B", "2024-02-02", 4.0), ("B", "2024-02-05", 5.0)]
    bars = spark.createDataFrame(rows, "TICKER string, day string, p double").selectExpr(
        "TICKER", "cast(day as timestamp_ntz) as OHLC_DATE", "p as OPEN_PRICE", "p as HIGH_PRICE", "p as LOW_PRICE",
        "p as CLOSE_PRICE", "p as TRADING_VOLUME", "cast(day as timestamp_ntz) as OHLC_TIMESTAMP")
    run = staging.stage(bars, f"{scheme}{scratch_dir}/{uuid.uuid4().hex}", layout=layout)
    assert multiset(staging.read_back(run).drop("object_key")) == multiset(bars)
