"""Exact quantiles against numpy, with brackets narrowed several times and with heavy ties."""

from __future__ import annotations

import numpy as np
import pytest

from barlake.functions.quantiles import exact_quantiles

QUANTILES = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("few, accuracy", [(1_000_000, 10_000), (100, 50), (0, 50)])
def test_quantiles_equal_those_of_the_sorted_values(spark, few, accuracy):
    draw = np.random.default_rng(7)
    columns = {
        "spread": draw.normal(size=3000), "tied": np.where(draw.random(3000) < 0.4, 5.0, draw.integers(0, 9, 3000)),
        "constant": np.full(3000, 2.5), "skewed": np.exp(draw.normal(size=3000) * 8),
    }
    rows = spark.createDataFrame(list(zip(*[v.tolist() for v in columns.values()])),
                                 ", ".join(f"{c} double" for c in columns))
    found = exact_quantiles(rows, list(columns), QUANTILES, few=few, accuracy=accuracy)
    for name, values in columns.items():
        assert found[name] == pytest.approx(np.quantile(values, QUANTILES).tolist(), rel=1e-12), name


def test_nulls_are_skipped_and_columns_may_be_empty(spark):
    rows = spark.createDataFrame([(1.0, None), (None, None), (4.0, None)], "a double, b double")
    assert exact_quantiles(rows, ["a", "b"], [0.5]) == {"a": [2.5], "b": [None]}
    assert exact_quantiles(rows.limit(0), ["a"], [0.5]) == {"a": [None]}
