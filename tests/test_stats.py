"""Exact median by distributed selection equals the sorted-list median (values made up)."""

from __future__ import annotations

import random
import statistics

import pytest

from civitas.operators.stats import exact_median


@pytest.mark.parametrize("values", [
    [5.0], [1.0, 2.0], [3.0, 1.0, 2.0], [0.0] * 50 + [1.0, 2.0, 3.0],
    [random.Random(7).uniform(0, 5000) for _ in range(2001)],
    [random.Random(3).choice([0.0, 0.0, 12.5, 1e-9, 3e7]) for _ in range(500)],
    [1.0, 1.0 + 1e-15, 1.0 + 2e-15, 7.0],
])
def test_exact_median(spark, values):
    rows = [(v,) for v in values] + [(None,)]
    df = spark.createDataFrame(rows, "d double")
    assert exact_median(df, "d") == statistics.median(values)


def test_exact_median_empty(spark):
    assert exact_median(spark.createDataFrame([(None,)], "d double"), "d") is None
