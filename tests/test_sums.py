"""Running sums and means keep every digit of the readings."""

from __future__ import annotations

import math
import random

import pytest

from kelvin.operators.keyed import rolling_sum
from kelvin.operators.windows import tumbling_summary

READINGS = "seq long, sensor_id string, ts_ms long, temperature double"


def test_single_readings_pass_unchanged(spark):
    values = [23.45354, 24.124533, 25.125753, 26.17423, 28.1646423, 32.0, 0.00004, 1e35]
    readings = spark.createDataFrame([(i, f"s{i}", 1000, v) for i, v in enumerate(values)], READINGS)
    assert sorted(r["running_temperature"] for r in rolling_sum(readings).collect()) == sorted(values)
    assert sorted(r["mean_temperature"] for r in tumbling_summary(readings).collect()) == sorted(values)


@pytest.mark.parametrize("rows_per_bucket", [7, 1000])
def test_long_sums_are_accurate(spark, rows_per_bucket):
    rng = random.Random(1)
    values = [rng.uniform(0, 100) for _ in range(500)]
    readings = spark.createDataFrame([(i, "s", i, v) for i, v in enumerate(values)], READINGS)
    got = {r["seq"]: r["running_temperature"] for r in rolling_sum(readings, rows_per_bucket).collect()}
    for i in range(500):
        assert got[i] == pytest.approx(math.fsum(values[: i + 1]), rel=1e-12)


def test_nan_and_opposite_infinities_stay(spark):
    inf = float("inf")
    rows = [(i, "s", i, v) for i, v in enumerate([1.0, inf, 2.0, -inf, 3.0])]
    got = [r["running_temperature"] for r in rolling_sum(spark.createDataFrame(rows, READINGS)).orderBy("seq").collect()]
    assert got[:3] == [1.0, inf, inf]
    assert all(math.isnan(x) for x in got[3:])
