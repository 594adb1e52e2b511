"""Incidents against a row-by-row model, at several bucket sizes."""

from __future__ import annotations

import random

import pytest

from kelvin.jobs import keyed_jobs as kj
from kelvin.operators.incidents import alert_incidents
from tests.conftest import assert_same_rows


def model(alerts, gap):
    found = {}
    for sensor, kind, at, t in sorted((a for a in alerts if a[2] is not None), key=lambda a: a[:3]):
        of_key = found.setdefault((sensor, kind), [])
        if not of_key or at - of_key[-1][1] > gap:
            of_key.append([at, at, []])
        of_key[-1][1] = at
        of_key[-1][2].append(t)
    return sorted((*key, start, end, len(ts), min(ts), max(ts)) for key, all_ in found.items() for start, end, ts in all_)


@pytest.mark.parametrize("rows_per_bucket", [2, 25, 1000])
def test_incidents_equal_the_model(spark, rows_per_bucket):
    rng = random.Random(3)
    alerts = [(rng.choice("aaab"), rng.choice(["jump", "freezing"]), rng.randrange(600), float(rng.randrange(40))) for _ in range(90)]
    # Ties, exactly the gap, one more, no time, and times too far apart for 64 bits.
    alerts += [("c", "jump", at, 1.0) for at in (5, 5, 15, 26, None)] + [("d", "jump", at, 2.0) for at in (-(2**63), 2**63 - 1)]
    table = spark.createDataFrame(alerts, "sensor_id string, alert_type string, event_ms long, temperature double")
    got = alert_incidents(table, gap_ms=10, rows_per_bucket=rows_per_bucket)
    assert sorted(map(tuple, got.collect())) == model(alerts, 10)


def test_incidents_of_the_odd_tables(spark, odd_dir):
    assert_same_rows(kj.alert_incidents_job(spark, odd_dir), kj.ALERT_INCIDENTS_SQL, odd_dir)
