"""Mappers with a resource per task, and folds, get exact values; what they open is closed."""

from __future__ import annotations

import math
import os

import pytest

from kelvin.operators.fold import keyed_fold
from kelvin.operators.task_map import TaskMapper, by_row, map_tasks, with_stored_value

BIG = 9007199254740993  # 2^53 + 1, which no double holds
SCHEMA = "seq long, sensor_id string, temperature double"
ROWS = [(BIG, "a", 1.5), (2, "b", None), (3, "c", math.nan), (4, None, -0.0)]


def log(folder: str):
    """A mapper that writes down its steps in a file per task."""

    def note(path, what):
        with open(path, "a") as f:
            f.write(f"{what}\n")
        return path

    def step(path, row):
        note(path, row["seq"])
        if row["seq"] < 0:
            raise ValueError("made-up failure")
        return {"seq": row["seq"], "text": repr(row["temperature"])}

    return TaskMapper(
        lambda task: note(os.path.join(folder, str(task)), "open"), by_row(step, "seq long, text string"), lambda path: note(path, "close")
    )


def steps_of(folder):
    return {name: open(os.path.join(folder, name)).read().split() for name in os.listdir(folder)}


def test_life_cycle_and_exact_values(spark, tmp_path):
    rows = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    got = map_tasks(rows, log(str(tmp_path)), "seq long, text string").collect()
    assert sorted(map(tuple, got)) == [(2, "None"), (3, "nan"), (4, "-0.0"), (BIG, "1.5")]
    steps = steps_of(tmp_path)
    assert set(steps) == {"0", "1", "2"}
    assert all(s[0] == "open" and s[-1] == "close" and s.count("open") == s.count("close") == 1 for s in steps.values())


def test_tear_down_after_a_failure(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", 1.0), (-1, "a", 1.0), (5, "a", 1.0)], SCHEMA).coalesce(1)
    with pytest.raises(Exception, match="made-up failure"):
        map_tasks(rows, log(str(tmp_path)), "seq long, text string").collect()
    assert steps_of(tmp_path) == {"0": ["open", "1", "-1", "close"]}


@pytest.mark.parametrize("fields_at_once", [100, 1])
def test_stored_values_also_of_a_store_in_parts(spark, fields_at_once):
    stored = spark.createDataFrame([("a", "21.5"), ("c", ""), ("B", "1"), ("b ", "2")], "field string, value string")
    got = with_stored_value(spark.createDataFrame(ROWS, SCHEMA), stored, fields_at_once).collect()
    assert {r["seq"]: r["stored"] for r in got} == {BIG: "21.5", 2: None, 3: "", 4: None}
    assert len(got) == 4


def test_fold_steps_get_exact_values(spark):
    def step(row, state):
        return [{"seq": row["seq"], "sensor_id": row["sensor_id"], "kind": type(row["temperature"]).__name__}], state

    got = keyed_fold(spark.createDataFrame(ROWS, SCHEMA), ["sensor_id"], ["seq"], step, "seq long, sensor_id string, kind string")
    assert sorted((r["seq"], r["kind"]) for r in got.collect()) == [(2, "NoneType"), (3, "float"), (4, "float"), (BIG, "float")]
