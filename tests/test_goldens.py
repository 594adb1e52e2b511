"""Hand-checked expectations: edge cases at the 30 and 32 boundaries, folds, timers, windows, text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kelvin.operators import alerts as A
from kelvin.operators import keyed as K
from kelvin.operators import lateness as L
from kelvin.operators import parse as P
from kelvin.operators import readings as R
from kelvin.operators import windows as W
from kelvin.operators import words as Wd
from kelvin.sinks import payloads as S

# Two sensors, one of them late and one with an equal reading; ts in plain units.
EDGE_ROWS = [
    (1, "a", 100, 20.0),
    (2, "b", 100, 32.0),
    (3, "a", 101, 30.0),
    (4, "a", 102, 40.5),
    (5, "b", 103, 33.0),
    (6, "b", 104, 31.5),
    (7, "a", 110, 40.5),
    (8, "a", 111, 5.0),
    (9, "b", 105, 1.0),
]
SCHEMA = "seq long, sensor_id string, ts_ms long, temperature double"


@pytest.fixture(scope="module")
def edge(spark):
    # Copies of two rows: redelivery must change nothing.
    return spark.createDataFrame(EDGE_ROWS + [EDGE_ROWS[2], EDGE_ROWS[6]], SCHEMA)


def seqs(df):
    return sorted(r["seq"] for r in df.select("seq").collect())


def test_routes_and_freezing(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    assert seqs(R.route_select(R.route_split(df), ["high"])) == [2, 4, 5, 6, 7]
    _, side = R.freezing_side_output(df)
    assert seqs(side) == [1, 3, 6, 8, 9]
    assert R.union_of_routes(R.route_split(df), ["seq"]).count() == len(EDGE_ROWS)


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 2])
def test_rolling_sum(edge, rows_per_bucket):
    got = {r["seq"]: r["running_temperature"] for r in K.rolling_sum(edge, rows_per_bucket).collect()}
    assert [got[s] for s in (1, 3, 4, 7, 8)] == [20, 50, 90.5, 131, 136]
    assert [got[s] for s in (2, 5, 6, 9)] == [32, 65, 96.5, 97.5]


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 2])
def test_rolling_reduce(edge, rows_per_bucket):
    got = {r["seq"]: (r["ts_ms"], r["temperature"]) for r in K.rolling_reduce(edge, rows_per_bucket=rows_per_bucket).collect()}
    assert [got[s] for s in (1, 3, 4, 7, 8)] == [(100, 20), (101, 40), (102, 50.5), (103, 50.5), (104, 15)]
    assert [got[s] for s in (2, 5, 6, 9)] == [(100, 32), (101, 43), (102, 41.5), (103, 11)]


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 2])
def test_jump_alerts(edge, rows_per_bucket):
    t1 = {(r["sensor_id"], r["previous"], r["temperature"]) for r in K.jump_alert(edge, rows_per_bucket=rows_per_bucket).collect()}
    assert t1 == {("a", 30.0, 40.5), ("a", 40.5, 5.0), ("b", 31.5, 1.0)}
    t2 = {(r["sensor_id"], r["previous"], r["temperature"])
          for r in K.jump_alert_zero_start(edge, rows_per_bucket=rows_per_bucket).collect()}
    assert t2 == t1 | {("a", 0.0, 20.0), ("b", 0.0, 32.0)}


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 2])
def test_rising_alert_event_time(edge, rows_per_bucket):
    got = [(r["sensor_id"], r["due_ms"]) for r in A.rising_alert(edge, 5, rows_per_bucket=rows_per_bucket).collect()]
    assert got == [("a", 106)]
    msg = A.rising_alert(edge, 5).first()["message"]
    assert msg == "a 温度连续上升 "


def test_rising_alert_first_reading_from_zero(edge):
    got = sorted((r["sensor_id"], r["due_ms"]) for r in A.rising_alert(edge, 5, initial=0.0).collect())
    # a: 20 > 0 arms at 100 (due 105), fires at 110; b: 32 > 0 arms at 100, the fall at 104 cancels.
    assert got == [("a", 105)]


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 3])
def test_lateness(edge, rows_per_bucket):
    def late(df):
        return sorted(r["seq"] for r in df.where("is_late").collect())

    assert late(L.lateness_audit(edge, 1, rows_per_bucket=rows_per_bucket)) == [9]
    assert late(L.lateness_ascending(edge, rows_per_bucket=rows_per_bucket)) == [9]
    assert late(L.lateness_audit(edge, 60, rows_per_bucket=rows_per_bucket)) == []
    first = L.lateness_audit(edge, 1, rows_per_bucket=rows_per_bucket).where("seq = 1").first()
    assert first["watermark_ms"] is None and first["is_late"] is False


def test_punctuated_marker_only(edge):
    audited = L.lateness_punctuated(edge, marker="b", delay_ms=0).collect()
    wm = {r["seq"]: r["watermark_ms"] for r in audited}
    assert wm[1] is None and wm[2] is None and wm[3] == 100 and wm[9] == 104


def test_windows(edge):
    got = {(r["sensor_id"], r["window_start_ms"], r["min_temperature"]) for r in W.tumbling_min(edge, 10).collect()}
    assert got == {("a", 100, 20.0), ("a", 110, 5.0), ("b", 100, 1.0)}
    kept = {(r["sensor_id"], r["window_start_ms"], r["min_temperature"])
            for r in W.tumbling_min_drop_late(edge, 10, 1, rows_per_bucket=2).collect()}
    assert kept == {("a", 100, 20.0), ("a", 110, 5.0), ("b", 100, 31.5)}
    dropped = W.window_min_late_rows(edge, 10, 1).collect()
    assert [(r["seq"], r["watermark_ms"]) for r in dropped] == [(9, 110)]


def test_window_min_nan_is_largest(spark):
    df = spark.createDataFrame(
        [(1, "s", 0, float("nan")), (2, "s", 1, 3.0), (3, "t", 0, float("nan"))], SCHEMA
    )
    got = {r["sensor_id"]: r["min_temperature"] for r in W.tumbling_min(df, 10).collect()}
    assert got["s"] == 3.0 and math.isnan(got["t"])


def test_last_arrival_wins(spark):
    df = spark.createDataFrame(EDGE_ROWS + [(10, "a", 90, 7.0)], SCHEMA)
    got = {r["seneot"]: r["temp"] for r in S.table_upserts(df, ["seq"]).collect()}
    assert got == {"a": 7.0, "b": 1.0}
    fields = {r["field"]: r["value"] for r in S.hash_fields(df, ["seq"]).collect()}
    assert fields == {"a": "7.0", "b": "1.0"}


def test_render(spark):
    df = spark.createDataFrame(
        [(6, "senor_6", 1547758000, 32.0), (7, "x", None, 1e7), (8, "y", 1, 1.5e-4), (9, "z", 2, None)], SCHEMA
    )
    got = {r["seq"]: r["value"] for r in R.render_readings(df).collect()}
    assert got == {
        6: "SensorReading(senor_6,1547758000,32.0)",
        7: "SensorReading(x,null,1.0E7)",
        8: "SensorReading(y,1,1.5E-4)",
        9: "SensorReading(z,2,null)",
    }


@pytest.mark.parametrize(
    "line,space,whitespace",
    [(" a  b  ", ["", "a", "", "b"], ["a", "b"]), ("", [""], []), ("  ", [], []), ("a\tb", ["a\tb"], ["a", "b"]),
     ("x y\x0bz\r", ["x y\x0bz\r"], ["x y", "z"])],
)
def test_tokenizers(spark, line, space, whitespace):
    df = spark.createDataFrame([(1, "chat", line)], "line_id long, source string, line string")
    assert [r["token"] for r in Wd.tokenize_space(df).orderBy("pos").collect()] == space
    assert [r["token"] for r in Wd.tokenize_whitespace(df).orderBy("pos").collect()] == whitespace


def test_parse_lines(spark):
    good = ["\ta , 1 , 2.5", "a,1,2.5,extra", "a,+1,-.5e1,", "﻿a, 1, NaN", "a,1,-Infinity"]
    bad = {"": "too_few_fields", "a,1": "too_few_fields", "a,1,": "too_few_fields",
           "a,1.5,2": "bad_timestamp", "a,1,x": "bad_temperature", "a,99999999999999999999,1": "bad_timestamp",
           "a,1,n/a": "bad_temperature", "a, 1, 1.0d": "bad_temperature", "   ": "too_few_fields"}
    rows = [("f", i, line) for i, line in enumerate(good + list(bad))]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    valid = {r["line_no"]: (r["sensor_id"], r["ts"], r["temperature"])
             for r in P.parse_readings(lines, on_error=P.QUARANTINE).collect()}
    assert valid[0] == ("a", 1, 2.5) and valid[1] == ("a", 1, 2.5) and valid[2] == ("a", 1, -5.0)
    assert valid[3][0] == "﻿a" and math.isnan(valid[3][2]) and valid[4][2] == float("-inf")
    reasons = {r["line"]: r["reason"] for r in P.rejected_lines(lines).collect()}
    assert reasons == bad


def test_parse_fails_by_default(spark):
    lines = spark.createDataFrame([("f", 1, "a,1,x")], "file_name string, line_no long, line string")
    with pytest.raises(Exception, match="invalid reading line"):
        P.parse_readings(lines).select("sensor_id").collect()


def test_filters(spark):
    df = spark.createDataFrame(
        [(1, "sensor_1", 0, 100.0), (2, "sensor_10", 0, float("nan")), (3, "SENSOR_1", 0, float("-inf")),
         (4, "sensorX1", 0, None), (5, "sensor_2", 0, 99.9)], SCHEMA)
    assert seqs(R.filter_prefix(df, "sensor_1")) == [1, 2]
    assert seqs(R.filter_below(df)) == [3, 5]
    assert seqs(R.custom_filter(df)) == [5]
    assert seqs(R.custom_filter(df, lambda pdf: pdf["sensor_id"].str.endswith("1"))) == [1, 3, 4]
    recs = spark.createDataFrame([("t", 0, -3), ("t", 0, 4), ("t", 1, 7)], "topic string, kafka_partition int, kafka_offset long")
    assert sorted(r["value"] for r in R.filter_odd_tag(recs).collect()) == [-3, 7]


def test_partition_map_renders_like_the_jvm(spark, small_dir):
    from kelvin.jobs import readings_jobs as rj

    readings = spark.read.parquet(f"{small_dir}/readings.parquet")
    mapped = rj.partition_map(readings)
    want = {r["seq"]: r["t"] for r in readings.select("seq", F.col("temperature").cast("string").alias("t")).collect()}
    rows = mapped.collect()
    assert len(rows) == readings.count()
    assert all(r["task"] is not None for r in rows)
    assert all(r["temperature_text"] == want[r["seq"]] for r in rows)
    assert [rj.java_double_text(x) for x in (-0.0, 0.001, 1e7, 123456.75, 1e-4, float("-inf"))] == [
        "-0.0", "0.001", "1.0E7", "123456.75", "1.0E-4", "-Infinity"]


def test_connect_status(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    got = {r["seq"]: (r["status"], r["temperature"]) for r in R.connect_status(R.route_split(df)).collect()}
    assert got[4] == ("warning", 40.5) and got[3] == ("healthy", None) and len(got) == 9


def test_word_counts(spark):
    lines = spark.createDataFrame(
        [(1, "chat", "hello word"), (2, "chat", "hello su yi can"), (3, "notes", "hello china")],
        "line_id long, source string, line string",
    )
    counts = {r["word"]: r["count"] for r in Wd.file_word_count(lines).collect()}
    assert counts == {"hello": 3, "word": 1, "su": 1, "yi": 1, "can": 1, "china": 1}
    top = [(r["rank"], r["word"], r["count"]) for r in Wd.top_words(lines, 2).orderBy("rank").collect()]
    assert top == [(1, "hello", 3), (2, "can", 1)]
    by_source = {(r["source"], r["word"]): r["count"] for r in Wd.word_count_by_source(lines).collect()}
    assert by_source[("chat", "hello")] == 2 and by_source[("notes", "hello")] == 1
