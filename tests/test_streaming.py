"""Streams equal their batch definitions, also when stopped and restarted between files."""

from __future__ import annotations

import os
import timeit
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import pyarrow.parquet as pq

from kelvin import schemas
from kelvin.operators import lateness as L
from kelvin.streaming import jobs as J
from kelvin.streaming.sources import landed_table_stream


def land(folder: str, tables: list[pa.Table], start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, t in enumerate(tables, start=start):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(t, path)
        os.utime(path, (1_000_000_000 + i, 1_000_000_000 + i))


def run_in_two_parts(spark, tmp_path, tables, schema, start_job):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    half = len(tables) // 2
    for lo, hi in ((0, half), (half, len(tables))):
        land(landing, tables[lo:hi], lo)
        queries = start_job(landed_table_stream(spark, landing, schema, 2), out, ckpt)
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()
    return out, ckpt


def line_files():
    # Made-up landed files: sensor a jumps, b has a bad line, one file lands late.
    base = datetime(2026, 3, 2, tzinfo=timezone.utc)
    files = [
        ("gw/1.csv", 0, ["a, 100, 20.0", "b, 100, 30.0", "a, 101, 35.5"]),
        ("gw/2.csv", 5, ["b, 102, n/a", "b, 103, 41.0", "a, 104, 20.0"]),
        ("gw/3.csv", 9, ["a, 130, 5.0", "", "b, 105, 29.0"]),
        ("gw/0.csv", 20, ["a, 20, 50.0", "b, 200, 1.0"]),
    ]
    tables = []
    for name, minutes, lines in files:
        tables.append(pa.table({
            "file_name": [name] * len(lines),
            "line_no": pa.array(range(1, len(lines) + 1), pa.int64()),
            "line": lines,
            "landed_at": pa.array([base + timedelta(minutes=minutes)] * len(lines), pa.timestamp("us", tz="UTC")),
        }))
    return tables


def test_jump_alert_stream_restart(spark, tmp_path):
    out, _ = run_in_two_parts(spark, tmp_path, line_files(), schemas.READING_LINES, J.jump_alert_stream)
    got = sorted((r["file_name"], r["line_no"], r["previous"], r["temperature"])
                 for r in spark.read.parquet(f"{out}/alerts").collect())
    assert got == [("gw/0.csv", 1, 5.0, 50.0), ("gw/0.csv", 2, 29.0, 1.0), ("gw/1.csv", 3, 20.0, 35.5),
                   ("gw/2.csv", 2, 30.0, 41.0), ("gw/2.csv", 3, 35.5, 20.0), ("gw/3.csv", 1, 20.0, 5.0),
                   ("gw/3.csv", 3, 41.0, 29.0)]
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert sorted((r["file_name"], r["reason"]) for r in rejects) == [
        ("gw/2.csv", "bad_temperature"), ("gw/3.csv", "too_few_fields")]


@pytest.mark.parametrize("again", [0, 3])
def test_a_file_that_lands_again_counts_once(spark, tmp_path, again):
    """Both in the step that first reads it, and after a restart."""
    files = line_files()
    files.insert(again, files[0])
    jobs = {"lines": J.line_stream, "freezing": J.freezing_alert_stream, "jumps": J.jump_alert_stream, "windows": J.window_min_stream}
    outs = {}
    for name, job in jobs.items():
        (tmp_path / name).mkdir()
        outs[name], ckpt = run_in_two_parts(spark, tmp_path / name, files, schemas.READING_LINES, job)
    J.flush_open_windows(spark, outs["windows"], ckpt)
    assert spark.read.parquet(f"{outs['lines']}/lines").count() == 11
    assert J.read_batches(spark, outs["freezing"], "main").count() == 9
    assert spark.read.parquet(f"{outs['jumps']}/alerts").count() == 7
    assert J.read_batches(spark, outs["windows"], "windows").count() == 4


def bus_file(messages: list[tuple[int, str]]) -> pa.Table:
    """Messages of one partition: minute at which each was stored, and its value; the offset is the minute."""
    base = datetime(2026, 3, 2, tzinfo=timezone.utc)
    return pa.table({
        "topic": ["sensor-raw"] * len(messages), "kafka_partition": pa.array([0] * len(messages), pa.int32()),
        "kafka_offset": pa.array([m for m, _ in messages], pa.int64()), "msg_key": pa.array([None] * len(messages), pa.string()),
        "value": [v for _, v in messages],
        "kafka_ts": pa.array([base + timedelta(minutes=m) for m, _ in messages], pa.timestamp("us", tz="UTC")),
    })


def test_a_rising_sensor_that_goes_silent_alerts(spark, tmp_path):
    start = 1772409600  # 2026-03-02 00:00 UTC
    files = [
        # Made up: a rises and goes silent, b rises and falls, c rises just before the end.
        bus_file([(0, f"a, {start}, 1.0"), (1, f"a, {start + 60}, 2.0"), (2, f"b, {start + 120}, 1.0"), (3, f"b, {start + 120}, 2.0")]),
        bus_file([(4, f"b, {start + 120}, 1.5"), (5, f"c, {start + 300}, 7.0")]),
        bus_file([(30, f"b, {start + 1800}, 1.5")]),
        # The topic has moved on, so a's timer has fired; a's next rise sets another.
        bus_file([(31, f"c, {start + 1860}, 8.0"), (32, f"a, {start + 1920}, 3.0")]),
    ]
    out, _ = run_in_two_parts(spark, tmp_path, files, schemas.TOPIC_RECORDS, J.rising_alert_stream)
    got = sorted((r["sensor_id"], r["due_ms"]) for r in spark.read.parquet(f"{out}/alerts").collect())
    assert got == [("a", (start + 61) * 1000)]


def test_window_min_stream_drops_late_lines(spark, tmp_path):
    out, ckpt = run_in_two_parts(spark, tmp_path, line_files(), schemas.READING_LINES, J.window_min_stream)
    J.flush_open_windows(spark, out, ckpt)
    got = sorted((r["sensor_id"], r["window_start_ms"], r["min_temperature"])
                 for r in J.read_batches(spark, out, "windows").collect())
    # Event time is ts * 1000 ms; the watermark trails the largest earlier time by 60 s, so the
    # late file's reading at 20 s is dropped (its window ended before 130 s - 60 s), while b's
    # reading at 105 s, arriving after 130 s, still counts.
    assert got == [("a", 100000, 20.0), ("a", 130000, 5.0), ("b", 100000, 29.0), ("b", 200000, 1.0)]


def one_line_file(name: str, line: str) -> pa.Table:
    return pa.table({
        "file_name": [name], "line_no": pa.array([1], pa.int64()), "line": [line],
        "landed_at": pa.array([datetime(2026, 3, 3, tzinfo=timezone.utc)], pa.timestamp("us", tz="UTC")),
    })


def test_window_min_stream_quarantines_times_too_large_for_milliseconds(spark, tmp_path):
    # Made up for the test: the largest 64-bit number of seconds.
    files = [one_line_file("gw/a.csv", f"a, {2**63 - 1}, 1.0"), one_line_file("gw/b.csv", "a, 100, 2.0")]
    out, ckpt = run_in_two_parts(spark, tmp_path, files, schemas.READING_LINES, J.window_min_stream)
    J.flush_open_windows(spark, out, ckpt)
    assert [r["min_temperature"] for r in J.read_batches(spark, out, "windows").collect()] == [2.0]
    assert [(r["file_name"], r["reason"]) for r in J.read_batches(spark, out, "rejects").collect()] == [
        ("gw/a.csv", "bad_timestamp")]


def test_search_index_stream_overwrites_a_relanded_line(spark, tmp_path):
    files = [*line_files(), line_files()[0]]
    out, _ = run_in_two_parts(spark, tmp_path, files, schemas.READING_LINES, J.search_index_stream)
    docs = {r["doc_id"]: (r["senor_id"], r["temperature"], r["timestamp"]) for r in J.indexed_documents(spark, out).collect()}
    assert len(docs) == J.indexed_documents(spark, out).count() == 9
    assert docs["gw/1.csv:3"] == ("a", "35.5", "101")


def test_late_audit_stream_fails_on_a_reading_it_never_saw(spark, tmp_path):
    def reading(seq):
        return pa.table({
            "seq": pa.array([seq], pa.int64()), "sensor_id": ["s"], "ts_ms": pa.array([seq], pa.int64()),
            "temperature": [1.0], "received_at": pa.array([None], pa.timestamp("us", tz="UTC")),
        })

    with pytest.raises(Exception, match="reading 3 arrived after later ones"):
        run_in_two_parts(spark, tmp_path, [reading(s) for s in (2, 5, 5, 3)], schemas.READINGS, J.late_audit_stream)


def test_idle_sensors_leave_the_state(spark, tmp_path):
    base = datetime(2026, 3, 2, tzinfo=timezone.utc)

    def readings(rows):
        return pa.Table.from_pylist(
            [{"seq": s, "sensor_id": k, "ts_ms": None, "temperature": t, "received_at": base + timedelta(minutes=m)} for s, k, m, t in rows],
            schema=pa.schema([("seq", pa.int64()), ("sensor_id", pa.string()), ("ts_ms", pa.int64()),
                              ("temperature", pa.float64()), ("received_at", pa.timestamp("us", tz="UTC"))]),
        )

    nan = float("nan")
    files = [
        readings([(1, "a", 0, 1.0), (2, "b", 0, 1.0), (3, "c", 0, 1.0), (4, "d", 0, 1.0)]),
        # a jumps in time, b exactly at the limit; a null doesn't keep c alive, a NaN does keep d.
        readings([(5, "a", 9, 20.0), (5, "a", 9, 20.0), (6, "c", 9, None), (7, "d", 9, nan), (8, "b", 10, 20.0), (9, "c", 12, 20.0), (10, "d", 12, 20.0)]),
        readings([(11, "d", 13, 40.0)]),
        readings([(12, "x", 60, 1.0)]),
    ]
    out, ckpt = run_in_two_parts(spark, tmp_path, files, schemas.READINGS, J.jump_alert_ttl)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/alerts").collect())
    assert got == [(5, "a", 1.0, 20.0), (11, "d", 20.0, 40.0)]
    left = spark.read.format("statestore").load(ckpt).select("key.sensor_id").collect()
    assert [r["sensor_id"] for r in left] == ["x"]


@pytest.mark.parametrize("rows_per_file", [1, 9, 25])
def test_late_audit_stream_equals_batch(spark, tmp_path, rows_per_file):
    rows = [(i * 2, "s" if i % 3 else "t", 1000 * (i % 7) + 10 * i, float(i)) for i in range(60)]
    rows.append(rows[10])  # a redelivered reading in a later step
    table = pa.Table.from_pylist(
        [{"seq": s, "sensor_id": k, "ts_ms": ts, "temperature": t, "received_at": None} for s, k, ts, t in rows],
        schema=pa.schema([("seq", pa.int64()), ("sensor_id", pa.string()), ("ts_ms", pa.int64()),
                          ("temperature", pa.float64()), ("received_at", pa.timestamp("us", tz="UTC"))]),
    )
    chunks = [table.slice(i, rows_per_file) for i in range(0, table.num_rows, rows_per_file)]
    out, _ = run_in_two_parts(spark, tmp_path, chunks, schemas.READINGS, J.late_audit_stream)
    got = sorted(tuple(r) for r in J.read_batches(spark, out, "audited").select(L.AUDIT_COLUMNS).collect())
    want = sorted(tuple(r) for r in L.lateness_bounded(
        spark.createDataFrame(rows, "seq long, sensor_id string, ts_ms long, temperature double")).collect())
    assert got == want


def test_word_count_stream_running_counts(spark, tmp_path):
    lines = ["hello world", "hello\thello", "", "world  hello"]
    tables = [pa.table({"line_id": pa.array([i], pa.int64()), "source": ["chat"], "line": [ln]})
              for i, ln in enumerate(lines)]
    out, _ = run_in_two_parts(spark, tmp_path, tables, schemas.TEXT_LINES, J.stream_word_count)
    got = sorted(tuple(r) for r in J.read_batches(spark, out, "counts").collect())
    assert got == [(0, 1, "hello", 1), (0, 2, "world", 1), (1, 1, "hello", 2), (1, 2, "hello", 3),
                   (3, 1, "world", 2), (3, 2, "hello", 4)]


def test_text_landing_keeps_lines_as_written(spark, tmp_path):
    landing = tmp_path / "text"
    landing.mkdir()
    # Made-up landed files: one with CRLF endings and a blank line, one without a final newline.
    (landing / "a.csv").write_bytes(b"s1, 1, 2.5\r\n\r\ns2, 2, 3.0\r\n")
    (landing / "b.csv").write_bytes(b"\xef\xbb\xbfs3, 3, 1.0\ns4,4,n/a")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    from kelvin.streaming.sources import landed_text_stream

    J.line_stream(landed_text_stream(spark, str(landing), 1), out, ckpt).awaitTermination()
    got = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["value"])
                 for r in spark.read.parquet(f"{out}/lines").collect())
    assert got == [("a.csv", 1, "s1, 1, 2.5\r"), ("a.csv", 2, "\r"), ("a.csv", 3, "s2, 2, 3.0\r"),
                   ("b.csv", 1, "﻿s3, 3, 1.0"), ("b.csv", 2, "s4,4,n/a")]


def test_batch_carry_reads_the_latest_earlier_batch(spark, tmp_path):
    from kelvin.streaming.carry import BatchCarry

    carry = BatchCarry(spark, str(tmp_path / "carry"))
    assert carry.before(0, "none") == "none"
    carry.store(0, {"max": 5})
    carry.store(0, {"max": 5})  # a retried batch stores the same value again
    carry.store(3, {"max": 9})
    assert carry.before(1) == {"max": 5}
    assert carry.before(3) == {"max": 5}
    assert carry.before(4) == {"max": 9}
    assert carry.latest() == {"max": 9}


def test_jump_alert_stream_remembers_each_line_in_one_query_only(spark, tmp_path):
    texts = ["a, 1, 20.0", "a, 2, 40.0", "bad", "worse", "a"]  # made up for the test
    landed = pa.table({
        "file_name": ["f"] * 5, "line_no": range(1, 6), "line": texts,
        "landed_at": pa.array([datetime(2026, 3, 2, tzinfo=timezone.utc)] * 5, pa.timestamp("us", tz="UTC")),
    })
    land(str(tmp_path / "landing"), [landed], 0)
    stream = landed_table_stream(spark, str(tmp_path / "landing"), schemas.READING_LINES)
    queries = J.jump_alert_stream(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    for q in queries:
        q.awaitTermination()
    remembered = [max(op["numRowsTotal"] for p in q.recentProgress for op in p["stateOperators"] if "dedup" in op["operatorName"].lower()) for q in queries]
    assert remembered == [2, 3]


class FreshState:
    """Stands in for a sensor's state before its first reading."""

    exists = hasTimedOut = False

    def update(self, value):
        self.value = value

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, ms):
        pass


def test_jump_alert_ttl_is_faster_than_a_loop_over_the_readings():
    n = 400_000
    rows = pd.DataFrame({"seq": np.arange(n), "temperature": np.arange(n) % 12.0, "received_us": np.arange(n) * 1000})

    def loop():
        previous, found = 0.0, 0
        for _, t, _ in zip(*(rows[c].tolist() for c in rows), strict=True):
            if abs(t - previous) > 10:
                found += 1
            previous = t
        return found

    def fold():
        return sum(len(x) for x in J._jump_with_expiry(10.0, 600_000)(("a",), iter([rows]), FreshState()))

    def least_seconds(run):
        return min(timeit.repeat(run, number=1, repeat=3))

    assert fold() == loop() == n // 12
    assert least_seconds(fold) < least_seconds(loop)
