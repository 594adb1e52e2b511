"""Tables that streams update in place, and what is built on them."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from functools import partial

import pyarrow as pa
import pytest

from kelvin import schemas
from kelvin.streaming import fanout
from kelvin.streaming import jobs as J
from kelvin.streaming.keyed_table import KeyedTable
from tests.test_streaming import bus_file, run_in_two_parts

NAN, INF = float("nan"), float("inf")


def words(table) -> dict[str, int]:
    return dict(map(tuple, table.collect()))


def test_a_step_that_runs_again_starts_from_the_same_rows(spark, tmp_path):
    def table():
        return KeyedTable(spark, str(tmp_path / "table"), "word string, count long", ["word"], parts=3)

    def rows(**counts):
        return spark.createDataFrame(list(counts.items()), "word string, count long")

    assert table().latest().count() == 0
    table().upsert(0, rows(a=1, b=1, c=1, d=1))
    table().upsert(1, rows(a=2, e=1))
    after_one = {"a": 2, "b": 1, "c": 1, "d": 1, "e": 1}
    assert words(table().latest()) == after_one
    # The same step again, now with other rows, as if the first try had been cut off.
    table().upsert(1, rows(b=5))
    assert words(table().latest()) == {"a": 1, "b": 5, "c": 1, "d": 1}
    table().upsert(1, rows(a=2, e=1))
    table().upsert(2, rows().limit(0))
    assert words(table().before(3)) == after_one


def test_the_table_of_totals_does_not_grow_with_the_steps(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), "word string, count long", ["word"], parts=2)
    for step in range(6):
        table.upsert(step, spark.range(50).selectExpr("cast(id as string) word", f"{step}L count"))
    files = [f for _, _, names in os.walk(tmp_path / "table" / "rows") for f in names if f.endswith(".parquet")]
    assert len(files) == 4
    assert set(words(table.latest()).values()) == {5}


def test_a_frequent_word_is_counted_in_runs(spark, tmp_path):
    rng = random.Random(5)
    lines = [" ".join(rng.choice(["the", "the", "the", "a", "cat", "The"]) for _ in range(rng.randrange(9))) for _ in range(60)]
    files = [
        pa.table({"line_id": pa.array(range(at, at + 15), pa.int64()), "source": ["chat"] * 15, "line": lines[at:at + 15]})
        for at in range(0, 60, 15)
    ]
    job = partial(J.stream_word_count, rows_per_bucket=7)
    out, ckpt = run_in_two_parts(spark, tmp_path, files, schemas.TEXT_LINES, job)
    seen, want = Counter(), []
    for line_id, line in enumerate(lines):
        for pos, word in enumerate(line.split(), 1):
            seen[word] += 1
            want.append((line_id, pos, word, seen[word]))
    assert sorted(map(tuple, J.read_batches(spark, out, "counts").collect())) == want
    assert words(KeyedTable(spark, f"{ckpt}/totals", "word string, count long", ["word"]).latest()) == seen


def bus_files():
    # Made up: a's last reading can't go into a numeric column, b's is read late but stored early.
    return [
        bus_file([(0, "a, 1, 1.5"), (1, "b, 1, 2.0"), (2, "a, 2"), (3, "c, 3, -Infinity")]),
        bus_file([(9, "b, 9, 1.0E7"), (10, "a, 9, NaN")]),
        bus_file([(5, "b, 5, 5.0"), (6, None)]),
    ]


DELIVERED = [
    ("hash", "a", "NaN"), ("hash", "b", "1.0E7"), ("hash", "c", "-Infinity"), ("table", "a", "1.5"), ("table", "b", "1.0E7"),
    ("topic", "0:0", "SensorReading(a,1,1.5)"), ("topic", "0:1", "SensorReading(b,1,2.0)"), ("topic", "0:10", "SensorReading(a,9,NaN)"),
    ("topic", "0:3", "SensorReading(c,3,-Infinity)"), ("topic", "0:5", "SensorReading(b,5,5.0)"), ("topic", "0:9", "SensorReading(b,9,1.0E7)"),
]


@pytest.mark.parametrize("stopped_before", [None, "topic", "table", "hash"])
def test_fanout_stopped_between_targets(spark, tmp_path, stopped_before):
    stops = [stopped_before] if stopped_before else []

    def job(stream, out, checkpoint):
        def stopping(name, deliver):
            def run(readings, batch_id):
                if name in stops:
                    stops.remove(name)
                    raise ConnectionError("stopped for the test")
                deliver(readings, batch_id)
            return run

        targets = {name: stopping(name, deliver) for name, deliver in fanout.folder_targets(spark, out).items()}
        query = fanout.readings_fanout_stream(stream, out, checkpoint, targets)
        if stops:
            with pytest.raises(Exception, match="stopped for the test"):
                query.awaitTermination()
            query = fanout.readings_fanout_stream(stream, out, checkpoint, targets)
        return query

    out, _ = run_in_two_parts(spark, tmp_path, bus_files(), schemas.TOPIC_RECORDS, job)
    assert sorted(map(tuple, fanout.delivered(spark, out).collect())) == DELIVERED
    rejects = J.read_batches(spark, out, "rejects").select("kafka_offset", "reason").collect()
    assert sorted(r["kafka_offset"] for r in rejects) == [2, 6]


def test_windows_of_whole_files_name_the_line(spark, tmp_path):
    base = datetime(2026, 3, 2, tzinfo=timezone.utc)

    def file(name: str, minute: int, content: str) -> pa.Table:
        return pa.table({"file_name": [name], "content": [content],
                         "landed_at": pa.array([base + timedelta(minutes=minute)], pa.timestamp("us", tz="UTC"))})

    first = file("1.csv", 0, "id, timestamp, temperature\na, 100, 20.0\r\n\na, 101, 19.0\na, 102, 19.0\n")
    files = [
        first, file("2.csv", 1, ""), file("3.csv", 2, "a, 109, 19.0\nb, 300, NaN"), first,
        # The first line comes too late for its window; the second is lower, and in the same window as b's before.
        file("4.csv", 3, f"a, 105, 1.0\nb, 301, 7.5\n\n{'c, 1'}\nc, {2**62}, 1.0\n"),
    ]
    out, ckpt = run_in_two_parts(spark, tmp_path, files, schemas.LANDING_FILES, J.window_min_text_landing)
    J.flush_open_windows(spark, out, ckpt)
    got = sorted(map(tuple, J.read_batches(spark, out, "windows").collect()))
    assert got == [("a", 100_000, 110_000, 19.0, "1.csv", 4), ("b", 300_000, 310_000, 7.5, "4.csv", 2)]
    rejects = J.read_batches(spark, out, "rejects").select("file_name", "line_no").collect()
    assert sorted(map(tuple, rejects)) == [("1.csv", 1), ("1.csv", 3), ("4.csv", 3), ("4.csv", 4), ("4.csv", 5)]
