"""Rising-temperature alerts, the combined alert feed and its daily counts.

The rising alert is a per-sensor state machine with a timer: a rise arms a
timer due ``timer_ms`` later unless one is armed, a fall cancels it, and a
timer fires when a later reading's event time reaches it (or at end of input).

A fall always leaves the machine disarmed, so the rows between two falls form
an independent segment that starts disarmed. Segments are numbered by a
running count of falls (a parallel scan, ``kelvin.operators.keyed``), and each
(sensor, segment) is folded on its own: a sensor with a huge share of the
readings is spread over many tasks, and no task holds more than one segment
at a time.

``rising_alert_as_written`` keeps two defects of the sample job: a sensor's first
reading is compared with 0.0, and a fall leaves the timer running. There a fall
no longer ends a segment; a reading does whose event time has reached every due
time that earlier readings can have set.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelvin.operators.keyed import KEY, jump_condition, with_previous
from kelvin.operators.readings import freezing_message
from kelvin.plans.segmented import (
    BUCKET,
    DEFAULT_ROWS_PER_BUCKET,
    Buckets,
    carry_from_earlier_buckets,
    earlier_buckets,
    in_bucket,
    plan_buckets,
    running_in_bucket,
    spread,
)

TIMER_MS = 1000
JUMP_THRESHOLD = 10.0
# The alert text of the sample job ("temperature keeps rising"), trailing space kept.
RISING_SUFFIX = " 温度连续上升 "

FIRED_SCHEMA = "sensor_id string, due_ms bigint"


def rising_message(sensor_id):
    return F.concat(sensor_id, F.lit(RISING_SUFFIX))


def _steps(readings: DataFrame, initial: float | None, rows_per_bucket: int, buckets: Buckets) -> DataFrame:
    """Readings with event time and temperature, each seq once, with rise/fall flags."""
    base = readings.where(F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull()).select(
        "seq", "sensor_id", "ts_ms", "temperature"
    )
    prev = with_previous(base, rows_per_bucket=rows_per_bucket, buckets=buckets, keep_bucket=True)
    p = F.col("previous")
    if initial is not None:
        p = F.coalesce(p, F.lit(float(initial)))
    t = F.col("temperature")
    comparable = p.isNotNull() & ~F.isnan(p) & ~F.isnan(t)
    return prev.select(
        "seq", "sensor_id", "ts_ms", BUCKET,
        (comparable & (t > p)).alias("rise"),
        (comparable & (t < p)).alias("fall"),
        (p == 0).alias("from_zero"),
    )


def _segments(steps: DataFrame, planned: int) -> DataFrame:
    """Add ``segment``: the number of falls before the row (a fall closes its segment)."""
    falls = F.col("fall").cast("long")
    numbered = _counted(steps, falls, planned)
    return numbered.select("seq", "sensor_id", "ts_ms", "rise", "fall", (F.col("_count") - falls).alias("segment"))


def _counted(rows: DataFrame, value: Column, planned: int) -> DataFrame:
    """Add ``_count``: the sum of ``value`` over the sensor's rows up to this one; ``rows`` are in buckets for ``planned`` rows."""
    joined = carry_from_earlier_buckets(
        rows, KEY, {"_sum": F.sum(value)}, {"_c_sum": F.sum("_sum").over(earlier_buckets(KEY))}, planned
    )
    return joined.withColumn(
        "_count", F.coalesce(F.col("_c_sum"), F.lit(0)) + F.sum(value).over(running_in_bucket(KEY, "seq"))
    ).drop("_c_sum")


def _segments_between_timers(steps: DataFrame, timer_ms: int, planned: int) -> DataFrame:
    """Add ``segment``: how many rows up to this one came when no timer can have been left running."""
    joined = carry_from_earlier_buckets(
        steps, KEY, {"_max": F.max("ts_ms")}, {"_c_max": F.max("_max").over(earlier_buckets(KEY))}, planned
    )
    earlier = F.greatest("_c_max", F.max("ts_ms").over(in_bucket(KEY, "seq").rowsBetween(Window.unboundedPreceding, -1)))
    idle = F.coalesce(F.col("ts_ms") - F.lit(timer_ms) >= earlier, F.lit(False)).cast("long")
    return _counted(joined.withColumn("_idle", idle), F.col("_idle"), planned).select(
        "seq", "sensor_id", "ts_ms", "rise", (F.col("fall") | F.col("from_zero")).alias("fall"), F.col("_count").alias("segment")
    )


def _fold_running_timers(timer_ms: int):
    """As ``_fold_segments``, for timers that a fall leaves running."""

    def fold(batches):
        key, flag, due = None, False, set()
        for pdf in batches:
            fired = []
            columns = (pdf[c].tolist() for c in ("sensor_id", "segment", "ts_ms", "rise", "fall"))
            for sensor, segment, ts, rise, fall in zip(*columns, strict=True):
                if key != (sensor, segment):
                    fired += [(key[0], d) for d in due]
                    key, flag, due = (sensor, segment), False, set()
                if due and min(due) <= ts:
                    fired += [(sensor, d) for d in due if d <= ts]
                    due, flag = {d for d in due if d > ts}, False
                if rise and not flag:
                    due.add(ts + timer_ms)
                    flag = True
                elif fall:
                    flag = False
            if fired:
                yield pd.DataFrame(fired, columns=["sensor_id", "due_ms"])
        if due:
            yield pd.DataFrame([(key[0], d) for d in due], columns=["sensor_id", "due_ms"])

    return fold


def _fold_segments(timer_ms: int):
    """A per-partition fold over rows sorted by (sensor, segment, seq); state crosses batches."""

    def fold(batches):
        key = None
        armed = False
        due = 0
        for pdf in batches:
            sid = pdf["sensor_id"].to_numpy()
            segment = pdf["segment"].to_numpy()
            ts = pdf["ts_ms"].to_numpy(dtype=np.int64)
            rise = pdf["rise"].to_numpy(dtype=bool)
            fall = pdf["fall"].to_numpy(dtype=bool)
            out_id, out_due = [], []
            for i in range(len(pdf)):
                k = (sid[i], segment[i])
                if k != key:
                    if armed:
                        out_id.append(key[0])
                        out_due.append(due)
                    key, armed = k, False
                if armed and due <= ts[i]:
                    out_id.append(sid[i])
                    out_due.append(due)
                    armed = False
                if rise[i] and not armed:
                    armed, due = True, int(ts[i]) + timer_ms
                elif fall[i]:
                    armed = False
            if out_id:
                yield pd.DataFrame({"sensor_id": out_id, "due_ms": pd.array(out_due, dtype="int64")})
        if armed:
            yield pd.DataFrame({"sensor_id": [key[0]], "due_ms": pd.array([due], dtype="int64")})

    return fold


def rising_alert(
    readings: DataFrame,
    timer_ms: int = TIMER_MS,
    initial: float | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """sensor_id, due_ms, message for every timer that fires, on event time ``ts_ms``.

    Per row in seq order: a due timer (due <= ts_ms) fires first; then a rise
    arms one unless armed, a fall cancels. A sensor's first reading only sets
    the previous value, unless ``initial`` gives it one to compare with.
    """
    buckets = buckets or plan_buckets(readings, "seq", rows_per_bucket)
    segments = _segments(_steps(readings, initial, rows_per_bucket, buckets), buckets.rows)
    return _fired(segments, _fold_segments(timer_ms), buckets.rows)


def rising_alert_as_written(
    readings: DataFrame, timer_ms: int = TIMER_MS, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """sensor_id, due_ms, message for every timer of the sample job, on event time ``ts_ms``.

    Per row in seq order: due timers fire and clear the sensor's flag; then a rise
    sets the flag and a timer unless the flag is set, while a fall, or a previous
    value of 0, clears the flag and leaves the timers running. A sensor's first
    reading is compared with 0.0. Timers left at end of input fire.
    """
    buckets = plan_buckets(readings, "seq", rows_per_bucket)
    segments = _segments_between_timers(_steps(readings, 0.0, rows_per_bucket, buckets), timer_ms, buckets.rows)
    return _fired(segments, _fold_running_timers(timer_ms), buckets.rows)


def _fired(segments: DataFrame, fold: Callable, rows: int) -> DataFrame:
    """Fold each segment on its own and describe the timers that fired; ``segments`` has about ``rows`` rows."""
    keys = ["sensor_id", "segment"]
    fired = (
        spread(segments, rows, *keys)
        .sortWithinPartitions(*keys, "seq")
        .select("sensor_id", "segment", "ts_ms", "rise", "fall")
        .mapInPandas(fold, schema=FIRED_SCHEMA)
    )
    return fired.select("sensor_id", "due_ms", rising_message(F.col("sensor_id")).alias("message"))


ALERT_COLUMNS = ["alert_type", "sensor_id", "seq", "event_ms", "temperature", "message"]


def alert_feed(readings: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Freezing, jump and rising alerts over the readings (each seq once) in one table.

    The seq buckets are planned once. Freezing and jump alerts come from one
    segmented frame (already one row per seq), so the freezing side needs no
    shuffle of its own.
    """
    buckets = plan_buckets(readings, "seq", rows_per_bucket)
    steps = with_previous(
        readings.where(F.col("temperature").isNotNull()).select("seq", "sensor_id", "ts_ms", "temperature"),
        rows_per_bucket=rows_per_bucket,
        buckets=buckets,
    )
    t = F.col("temperature")
    freezing = steps.where((t < F.lit(32.0)) & ~F.isnan(t)).select(
        F.lit("freezing").alias("alert_type"),
        "sensor_id",
        "seq",
        F.col("ts_ms").alias("event_ms"),
        "temperature",
        freezing_message(F.col("sensor_id")).alias("message"),
    )
    jumps = steps.where(jump_condition(F.col("previous"), t, JUMP_THRESHOLD)).select(
        F.lit("jump").alias("alert_type"),
        "sensor_id",
        "seq",
        F.col("ts_ms").alias("event_ms"),
        "temperature",
        F.lit(None).cast("string").alias("message"),
    )
    rising = rising_alert(readings, rows_per_bucket=rows_per_bucket, buckets=buckets).select(
        F.lit("rising").alias("alert_type"),
        "sensor_id",
        F.lit(None).cast("long").alias("seq"),
        F.col("due_ms").alias("event_ms"),
        F.lit(None).cast("double").alias("temperature"),
        "message",
    )
    return freezing.unionByName(jumps).unionByName(rising)


def alert_counts_daily(alerts: DataFrame) -> DataFrame:
    """Alerts per sensor, UTC day of event time and alert type."""
    day = F.to_date(F.timestamp_millis(F.col("event_ms"))).alias("day")
    return (
        alerts.where(F.col("event_ms").isNotNull())
        .groupBy("sensor_id", day, "alert_type")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
