"""Tumbling event-time windows per sensor, with and without dropping late readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelvin.operators.lateness import PERIODIC_DELAY_MS
from kelvin.plans.segmented import DEFAULT_ROWS_PER_BUCKET, exclusive_prefix_max, spread

WINDOW_MS = 10_000
WINDOW_COLUMNS = ["sensor_id", "window_start_ms", "window_end_ms", "min_temperature"]


def window_start(event_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned half-open window [start, start + size) holding ``event_ms``."""
    return event_ms - F.pmod(event_ms, F.lit(size_ms))


def tumbling_min(
    readings: DataFrame, size_ms: int = WINDOW_MS, ts_col: str = "ts_ms", key: str = "sensor_id"
) -> DataFrame:
    """Lowest temperature per sensor and window; NaN only when every value is NaN.

    Copies can't change a minimum, so no dedup (and no extra shuffle) is needed;
    the aggregate combines map side before its one exchange.
    """
    start = window_start(F.col(ts_col), size_ms)
    return (
        readings.where(F.col(ts_col).isNotNull() & F.col("temperature").isNotNull())
        .groupBy(F.col(key).alias("sensor_id"), start.alias("window_start_ms"))
        .agg(F.min("temperature").alias("min_temperature"))
        .select(
            "sensor_id",
            "window_start_ms",
            (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
            "min_temperature",
        )
    )


def tumbling_summary(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per sensor and window: readings (each seq once), min, max and mean temperature.

    NaN and null temperatures are left out. One exchange on (sensor, window) serves both the dedup by seq and
    the aggregate, over more tasks the more readings there are.
    """
    start = window_start(F.col("ts_ms"), size_ms)
    t = F.col("temperature")
    base = readings.where(F.col("ts_ms").isNotNull() & t.isNotNull() & ~F.isnan(t)).select(
        "sensor_id", start.alias("window_start_ms"), "seq", "temperature"
    )
    keys = ["sensor_id", "window_start_ms"]
    once = (
        spread(base, readings.count(), *keys)
        .groupBy(*keys, "seq")
        .agg(F.first("temperature").alias("temperature"))
    )
    agg = once.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
    )
    return agg.select(
        "sensor_id",
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        "readings",
        "min_temperature",
        "max_temperature",
        "mean_temperature",
    )


def with_window_watermark(
    readings: DataFrame,
    size_ms: int = WINDOW_MS,
    delay_ms: int = PERIODIC_DELAY_MS,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    order_col: str = "seq",
    ts_col: str = "ts_ms",
) -> DataFrame:
    """Each reading (one per order value, with an event time) plus its window and watermark.

    ``dropped`` is true when the window's end minus 1 ms is at or below the
    watermark the earlier readings left, so the window had already fired.
    """
    timed = readings.where(F.col(ts_col).isNotNull())
    out = exclusive_prefix_max(timed, order_col, {"_max": F.col(ts_col)}, rows_per_bucket)
    start = window_start(F.col(ts_col), size_ms)
    wm = F.col("_max") - F.lit(delay_ms)
    return (
        out.withColumn("window_start_ms", start)
        .withColumn("watermark_ms", wm)
        .withColumn(
            "dropped",
            F.coalesce(F.col("window_start_ms") + F.lit(size_ms - 1) <= F.col("watermark_ms"), F.lit(False)),
        )
        .drop("_max")
    )


def tumbling_min_drop_late(
    readings: DataFrame,
    size_ms: int = WINDOW_MS,
    delay_ms: int = PERIODIC_DELAY_MS,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``tumbling_min`` over the readings whose window was still open when they arrived."""
    kept = with_window_watermark(
        readings.select("seq", "sensor_id", "ts_ms", "temperature"), size_ms, delay_ms, rows_per_bucket
    ).where(~F.col("dropped"))
    return tumbling_min(kept, size_ms)


def window_min_late_rows(
    readings: DataFrame,
    size_ms: int = WINDOW_MS,
    delay_ms: int = PERIODIC_DELAY_MS,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """The readings a window without allowed lateness drops, with their window and watermark."""
    marked = with_window_watermark(
        readings.select("seq", "sensor_id", "ts_ms", "temperature"), size_ms, delay_ms, rows_per_bucket
    )
    return marked.where(F.col("dropped")).select(
        "seq", "sensor_id", "ts_ms", "temperature", "window_start_ms", "watermark_ms"
    )


def window_min_corrections(
    readings: DataFrame,
    size_ms: int = WINDOW_MS,
    delay_ms: int = PERIODIC_DELAY_MS,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Windows whose minimum changes once the readings dropped as late are counted too.

    published_min is what ``tumbling_min_drop_late`` gives, null where it lacks the
    window; corrected_min is what ``tumbling_min`` gives. Both come from one pass.
    """
    marked = with_window_watermark(
        readings.select("seq", "sensor_id", "ts_ms", "temperature"), size_ms, delay_ms, rows_per_bucket
    )
    both = marked.where(F.col("temperature").isNotNull()).groupBy("sensor_id", "window_start_ms").agg(
        F.min(F.when(~F.col("dropped"), F.col("temperature"))).alias("published_min"),
        F.min("temperature").alias("corrected_min"),
    )
    return both.where("published_min IS NULL OR corrected_min < published_min").select(
        "sensor_id", "window_start_ms", (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        "published_min", "corrected_min",
    )


def sensor_silences(readings: DataFrame, bound_ms: int = 3_600_000) -> DataFrame:
    """Times for which a sensor sent nothing: sensor_id, silent_from_ms, resumed_ms.

    A silence is longer than ``bound_ms``; resumed_ms is null if the sensor hasn't
    reported again by the newest event time of all sensors. Two times within one slot
    of ``bound_ms`` are never that far apart, so only each slot's first and last time
    are compared: a busy sensor leaves as few rows as a quiet one.
    """
    timed = readings.where(F.col("ts_ms").isNotNull())
    slots = timed.groupBy("sensor_id", window_start(F.col("ts_ms"), bound_ms).alias("slot")).agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
    )
    newest = timed.agg(F.max("ts_ms")).first()[0]
    resumed = F.lead("first_ms").over(Window.partitionBy("sensor_id").orderBy("slot"))
    until = F.coalesce("resumed_ms", F.lit(newest).cast("long"))
    return (
        slots.withColumn("resumed_ms", resumed)
        .where(until - F.col("last_ms") > bound_ms)
        .select("sensor_id", F.col("last_ms").alias("silent_from_ms"), "resumed_ms")
    )
