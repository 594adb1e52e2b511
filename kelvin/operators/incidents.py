"""Alerts that follow one another closely, gathered into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvin.plans.segmented import BUCKET, DEFAULT_ROWS_PER_BUCKET, keyed_segments, plan_buckets, spread

GAP_MS = 600_000


def alert_incidents(alerts: DataFrame, gap_ms: int = GAP_MS, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per incident: a sensor's alerts of one type, each at most ``gap_ms`` after the one before.

    The alerts are cut into buckets of event time, so a sensor with very many is spread
    over tasks: each bucket gathers its own incidents, and then those of a sensor that
    follow closely across buckets are joined. A sensor has few of them by then, since
    within a bucket they lie more than the gap apart. Alerts without an event time
    belong to none. ``alerts`` is read several times, so give a stored table.
    """
    keys = ["sensor_id", "alert_type"]
    buckets = plan_buckets(alerts, "event_ms", rows_per_bucket)
    rows = keyed_segments(alerts.select(*keys, "event_ms", "temperature"), keys, "event_ms", dedup=False, buckets=buckets)
    single = rows.select(
        *keys, BUCKET, F.col("event_ms").alias("start_ms"), F.col("event_ms").alias("end_ms"), F.lit(1).alias("alerts"),
        F.col("temperature").alias("min_temperature"), F.col("temperature").alias("max_temperature"),
    )
    return _joined(spread(_joined(single, [*keys, BUCKET], gap_ms), buckets.rows, *keys), keys, gap_ms)


def _joined(incidents: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Join the incidents of a key that begin at most ``gap_ms`` after the end of the one before."""
    in_order = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    # A distance beyond 64 bits is null, and longer than any gap.
    follows = F.coalesce(F.try_subtract("start_ms", F.lag("end_ms").over(in_order)) <= gap_ms, F.lit(False))
    begun = incidents.withColumn("_begin", F.when(~follows, F.col("start_ms")))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return begun.withColumn("start_ms", F.max("_begin").over(so_far)).groupBy(*keys, "start_ms").agg(
        F.max("end_ms").alias("end_ms"), F.sum("alerts").alias("alerts"),
        F.min("min_temperature").alias("min_temperature"), F.max("max_temperature").alias("max_temperature"),
    )
