"""Lateness audits: which readings a watermark policy would treat as late.

A watermark is the largest event time among *earlier arrivals across all
sensors*, minus a delay. Each policy below gives every reading the watermark
left by the readings before it (in seq order) and flags it late when its event
time is at or below that watermark. The prefix maximum runs bucket by bucket
(``kelvin.plans.segmented``), never as one global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvin.plans.segmented import DEFAULT_ROWS_PER_BUCKET, exclusive_prefix_max

BOUNDED_DELAY_MS = 1000
PERIODIC_DELAY_MS = 60000
ASCENDING_DELAY_MS = 1
PUNCTUATED_DELAY_MS = 60000
MARKER_SENSOR = "sensor_1"

AUDIT_COLUMNS = ["seq", "sensor_id", "ts_ms", "watermark_ms", "is_late"]


def late_flag(ts: Column, watermark: Column) -> Column:
    """At or below the watermark; never late while there is no watermark."""
    return F.coalesce(ts <= watermark, F.lit(False))


def _audited(readings: DataFrame, maxima: dict[str, Column], rows_per_bucket: int) -> DataFrame:
    timed = readings.where(F.col("ts_ms").isNotNull())
    return exclusive_prefix_max(timed, "seq", maxima, rows_per_bucket)


def lateness_audit(
    readings: DataFrame,
    delay_ms: int = BOUNDED_DELAY_MS,
    marker: str | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """seq, sensor_id, ts_ms, watermark_ms, is_late for each reading with an event time.

    With ``marker``, only that sensor's readings advance the watermark
    (a punctuated watermark); otherwise every reading does.
    """
    ts = F.col("ts_ms")
    advance = ts if marker is None else F.when(F.col("sensor_id") == F.lit(marker), ts)
    out = _audited(readings.select("seq", "sensor_id", "ts_ms"), {"_max": advance}, rows_per_bucket)
    wm = F.col("_max") - F.lit(delay_ms)
    return out.select(
        "seq", "sensor_id", "ts_ms", wm.alias("watermark_ms"), late_flag(ts, wm).alias("is_late")
    )


def lateness_bounded(readings: DataFrame, delay_ms: int = BOUNDED_DELAY_MS, **kw) -> DataFrame:
    """Largest earlier event time minus a 1 s out-of-order bound."""
    return lateness_audit(readings, delay_ms, **kw)


def lateness_periodic(readings: DataFrame, delay_ms: int = PERIODIC_DELAY_MS, **kw) -> DataFrame:
    """The periodic assigner's policy, largest minus 60 s, starting with no watermark."""
    return lateness_audit(readings, delay_ms, **kw)


def lateness_ascending(readings: DataFrame, **kw) -> DataFrame:
    """Ascending timestamps: any step back from the newest earlier event time is late."""
    return lateness_audit(readings, ASCENDING_DELAY_MS, **kw)


def lateness_punctuated(
    readings: DataFrame, marker: str = MARKER_SENSOR, delay_ms: int = PUNCTUATED_DELAY_MS, **kw
) -> DataFrame:
    """Only the marker sensor's readings advance the watermark, to their time minus 60 s."""
    return lateness_audit(readings, delay_ms, marker=marker, **kw)


def lateness_summary(
    readings: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per policy and arrival hour (UTC): audited readings and how many of them are late.

    All four policies come from one scan: three share the plain maximum, the
    punctuated one has its own.
    """
    ts = F.col("ts_ms")
    audited = _audited(
        readings.select("seq", "sensor_id", "ts_ms", "received_at"),
        {"_max": ts, "_marker_max": F.when(F.col("sensor_id") == F.lit(MARKER_SENSOR), ts)},
        rows_per_bucket,
    )
    policies = [
        ("bounded", F.col("_max") - BOUNDED_DELAY_MS),
        ("periodic", F.col("_max") - PERIODIC_DELAY_MS),
        ("ascending", F.col("_max") - ASCENDING_DELAY_MS),
        ("punctuated", F.col("_marker_max") - PUNCTUATED_DELAY_MS),
    ]
    hour = F.date_trunc("hour", F.col("received_at")).alias("hour_start")
    per_hour = audited.groupBy(hour).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.sum(late_flag(ts, wm).cast("long")).alias(name) for name, wm in policies],
    )
    stacked = F.expr(
        "stack(4, 'bounded', bounded, 'periodic', periodic, 'ascending', ascending, "
        "'punctuated', punctuated) AS (policy, late)"
    )
    return per_hour.select("hour_start", "readings", stacked).select(
        "policy", "hour_start", "readings", "late"
    )
