"""Row-wise operators over readings: projections, filters, routing, rendering, event time.

All are built-in Column expressions (no Python per row), so Catalyst pushes the
filters into the Parquet scan and prunes unused columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvin.functions.parsing import render_reading

HIGH = "high"
LOW = "low"


def project(readings: DataFrame) -> DataFrame:
    """Keep only sensor id and temperature."""
    return readings.select("sensor_id", "temperature")


def filter_below(readings: DataFrame, limit: float = 100.0, column: str = "temperature") -> DataFrame:
    """Rows whose value is strictly below ``limit``; null and NaN are dropped."""
    t = F.col(column)
    return readings.where((t < F.lit(limit)) & ~F.isnan(t))


def filter_prefix(readings: DataFrame, prefix: str = "sensor_1", column: str = "sensor_id") -> DataFrame:
    """Rows whose id starts with ``prefix``, literally and case-sensitively (no wildcards)."""
    return readings.where(F.col(column).startswith(prefix))


def default_custom_predicate() -> Column:
    """The sample filter: sensor ids starting with ``sensor_2``."""
    return F.col("sensor_id").startswith("sensor_2")


def custom_filter(
    readings: DataFrame,
    predicate: Column | Callable[[pd.DataFrame], pd.Series] | None = None,
) -> DataFrame:
    """Rows for which a user predicate holds; false or null drops the row.

    ``predicate`` is either a Column (kept in the JVM and pushed down when it
    can be) or a function from a pandas batch to a boolean Series, for logic
    that no expression states; that one runs vectorised, batch by batch, and only
    its answers come back, so the rows keep every null, NaN and large integer.
    """
    if predicate is None:
        predicate = default_custom_predicate()
    if isinstance(predicate, Column):
        return readings.where(predicate)

    @F.pandas_udf("boolean")
    def holds(rows: pd.DataFrame) -> pd.Series:
        return predicate(rows).fillna(False).astype(bool)

    return readings.where(holds(F.struct("*")))


def filter_odd_tag(records: DataFrame, number: str = "kafka_offset", tag: str = "g") -> DataFrame:
    """Records with an odd number, tagged; ``% 2 != 0`` so negative odd numbers count."""
    return records.where(F.col(number) % 2 != 0).select(
        F.lit(tag).alias("tag"), "topic", "kafka_partition", F.col(number).alias("value")
    )


def route_label(temperature: Column, threshold: float = 30.0) -> Column:
    """``high`` above the threshold, else ``low``; exactly the threshold, null and NaN are low."""
    return F.when((temperature > F.lit(threshold)) & ~F.isnan(temperature), F.lit(HIGH)).otherwise(
        F.lit(LOW)
    )


def route_split(readings: DataFrame, threshold: float = 30.0, column: str = "temperature") -> DataFrame:
    """Add ``routes``, a list holding one label per row."""
    return readings.withColumn("routes", F.array(route_label(F.col(column), threshold)))


def route_select(routed: DataFrame, names: Sequence[str] = (HIGH,)) -> DataFrame:
    """Rows whose labels share a name with ``names``."""
    wanted = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    return routed.where(F.arrays_overlap("routes", wanted))


def union_all(*parts: DataFrame) -> DataFrame:
    """Union by column name, duplicates kept."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_of_routes(routed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The high and the low selections merged back, each row labelled by its route.

    Every row has one of the two labels, so one pass gives both selections.
    """
    return route_select(routed, [HIGH, LOW]).select(*columns, F.get("routes", 0).alias("route"))


def connect_status(routed: DataFrame) -> DataFrame:
    """High rows become warnings with temperature, low rows healthy rows without it."""
    high = F.array_contains("routes", HIGH)
    return routed.select(
        "seq", "sensor_id", F.when(high, F.col("temperature")).alias("temperature"),
        F.when(high, "warning").otherwise("healthy").alias("status"),
    )


def freezing_message(sensor_id: Column) -> Column:
    return F.concat(F.lit("freezing alert for "), sensor_id)


def freezing_side_output(
    readings: DataFrame,
    keep: Sequence[str] = ("seq", "sensor_id"),
    threshold: float = 32.0,
) -> tuple[DataFrame, DataFrame]:
    """(main, side): every row unchanged, and an alert for each temperature below ``threshold``."""
    t = F.col("temperature")
    side = readings.where((t < F.lit(threshold)) & ~F.isnan(t)).select(
        *keep, freezing_message(F.col("sensor_id")).alias("message")
    )
    return readings, side


def render_readings(readings: DataFrame, ts_col: str = "ts_ms", keep: Sequence[str] = ("seq",)) -> DataFrame:
    """``value``: SensorReading(id,timestamp,temperature) for export."""
    return readings.select(
        *keep,
        render_reading(F.col("sensor_id"), F.col(ts_col), F.col("temperature")).alias("value"),
    )


def event_ms(ts: Column, unit: str = "ms") -> Column:
    """Epoch milliseconds from an epoch field in ``unit`` ('ms' or 's')."""
    if unit == "ms":
        return ts.cast("long")
    if unit == "s":
        return ts.cast("long") * F.lit(1000)
    raise ValueError("unit must be 'ms' or 's'")


def assign_event_time(readings: DataFrame, ts_col: str = "ts_ms", unit: str = "ms") -> DataFrame:
    """Add ``event_ms`` and ``event_time`` (a timestamp of the same instant)."""
    ms = event_ms(F.col(ts_col), unit)
    return readings.withColumn("event_ms", ms).withColumn("event_time", F.timestamp_millis(ms))


def readings_dedup(readings: DataFrame) -> DataFrame:
    """One row per seq: redelivered copies are exact, so any copy will do."""
    return readings.dropDuplicates(["seq"])


def latest_reading_per_sensor(readings: DataFrame) -> DataFrame:
    """Each sensor's reading with the largest seq (last to arrive); null temperatures left out.

    ``max`` and ``max_by`` on seq keep fixed-width buffers, so the aggregate is
    hashed and combines map side: a hot sensor costs one row per task before
    the shuffle.
    """
    return (
        readings.where(F.col("temperature").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.max("seq").alias("seq"),
            F.max_by("ts_ms", "seq").alias("ts_ms"),
            F.max_by("temperature", "seq").alias("temperature"),
        )
    )


def latest_reading_by_event_time(readings: DataFrame) -> DataFrame:
    """Each sensor's reading with the largest ts_ms, ties to the larger seq."""
    newest = F.max(F.struct("ts_ms", "seq", "temperature")).alias("_new")
    return (
        readings.where(F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull())
        .groupBy("sensor_id")
        .agg(newest)
        .select("sensor_id", "_new.seq", "_new.ts_ms", "_new.temperature")
    )
