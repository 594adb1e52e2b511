"""Jobs over the typed readings feed: projections, filters, routes, rendering, latest values.

Each ``*_job(spark, tables_dir)`` reads the landed tables below ``tables_dir``
and returns the result DataFrame. The ``*_SQL`` constants state the same result
in DuckDB SQL over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.operators import readings as R
from kelvin.session import scratch_path
from kelvin.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def project_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.project(_readings(spark, tables_dir))


PROJECT_SQL = "SELECT sensor_id, temperature FROM readings"


def filter_below_job(spark: SparkSession, tables_dir: str, limit: float = 100.0) -> DataFrame:
    return R.filter_below(_readings(spark, tables_dir), limit).select(
        "seq", "sensor_id", "ts_ms", "temperature"
    )


FILTER_BELOW_SQL = """
SELECT seq, sensor_id, ts_ms, temperature FROM readings
WHERE temperature < 100 AND NOT isnan(temperature)
"""


def filter_prefix_job(spark: SparkSession, tables_dir: str, prefix: str = "sensor_1") -> DataFrame:
    return R.filter_prefix(_readings(spark, tables_dir), prefix).select(
        "seq", "sensor_id", "ts_ms", "temperature"
    )


FILTER_PREFIX_SQL = """
SELECT seq, sensor_id, ts_ms, temperature FROM readings
WHERE starts_with(sensor_id, 'sensor_1')
"""


def custom_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.custom_filter(_readings(spark, tables_dir)).select(
        "seq", "sensor_id", "ts_ms", "temperature"
    )


CUSTOM_FILTER_SQL = """
SELECT seq, sensor_id, ts_ms, temperature FROM readings
WHERE starts_with(sensor_id, 'sensor_2')
"""


def filter_odd_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.filter_odd_tag(read_table(spark, tables_dir, "topic_records"))


FILTER_ODD_TAG_SQL = """
SELECT 'g' AS tag, topic, kafka_partition, kafka_offset AS value
FROM topic_records WHERE kafka_offset % 2 <> 0
"""


def route_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.route_split(_readings(spark, tables_dir)).select(
        "seq", "sensor_id", "temperature", "routes"
    )


_ROUTE = "CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END"

ROUTE_SPLIT_SQL = f"""
SELECT seq, sensor_id, temperature, [{_ROUTE}] AS routes FROM readings
"""


def route_select_job(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = ("high",)) -> DataFrame:
    return R.route_select(route_split_job(spark, tables_dir), names)


ROUTE_SELECT_SQL = f"""
SELECT seq, sensor_id, temperature, [{_ROUTE}] AS routes FROM readings
WHERE {_ROUTE} = 'high'
"""


def union_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    routed = R.route_split(_readings(spark, tables_dir))
    return R.union_of_routes(routed, ["seq", "sensor_id", "ts_ms", "temperature"])


UNION_ALL_SQL = f"""
SELECT seq, sensor_id, ts_ms, temperature, {_ROUTE} AS route FROM readings
"""


def connect_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.connect_status(R.route_split(_readings(spark, tables_dir)))


CONNECT_STATUS_SQL = f"""
SELECT seq, sensor_id,
       CASE WHEN {_ROUTE} = 'high' THEN temperature END AS temperature,
       CASE WHEN {_ROUTE} = 'high' THEN 'warning' ELSE 'healthy' END AS status
FROM readings
"""


def freezing_side_output_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every reading to ``main`` and the alerts to ``side`` below ``out_dir``; return the alerts."""
    out = out_dir or scratch_path(spark, "freezing_side_output")
    main, side = R.freezing_side_output(_readings(spark, tables_dir))
    main.write.mode("overwrite").parquet(f"{out}/main")
    side.write.mode("overwrite").parquet(f"{out}/side")
    return spark.read.parquet(f"{out}/side")


FREEZING_SIDE_OUTPUT_SQL = """
SELECT seq, sensor_id, 'freezing alert for ' || sensor_id AS message FROM readings
WHERE temperature < 32 AND NOT isnan(temperature)
"""


def render_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.render_readings(_readings(spark, tables_dir))


def assign_event_time_job(spark: SparkSession, tables_dir: str, unit: str = "ms") -> DataFrame:
    return R.assign_event_time(_readings(spark, tables_dir), unit=unit).select(
        "seq", "event_ms", "event_time"
    )


ASSIGN_EVENT_TIME_SQL = """
SELECT seq, ts_ms AS event_ms, make_timestamp(ts_ms * 1000)::TIMESTAMPTZ AS event_time FROM readings
"""


def readings_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.readings_dedup(_readings(spark, tables_dir))


READINGS_DEDUP_SQL = "SELECT DISTINCT seq, sensor_id, ts_ms, temperature, received_at FROM readings"


def latest_reading_per_sensor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_reading_per_sensor(_readings(spark, tables_dir))


LATEST_READING_PER_SENSOR_SQL = """
SELECT sensor_id, seq, ts_ms, temperature FROM readings WHERE temperature IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY seq DESC) = 1
"""


def latest_reading_by_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_reading_by_event_time(_readings(spark, tables_dir))


LATEST_READING_BY_EVENT_TIME_SQL = """
SELECT sensor_id, arg_max(seq, (ts_ms, seq)) AS seq, max(ts_ms) AS ts_ms,
       arg_max(temperature, (ts_ms, seq)) AS temperature
FROM readings WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL GROUP BY sensor_id
"""


def java_double_text(x: float) -> str:
    """A double as a JVM prints it: shortest round-trip digits, plain in [1e-3, 1e7), else E notation."""
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    d = Decimal(repr(abs(x)))
    digits = "".join(map(str, d.as_tuple().digits)).lstrip("0").rstrip("0") or "0"
    exp = d.adjusted()
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        point = exp + 1
        if point <= 0:
            return sign + "0." + "0" * (-point) + digits
        if point >= len(digits):
            return sign + digits + "0" * (point - len(digits)) + ".0"
        return sign + digits[:point] + "." + digits[point:]
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


def partition_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_map(_readings(spark, tables_dir))


def partition_map(readings: DataFrame) -> DataFrame:
    """seq, temperature_text, task: a per-partition mapping with set-up and tear-down.

    Each task sets up its mapper state once (the task index and a row counter),
    maps its batches, and tears it down in a ``finally``, so tear-down also runs
    when the task fails. Arrow hands null doubles over as NaN, so a null flag
    travels with each value.
    """

    def mapper(batches):
        ctx = TaskContext.get()
        task = np.int32(ctx.partitionId() if ctx is not None else 0)
        state = {"rows": 0}
        try:
            for pdf in batches:
                # Render each distinct bit pattern once (keeps -0.0 apart from 0.0).
                bits = pdf["temperature"].to_numpy(dtype=np.float64).view(np.int64)
                uniq, inverse = np.unique(bits, return_inverse=True)
                rendered = np.array(
                    [java_double_text(float(v)) for v in uniq.view(np.float64)], dtype=object
                )
                texts = rendered[inverse]
                texts[pdf["_null"].to_numpy(dtype=bool)] = None
                state["rows"] += len(texts)
                yield pd.DataFrame({"seq": pdf["seq"], "temperature_text": texts, "task": task})
        finally:
            state.clear()

    return readings.select(
        "seq", "temperature", F.col("temperature").isNull().alias("_null")
    ).mapInPandas(mapper, schema="seq bigint, temperature_text string, task int")
