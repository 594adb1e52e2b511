"""Event-time jobs: tumbling windows, watermark audits, late rows and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.operators import lateness as L
from kelvin.operators import windows as W
from kelvin.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


_ONCE = """
SELECT seq, sensor_id, ts_ms, temperature, received_at FROM readings
QUALIFY row_number() OVER (PARTITION BY seq) = 1
"""


def tumbling_min_job(spark: SparkSession, tables_dir: str, size_ms: int = W.WINDOW_MS) -> DataFrame:
    return W.tumbling_min(_readings(spark, tables_dir), size_ms)


TUMBLING_MIN_SQL = """
SELECT sensor_id, window_start_ms, window_start_ms + 10000 AS window_end_ms,
       min(temperature) AS min_temperature
FROM (SELECT sensor_id, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms, temperature
      FROM readings WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL)
GROUP BY ALL
"""


def tumbling_summary_job(spark: SparkSession, tables_dir: str, size_ms: int = W.WINDOW_MS) -> DataFrame:
    return W.tumbling_summary(_readings(spark, tables_dir), size_ms)


TUMBLING_SUMMARY_SQL = f"""
WITH r AS (SELECT * FROM ({_ONCE})
           WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
g AS (SELECT sensor_id, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms,
             count(*) AS readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
             sum(CASE WHEN isfinite(temperature) THEN temperature::DECIMAL(38,4) END) AS dec,
             sum(CASE WHEN temperature = 'inf'::DOUBLE THEN 1 ELSE 0 END) AS n_pinf,
             sum(CASE WHEN temperature = '-inf'::DOUBLE THEN 1 ELSE 0 END) AS n_ninf
      FROM r GROUP BY ALL)
SELECT sensor_id, window_start_ms, window_start_ms + 10000 AS window_end_ms, readings,
       min_temperature, max_temperature,
       (CASE WHEN n_pinf > 0 AND n_ninf > 0 THEN 'nan'::DOUBLE WHEN n_pinf > 0 THEN 'inf'::DOUBLE
             WHEN n_ninf > 0 THEN '-inf'::DOUBLE ELSE coalesce(dec, 0)::DOUBLE END) / readings::DOUBLE
         AS mean_temperature
FROM g
"""


def _watermarked_sql(delay_ms: int, advance: str = "ts_ms") -> str:
    return f"""
SELECT seq, sensor_id, ts_ms, temperature, received_at,
       max({advance}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay_ms}
         AS watermark_ms
FROM ({_ONCE}) WHERE ts_ms IS NOT NULL
"""


def _audit_sql(delay_ms: int, advance: str = "ts_ms") -> str:
    return f"""
SELECT seq, sensor_id, ts_ms, watermark_ms, coalesce(ts_ms <= watermark_ms, false) AS is_late
FROM ({_watermarked_sql(delay_ms, advance)})
"""


def lateness_bounded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lateness_bounded(_readings(spark, tables_dir))


def lateness_periodic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lateness_periodic(_readings(spark, tables_dir))


def lateness_ascending_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lateness_ascending(_readings(spark, tables_dir))


def lateness_punctuated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lateness_punctuated(_readings(spark, tables_dir))


def lateness_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lateness_summary(_readings(spark, tables_dir))


_MARKER = "CASE WHEN sensor_id = 'sensor_1' THEN ts_ms END"

LATENESS_BOUNDED_SQL = _audit_sql(1000)
LATENESS_PERIODIC_SQL = _audit_sql(60000)
LATENESS_ASCENDING_SQL = _audit_sql(1)
LATENESS_PUNCTUATED_SQL = _audit_sql(60000, _MARKER)

LATENESS_SUMMARY_SQL = f"""
WITH a AS (
  SELECT seq, ts_ms, received_at,
         max(ts_ms) OVER w AS m, max({_MARKER}) OVER w AS mm
  FROM ({_ONCE}) WHERE ts_ms IS NOT NULL
  WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
p AS (
  SELECT 'bounded' AS policy, received_at, coalesce(ts_ms <= m - 1000, false) AS late FROM a
  UNION ALL SELECT 'periodic', received_at, coalesce(ts_ms <= m - 60000, false) FROM a
  UNION ALL SELECT 'ascending', received_at, coalesce(ts_ms <= m - 1, false) FROM a
  UNION ALL SELECT 'punctuated', received_at, coalesce(ts_ms <= mm - 60000, false) FROM a)
SELECT policy, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
       count(*) AS readings, sum(late::INTEGER)::BIGINT AS late
FROM p GROUP BY ALL
"""


def tumbling_min_drop_late_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tumbling_min_drop_late(_readings(spark, tables_dir))


def window_min_late_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_min_late_rows(_readings(spark, tables_dir))


_WINDOWED = f"""
SELECT *, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms,
       coalesce(ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 9999 <= watermark_ms, false) AS dropped
FROM ({_watermarked_sql(60000)})
"""

TUMBLING_MIN_DROP_LATE_SQL = f"""
SELECT sensor_id, window_start_ms, window_start_ms + 10000 AS window_end_ms,
       min(temperature) AS min_temperature
FROM ({_WINDOWED}) WHERE NOT dropped AND temperature IS NOT NULL GROUP BY ALL
"""

WINDOW_MIN_LATE_ROWS_SQL = f"""
SELECT seq, sensor_id, ts_ms, temperature, window_start_ms, watermark_ms
FROM ({_WINDOWED}) WHERE dropped
"""


def window_min_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_min_corrections(_readings(spark, tables_dir))


WINDOW_MIN_CORRECTIONS_SQL = f"""
SELECT c.sensor_id, c.window_start_ms, c.window_end_ms, p.min_temperature AS published_min,
       c.min_temperature AS corrected_min
FROM ({TUMBLING_MIN_SQL}) c LEFT JOIN ({TUMBLING_MIN_DROP_LATE_SQL}) p
  ON c.sensor_id IS NOT DISTINCT FROM p.sensor_id AND c.window_start_ms = p.window_start_ms
WHERE p.min_temperature IS DISTINCT FROM c.min_temperature
"""


def sensor_silences_job(spark: SparkSession, tables_dir: str, bound_ms: int = 3_600_000) -> DataFrame:
    return W.sensor_silences(_readings(spark, tables_dir), bound_ms)


SENSOR_SILENCES_SQL = """
SELECT sensor_id, ts_ms AS silent_from_ms, resumed_ms
FROM (SELECT *, lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS resumed_ms
      FROM (SELECT DISTINCT sensor_id, ts_ms FROM readings WHERE ts_ms IS NOT NULL))
WHERE coalesce(resumed_ms, (SELECT max(ts_ms) FROM readings)) - ts_ms > 3600000
"""


def approx_temperature_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_temperature_quantiles(_readings(spark, tables_dir))


def approx_temperature_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """sensor_id, UTC day, exact count, and approximate median and 95th percentile.

    Copies are cut by a shuffle on seq first, which spreads the work whatever
    the sensor; ``percentile_approx`` then merges per-task sketches, so a hot
    sensor's day never sits whole in one task. Rank error is about 1/accuracy.
    """
    t = F.col("temperature")
    once = (
        readings.where(F.col("ts_ms").isNotNull() & t.isNotNull() & ~F.isnan(t))
        .select("seq", "sensor_id", "ts_ms", "temperature")
        .dropDuplicates(["seq"])
    )
    day = F.to_date(F.timestamp_millis(F.col("ts_ms"))).alias("day")
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return (
        once.groupBy("sensor_id", day)
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("sensor_id", "day", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )
