"""Jobs that fold each sensor's readings in arrival order: rolling values and alerts.

The ``*_SQL`` constants state the results in DuckDB SQL over the tables; they
use plain windows ordered by seq, the definition the distributed scans must
reproduce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.operators import alerts as A
from kelvin.operators import keyed as K
from kelvin.operators.fold import keyed_fold, jump_fold
from kelvin.operators.incidents import alert_incidents
from kelvin.session import scratch_path
from kelvin.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


# Each seq once: copies are exact, so any one stands for all.
_ONCE = """
SELECT seq, sensor_id, ts_ms, temperature FROM readings
QUALIFY row_number() OVER (PARTITION BY seq) = 1
"""


def rolling_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.rolling_sum(_readings(spark, tables_dir))


ROLLING_SUM_SQL = f"""
WITH r AS (SELECT * FROM ({_ONCE}) WHERE temperature IS NOT NULL),
w AS (
  SELECT seq, sensor_id,
         first_value(ts_ms) OVER (PARTITION BY sensor_id ORDER BY seq) AS ts_ms,
         sum(CASE WHEN isfinite(temperature) THEN temperature::DECIMAL(38,4) END) OVER run AS dec,
         sum(CASE WHEN isnan(temperature) THEN 1 ELSE 0 END) OVER run AS n_nan,
         sum(CASE WHEN temperature = 'inf'::DOUBLE THEN 1 ELSE 0 END) OVER run AS n_pinf,
         sum(CASE WHEN temperature = '-inf'::DOUBLE THEN 1 ELSE 0 END) OVER run AS n_ninf
  FROM r
  WINDOW run AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, sensor_id, ts_ms,
       CASE WHEN n_nan > 0 OR (n_pinf > 0 AND n_ninf > 0) THEN 'nan'::DOUBLE
            WHEN n_pinf > 0 THEN 'inf'::DOUBLE WHEN n_ninf > 0 THEN '-inf'::DOUBLE
            ELSE coalesce(dec, 0)::DOUBLE END AS running_temperature
FROM w
"""


def rolling_reduce_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.rolling_reduce(_readings(spark, tables_dir))


ROLLING_REDUCE_SQL = f"""
WITH r AS (SELECT * FROM ({_ONCE}) WHERE temperature IS NOT NULL),
n AS (SELECT *, row_number() OVER w AS n, first_value(ts_ms) OVER w AS first_ts
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
SELECT seq, sensor_id,
       CASE WHEN n = 1 THEN ts_ms ELSE first_ts + n - 1 END AS ts_ms,
       CASE WHEN n = 1 THEN temperature ELSE temperature + 10 END AS temperature
FROM n
"""


def jump_alert_job(spark: SparkSession, tables_dir: str, threshold: float = 10.0) -> DataFrame:
    return K.jump_alert(_readings(spark, tables_dir), threshold)


def _jump_sql(previous: str) -> str:
    return f"""
WITH r AS (SELECT * FROM ({_ONCE}) WHERE temperature IS NOT NULL),
s AS (SELECT seq, sensor_id, temperature,
             {previous} AS previous
      FROM r)
SELECT seq, sensor_id, previous, temperature FROM s
WHERE previous IS NOT NULL AND NOT isnan(abs(temperature - previous))
  AND abs(temperature - previous) > 10
"""


JUMP_ALERT_SQL = _jump_sql("lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq)")


def jump_alert_zero_start_job(spark: SparkSession, tables_dir: str, threshold: float = 10.0) -> DataFrame:
    return K.jump_alert_zero_start(_readings(spark, tables_dir), threshold)


JUMP_ALERT_ZERO_START_SQL = _jump_sql(
    "coalesce(lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq), 0.0)"
)


def keyed_fold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jump alert written as a generic keyed fold, to run beside ``jump_alert``."""
    readings = _readings(spark, tables_dir).where(F.col("temperature").isNotNull())
    return keyed_fold(
        readings.select("seq", "sensor_id", "temperature"),
        keys=["sensor_id"],
        order_by=["seq"],
        step=jump_fold(10.0),
        schema="seq bigint, sensor_id string, previous double, temperature double",
        dedup_on="seq",
    )


KEYED_FOLD_SQL = JUMP_ALERT_SQL


def rising_alert_job(spark: SparkSession, tables_dir: str, timer_ms: int = A.TIMER_MS) -> DataFrame:
    return A.rising_alert(_readings(spark, tables_dir), timer_ms)


def rising_alert_as_written_job(spark: SparkSession, tables_dir: str, timer_ms: int = A.TIMER_MS) -> DataFrame:
    return A.rising_alert_as_written(_readings(spark, tables_dir), timer_ms)


def rising_alert_sql(timer_ms: int = A.TIMER_MS) -> str:
    """A row-by-row model of the timer machine as a recursive query, one step per reading."""
    return f"""
WITH RECURSIVE
r AS (SELECT * FROM ({_ONCE}) WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL),
s AS (
  SELECT sensor_id, seq, ts_ms,
         row_number() OVER w AS n,
         count(*) OVER (PARTITION BY sensor_id) AS rows_of_sensor,
         coalesce(lag(temperature) OVER w < temperature
                  AND NOT isnan(lag(temperature) OVER w) AND NOT isnan(temperature), false) AS rise,
         coalesce(lag(temperature) OVER w > temperature
                  AND NOT isnan(lag(temperature) OVER w) AND NOT isnan(temperature), false) AS fall
  FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)),
m(sensor_id, n, rows_of_sensor, armed, due, fired) AS (
  SELECT sensor_id, n, rows_of_sensor, false, NULL::BIGINT, NULL::BIGINT FROM s WHERE n = 1
  UNION ALL
  SELECT s.sensor_id, s.n, s.rows_of_sensor,
         CASE WHEN m.armed AND m.due > s.ts_ms THEN NOT s.fall ELSE s.rise END,
         CASE WHEN m.armed AND m.due > s.ts_ms THEN (CASE WHEN s.fall THEN NULL ELSE m.due END)
              WHEN s.rise THEN s.ts_ms + {timer_ms} END,
         CASE WHEN m.armed AND m.due <= s.ts_ms THEN m.due END
  FROM m JOIN s ON s.sensor_id = m.sensor_id AND s.n = m.n + 1)
SELECT sensor_id, due_ms, sensor_id || ' 温度连续上升 ' AS message FROM (
  SELECT sensor_id, fired AS due_ms FROM m WHERE fired IS NOT NULL
  UNION ALL
  SELECT sensor_id, due AS due_ms FROM m WHERE n = rows_of_sensor AND armed)
"""


RISING_ALERT_SQL = rising_alert_sql()


def alert_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.alert_feed(_readings(spark, tables_dir))


def alert_counts_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.alert_counts_daily(A.alert_feed(_readings(spark, tables_dir)))


ALERT_FEED_SQL = f"""
WITH once AS ({_ONCE}),
rising AS ({RISING_ALERT_SQL})
SELECT 'freezing' AS alert_type, sensor_id, seq, ts_ms AS event_ms, temperature,
       'freezing alert for ' || sensor_id AS message
FROM once WHERE temperature < 32 AND NOT isnan(temperature)
UNION ALL
SELECT 'jump', j.sensor_id, j.seq, o.ts_ms, j.temperature, NULL
FROM ({JUMP_ALERT_SQL}) j JOIN once o USING (seq)
UNION ALL
SELECT 'rising', sensor_id, NULL::BIGINT, due_ms, NULL::DOUBLE, message FROM rising
"""

ALERT_COUNTS_DAILY_SQL = f"""
SELECT sensor_id, (DATE '1970-01-01' + CAST(floor(event_ms / 86400000) AS INTEGER))::DATE AS day,
       alert_type, count(*) AS alerts
FROM ({ALERT_FEED_SQL}) WHERE event_ms IS NOT NULL GROUP BY ALL
"""


def alert_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the alert feed, and gather its alerts into incidents."""
    feed = scratch_path(spark, "alert_feed")
    alert_feed_job(spark, tables_dir).write.parquet(feed)
    return alert_incidents(spark.read.parquet(feed))


ALERT_INCIDENTS_SQL = f"""
WITH a AS (SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY sensor_id, alert_type ORDER BY event_ms) AS gap
           FROM ({ALERT_FEED_SQL}) WHERE event_ms IS NOT NULL),
n AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 600000) OVER (
        PARTITION BY sensor_id, alert_type ORDER BY event_ms RANGE UNBOUNDED PRECEDING) AS incident FROM a)
SELECT sensor_id, alert_type, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS alerts,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM n GROUP BY sensor_id, alert_type, incident
"""
