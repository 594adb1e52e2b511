"""Delivery jobs: readings to text files, the bus, a relational table, a hash and a search index.

Each job returns what the target holds afterwards (or the payload handed to
it) as a DataFrame. Delivery itself needs a live target: pass a JDBC URL, a
client factory or bootstrap servers to write; without one the job computes and
returns the result only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions.parsing import render_number
from kelvin.jobs.ingest_jobs import parsed_lines_sql, write_rejects
from kelvin.operators import parse as P
from kelvin.operators.readings import render_readings
from kelvin.operators.task_map import with_stored_value
from kelvin.session import scratch_path
from kelvin.sinks import payloads as S
from kelvin.sinks import writers
from kelvin.sources.tables import read_table

LINE_ORDER = ["landed_at", "file_name", "line_no"]


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def _parsed_lines(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Valid readings of the landed lines; the others are written to the job's quarantine."""
    lines = read_table(spark, tables_dir, "reading_lines")
    write_rejects(lines, scratch_path(spark, job))
    return P.valid_readings(lines, keep=("file_name", "line_no", "landed_at"), on_error=P.QUARANTINE)


def line_sink_job(spark: SparkSession, tables_dir: str, label: str = "union", out_dir: str | None = None) -> DataFrame:
    """Every reading as ``label> SensorReading(...)``, written as text files."""
    rendered = render_readings(_readings(spark, tables_dir))
    lines = S.labelled_lines(rendered, label, F.col("value"))
    writers.write_lines(lines, out_dir or scratch_path(spark, "line_sink"))
    return lines


_RENDER = """'SensorReading(' || coalesce(sensor_id, 'null') || ',' || coalesce(ts_ms::VARCHAR, 'null') || ','
  || coalesce(CASE WHEN isnan(temperature) THEN 'NaN' WHEN temperature = 'inf'::DOUBLE THEN 'Infinity'
                   WHEN temperature = '-inf'::DOUBLE THEN '-Infinity'
                   WHEN temperature = trunc(temperature) AND abs(temperature) < 1e7
                        THEN CAST(temperature::BIGINT AS VARCHAR) || '.0'
                   ELSE temperature::VARCHAR END, 'null') || ')'"""

LINE_SINK_SQL = f"SELECT seq, 'union> ' || {_RENDER} AS line FROM readings"


def kafka_sink_job(
    spark: SparkSession, tables_dir: str, topic: str = S.SINK_TOPIC, bootstrap_servers: str | None = None
) -> DataFrame:
    """One keyless message per reading; published when ``bootstrap_servers`` is given."""
    messages = S.topic_messages(_readings(spark, tables_dir), topic)
    if bootstrap_servers:
        writers.publish_to_topic(messages, bootstrap_servers)
    return messages


KAFKA_SINK_SQL = f"SELECT seq, 'sink-test' AS topic, {_RENDER} AS value FROM readings"


def render_readings_sql() -> str:
    return f"SELECT seq, {_RENDER} AS value FROM readings"


RENDER_READINGS_SQL = render_readings_sql()


def jdbc_upsert_job(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Each sensor's last-arriving finite temperature upserted into temperature(seneot, temp)."""
    upserts = S.table_upserts(_readings(spark, tables_dir), ["seq"])
    if url:
        writers.jdbc_upsert(upserts, url, properties=properties)
    return S.upserted_table(read_table(spark, tables_dir, "temperature"), upserts)


_UPSERTED = """
SELECT coalesce(u.seneot, t.seneot) AS seneot, CASE WHEN u.seneot IS NOT NULL THEN u.temp ELSE t.temp END AS temp
FROM temperature t FULL OUTER JOIN ({updates}) u ON t.seneot = u.seneot
"""

JDBC_UPSERT_SQL = _UPSERTED.format(
    updates="""SELECT sensor_id AS seneot, arg_max(temperature, seq) AS temp FROM readings
               WHERE isfinite(temperature) GROUP BY 1"""
)


def redis_hash_sink_job(
    spark: SparkSession, tables_dir: str, client_factory: Callable[[], writers.HashClient] | None = None
) -> DataFrame:
    """Each sensor's last-arriving temperature as text in hash sensor_temperature."""
    fields = S.hash_fields(_readings(spark, tables_dir), ["seq"])
    if client_factory is not None:
        writers.write_hash_fields(fields, client_factory)
    return S.hash_store_after(read_table(spark, tables_dir, "sensor_hash"), fields)


_TEXT = """CASE WHEN isnan({t}) THEN 'NaN' WHEN {t} = 'inf'::DOUBLE THEN 'Infinity'
                WHEN {t} = '-inf'::DOUBLE THEN '-Infinity'
                WHEN {t} = trunc({t}) AND abs({t}) < 1e7 THEN CAST({t}::BIGINT AS VARCHAR) || '.0'
                ELSE {t}::VARCHAR END"""

_HASHED = """
SELECT coalesce(f.hash, h.hash) AS hash, coalesce(f.field, h.field) AS field,
       CASE WHEN f.field IS NOT NULL THEN f.value ELSE h.value END AS value
FROM sensor_hash h FULL OUTER JOIN ({fields}) f ON h.hash = f.hash AND h.field = f.field
"""

REDIS_HASH_SINK_SQL = _HASHED.format(
    fields=f"""SELECT 'sensor_temperature' AS hash, sensor_id AS field,
                      {_TEXT.format(t="arg_max(temperature, seq)")} AS value
               FROM readings WHERE temperature IS NOT NULL GROUP BY sensor_id"""
)


def search_index_sink_job(
    spark: SparkSession, tables_dir: str, client_factory: Callable[[], writers.BulkClient] | None = None
) -> DataFrame:
    """One document per distinct seq in index sensor_reading, id = seq; a replay overwrites."""
    once = _readings(spark, tables_dir).dropDuplicates(["seq"])
    docs = S.search_documents(once, F.col("seq").cast("string"), F.col("ts_ms"))
    if client_factory is not None:
        writers.index_documents(docs, client_factory)
    return docs


SEARCH_INDEX_SINK_SQL = f"""
SELECT 'sensor_reading' AS "index", seq::VARCHAR AS doc_id, sensor_id AS senor_id,
       {_TEXT.format(t="temperature")} AS temperature, ts_ms::VARCHAR AS "timestamp"
FROM (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
"""


def sink_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors whose entry in the relational table or the hash isn't what the feed's last readings give."""
    readings = _readings(spark, tables_dir)
    table, store = read_table(spark, tables_dir, "temperature"), read_table(spark, tables_dir, "sensor_hash")
    text = render_number(F.col("temp")).alias("value")
    in_table = S.differing_entries(
        "table", S.table_upserts(readings, ["seq"]).select(F.col("seneot").alias("sensor_id"), text),
        table.select(F.col("seneot").alias("sensor_id"), text),
    )
    in_hash = S.differing_entries(
        "hash", S.hash_fields(readings, ["seq"]).select(F.col("field").alias("sensor_id"), "value"),
        store.where(F.col("hash") == S.HASH_NAME).select(F.col("field").alias("sensor_id"), "value"),
    )
    return in_table.union(in_hash)


SINK_RECONCILIATION_SQL = f"""
WITH e AS (
  SELECT 'table' AS target, sensor_id, {_TEXT.format(t="arg_max(temperature, seq)")} AS expected
  FROM readings WHERE isfinite(temperature) GROUP BY ALL
  UNION ALL
  SELECT 'hash', sensor_id, {_TEXT.format(t="arg_max(temperature, seq)")}
  FROM readings WHERE temperature IS NOT NULL GROUP BY ALL),
s AS (
  SELECT 'table' AS target, seneot AS sensor_id, {_TEXT.format(t="temp")} AS stored FROM temperature
  UNION ALL
  SELECT 'hash', field, value FROM sensor_hash WHERE hash = 'sensor_temperature')
SELECT coalesce(e.target, s.target) AS target, coalesce(e.sensor_id, s.sensor_id) AS sensor_id,
       CASE WHEN s.target IS NULL THEN 'missing' WHEN e.target IS NULL THEN 'unreported' ELSE 'different' END AS status,
       expected, stored
FROM e FULL JOIN s ON e.target = s.target AND e.sensor_id = s.sensor_id
WHERE e.target IS NULL OR expected IS DISTINCT FROM stored
"""


def readings_to_jdbc_job(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Parse landed files, then upsert each sensor's last-arriving finite temperature."""
    upserts = S.table_upserts(_parsed_lines(spark, tables_dir, "readings_to_jdbc"), LINE_ORDER)
    if url:
        writers.jdbc_upsert(upserts, url, properties=properties)
    return S.upserted_table(read_table(spark, tables_dir, "temperature"), upserts)


def _parsed_sql() -> str:
    return f"SELECT * FROM ({parsed_lines_sql(keep='file_name, line_no, landed_at')}) WHERE reason IS NULL"


READINGS_TO_JDBC_SQL = _UPSERTED.format(
    updates=f"""SELECT sensor_id AS seneot, arg_max(temperature, (landed_at, file_name, line_no)) AS temp
                FROM ({_parsed_sql()}) WHERE isfinite(temperature) GROUP BY 1"""
)


def readings_to_redis_job(
    spark: SparkSession, tables_dir: str, client_factory: Callable[[], writers.HashClient] | None = None
) -> DataFrame:
    """Parse landed files, then set each sensor's last-arriving temperature as text."""
    fields = S.hash_fields(_parsed_lines(spark, tables_dir, "readings_to_redis"), LINE_ORDER)
    if client_factory is not None:
        writers.write_hash_fields(fields, client_factory)
    return S.hash_store_after(read_table(spark, tables_dir, "sensor_hash"), fields)


READINGS_TO_REDIS_SQL = _HASHED.format(
    fields=f"""SELECT 'sensor_temperature' AS hash, sensor_id AS field,
                      {_TEXT.format(t="arg_max(temperature, (landed_at, file_name, line_no))")} AS value
               FROM ({_parsed_sql()}) GROUP BY sensor_id"""
)


def readings_to_search_index_job(
    spark: SparkSession, tables_dir: str, client_factory: Callable[[], writers.BulkClient] | None = None
) -> DataFrame:
    """Parse landed files; one document per (file_name, line_no), id ``file:line``."""
    once = _parsed_lines(spark, tables_dir, "readings_to_search_index").dropDuplicates(["file_name", "line_no"])
    doc_id = F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    docs = S.search_documents(once, doc_id, F.col("ts"))
    if client_factory is not None:
        writers.index_documents(docs, client_factory)
    return docs


READINGS_TO_SEARCH_INDEX_SQL = f"""
SELECT 'sensor_reading' AS "index", file_name || ':' || line_no::VARCHAR AS doc_id, sensor_id AS senor_id,
       {_TEXT.format(t="temperature")} AS temperature, ts::VARCHAR AS "timestamp"
FROM ({_parsed_sql()}) QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
"""


def stored_value_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with the temperature that the key-value store holds for its sensor."""
    stored = read_table(spark, tables_dir, "sensor_hash").where("hash = 'sensor_temperature'")
    return with_stored_value(read_table(spark, tables_dir, "readings"), stored)


STORED_VALUE_LOOKUP_SQL = """
SELECT r.seq, r.sensor_id, r.temperature, h.value AS stored
FROM readings r LEFT JOIN sensor_hash h ON h.field = r.sensor_id AND h.hash = 'sensor_temperature'
"""
