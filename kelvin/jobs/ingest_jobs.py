"""Ingest jobs: landed reading files, message-bus records and vehicle notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kelvin.operators import parse as P
from kelvin.operators import readings as R
from kelvin.operators import vehicles as V
from kelvin.session import scratch_path
from kelvin.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_lines")


def _records(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records").where(F.col("topic") == topic)


def parsed_lines_sql(table: str = "reading_lines", line: str = "line", keep: str = "file_name, line_no") -> str:
    """Reference SQL: every row of ``table`` with its parse (sensor_id, ts, temperature, reason)."""
    trim = "'^[\\x00-\\x20]+|[\\x00-\\x20]+$'"
    return f"""
WITH f AS (
  SELECT {keep}, {line} AS line, string_split(regexp_replace({line}, ',+$', ''), ',') AS fields FROM {table}),
t AS (
  SELECT *, regexp_replace(fields[1], {trim}, '', 'g') AS sid,
         regexp_replace(fields[2], {trim}, '', 'g') AS ts_text,
         regexp_replace(fields[3], {trim}, '', 'g') AS temp_text
  FROM f),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS ts_v,
    CASE WHEN regexp_full_match(temp_text,
         '[+-]?(?:(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)')
         THEN TRY_CAST(temp_text AS DOUBLE) END AS temp_v
  FROM t)
SELECT {keep}, line, sid AS sensor_id, ts_v AS ts, temp_v AS temperature,
  CASE WHEN line IS NULL OR len(fields) < 3 THEN 'too_few_fields'
       WHEN ts_v IS NULL THEN 'bad_timestamp'
       WHEN temp_v IS NULL THEN 'bad_temperature' END AS reason
FROM v
"""


_PARSED = parsed_lines_sql()


def text_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.text_scan(_lines(spark, tables_dir))


TEXT_SCAN_SQL = "SELECT file_name, line_no, line AS value FROM reading_lines"


def write_rejects(lines: DataFrame, out: str, keep: tuple[str, ...] = ("file_name", "line_no"), line_col: str = "line") -> None:
    """The quarantine of a job: invalid lines with their position and reason, in ``out``/rejects."""
    P.rejected_lines(lines, keep=keep, line_col=line_col).write.mode("overwrite").parquet(f"{out}/rejects")


def parse_readings_job(
    spark: SparkSession, tables_dir: str, on_error: str = P.QUARANTINE, out_dir: str | None = None
) -> DataFrame:
    """The typed readings; with ``on_error='quarantine'`` invalid lines are written below ``out_dir``."""
    lines = _lines(spark, tables_dir)
    if on_error == P.QUARANTINE:
        write_rejects(lines, out_dir or scratch_path(spark, "parse_readings"))
    return P.parse_readings(lines, on_error=on_error)


PARSE_READINGS_SQL = f"""
SELECT file_name, line_no, sensor_id, ts, temperature FROM ({_PARSED}) WHERE reason IS NULL
"""


def reading_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.rejected_lines(_lines(spark, tables_dir))


READING_REJECTS_SQL = f"SELECT file_name, line_no, line, reason FROM ({_PARSED}) WHERE reason IS NOT NULL"


def route_union_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, route high/low, and write the union of both routes (plus the quarantine)."""
    lines = _lines(spark, tables_dir)
    valid, rejected = P.split_valid_and_rejected(lines)
    routed = R.route_split(valid)
    union = R.union_of_routes(routed, ["file_name", "line_no", "sensor_id", "ts", "temperature"])
    out = out_dir or scratch_path(spark, "route_union_report")
    union.write.mode("overwrite").parquet(f"{out}/union")
    rejected.write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/union")


ROUTE_UNION_REPORT_SQL = f"""
SELECT file_name, line_no, sensor_id, ts, temperature,
       CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END AS route
FROM ({_PARSED}) WHERE reason IS NULL
"""


def prefix_filter_report_job(
    spark: SparkSession,
    tables_dir: str,
    prefix1: str = "sensor_1",
    prefix2: str = "sensor_2",
    out_dir: str | None = None,
) -> DataFrame:
    """Two filters over the same parsed readings: by expression and by a custom predicate."""
    valid, rejected = P.split_valid_and_rejected(_lines(spark, tables_dir))
    cols = ["file_name", "line_no", "sensor_id", "ts", "temperature"]
    by_expr = R.filter_prefix(valid, prefix1).select(F.lit("expression").alias("filter"), *cols)
    custom = R.custom_filter(valid, F.col("sensor_id").startswith(prefix2)).select(
        F.lit("custom").alias("filter"), *cols
    )
    out = out_dir or scratch_path(spark, "prefix_filter_report")
    both = by_expr.unionByName(custom)
    both.write.mode("overwrite").partitionBy("filter").parquet(f"{out}/kept")
    rejected.write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/kept").select("filter", *cols)


PREFIX_FILTER_REPORT_SQL = f"""
SELECT 'expression' AS filter, file_name, line_no, sensor_id, ts, temperature
FROM ({_PARSED}) WHERE reason IS NULL AND starts_with(sensor_id, 'sensor_1')
UNION ALL
SELECT 'custom', file_name, line_no, sensor_id, ts, temperature
FROM ({_PARSED}) WHERE reason IS NULL AND starts_with(sensor_id, 'sensor_2')
"""


def ingest_landed_readings(spark: SparkSession, lines: DataFrame, out_dir: str) -> str:
    """Load each landed file once into ``out_dir``: typed rows, rejects and a manifest.

    Every run writes its own ``run=<id>`` folders: the parse is staged once,
    then the typed rows and the rejects are written, and the manifest entry
    (the run's file names) is written last. Only runs listed in the manifest
    count, so a run that dies part-way leaves nothing visible and its files are
    loaded again by the next run; a rerun skips files already listed, and a
    re-landed copy of a file adds nothing. Returns the run id.
    """
    import uuid

    run = uuid.uuid4().hex
    try:
        loaded = spark.read.parquet(f"{out_dir}/manifest").select("file_name")
        fresh = lines.join(loaded, "file_name", "left_anti")
    except AnalysisException:
        fresh = lines
    fresh = fresh.dropDuplicates(["file_name", "line_no"])
    stage = f"{out_dir}/stage/run={run}"
    P.with_parsed(fresh).select(
        "file_name", "line_no", "line", "landed_at",
        F.col("_p.sensor_id").alias("sensor_id"), F.col("_p.ts").alias("ts"),
        F.col("_p.temperature").alias("temperature"), F.col("_p.reason").alias("reason"),
    ).write.parquet(stage)
    staged = spark.read.parquet(stage)
    staged.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "sensor_id", "ts", "temperature", "landed_at"
    ).write.parquet(f"{out_dir}/readings/run={run}")
    staged.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    ).write.parquet(f"{out_dir}/rejects/run={run}")
    staged.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines")
    ).write.parquet(f"{out_dir}/manifest/run={run}")
    return run


def ingested(spark: SparkSession, out_dir: str, table: str = "readings") -> DataFrame:
    """The rows of ``table`` ('readings' or 'rejects') from committed runs only."""
    committed = spark.read.parquet(f"{out_dir}/manifest").select("run").distinct()
    rows = spark.read.parquet(f"{out_dir}/{table}")
    return rows.join(committed, "run", "left_semi").drop("run")


def readings_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the landing area, then run again: the second run must add nothing."""
    out = out_dir or scratch_path(spark, "readings_ingest")
    lines = _lines(spark, tables_dir)
    for _ in range(2):
        ingest_landed_readings(spark, lines, out)
    return ingested(spark, out).select("file_name", "line_no", "sensor_id", "ts", "temperature", "landed_at")


READINGS_INGEST_SQL = f"""
SELECT file_name, line_no, sensor_id, ts, temperature, landed_at
FROM ({parsed_lines_sql(keep="file_name, line_no, landed_at")})
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
"""


def kafka_readings_parse_job(
    spark: SparkSession, tables_dir: str, topic: str = "sensor-raw", out_dir: str | None = None
) -> DataFrame:
    """Typed readings from the bus; bad records are written, with partition and offset, below ``out_dir``."""
    records = _records(spark, tables_dir, topic)
    write_rejects(records, out_dir or scratch_path(spark, "kafka_readings_parse"), ("kafka_partition", "kafka_offset"), "value")
    return kafka_readings_parse(records)


def kafka_readings_parse(records: DataFrame) -> DataFrame:
    """Typed readings from bus records, with partition, offset and broker time; bad values are left out."""
    return P.valid_readings(
        records,
        keep=("kafka_partition", "kafka_offset", "kafka_ts"),
        on_error=P.QUARANTINE,
        line_col="value",
    ).select("kafka_partition", "kafka_offset", "sensor_id", "ts", "temperature", "kafka_ts")


KAFKA_READINGS_PARSE_SQL = f"""
SELECT kafka_partition, kafka_offset, sensor_id, ts, temperature, kafka_ts
FROM ({parsed_lines_sql("(SELECT * FROM topic_records WHERE topic = 'sensor-raw')", "value",
                        "kafka_partition, kafka_offset, kafka_ts")})
WHERE reason IS NULL
"""


def json_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.json_ingest(_records(spark, tables_dir, V.TOPIC))


def vehicle_notice_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.vehicle_notice_rejects(_records(spark, tables_dir, V.TOPIC))


def _notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.json_ingest(_records(spark, tables_dir, V.TOPIC), keep=("kafka_partition", "kafka_offset", "kafka_ts"))


def vehicle_notice_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.vehicle_notice_dedup(_notices(spark, tables_dir))


def vehicle_info_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.vehicle_info_ids(_notices(spark, tables_dir))


def subscription_notice_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.subscription_notice_counts(_notices(spark, tables_dir))


def ingest_quarantine_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everything that ingest rejects, from files and both topics, in one table below ``out_dir``.

    source, origin (file, or partition of the topic), position (line or offset),
    body and reason. Copies of a record count once, and a rerun replaces the table.
    """
    files = P.rejected_lines(_lines(spark, tables_dir)).select(
        F.lit("files").alias("source"), F.col("file_name").alias("origin"), F.col("line_no").alias("position"),
        F.col("line").alias("body"), "reason",
    )
    bus = [F.col("kafka_partition").cast("string").alias("origin"), F.col("kafka_offset").alias("position")]
    raw = P.rejected_lines(
        _records(spark, tables_dir, "sensor-raw"), keep=("kafka_partition", "kafka_offset"), line_col="value"
    ).select(
        F.lit("sensor-raw").alias("source"), *bus, F.col("line").alias("body"),
        F.when(F.col("line").isNull(), V.MISSING).otherwise(F.col("reason")).alias("reason"),
    )
    notices = V.vehicle_notice_rejects(_records(spark, tables_dir, V.TOPIC)).select(
        F.lit(V.TOPIC).alias("source"), *bus, F.col("value").alias("body"), "reason"
    )
    out = f"{out_dir or scratch_path(spark, 'ingest_quarantine')}/quarantine"
    rejected = files.unionByName(raw).unionByName(notices).dropDuplicates(["source", "origin", "position"])
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.schema(rejected.schema).parquet(out)
