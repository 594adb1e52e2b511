"""Declared schemas of the input tables. Jobs never infer a schema."""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

READING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("kafka_ts", T.TimestampType()),
])

LANDING_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

TEMPERATURE = T.StructType([
    T.StructField("seneot", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])

SENSOR_HASH = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

TABLES = {
    "readings": READINGS,
    "reading_lines": READING_LINES,
    "text_lines": TEXT_LINES,
    "topic_records": TOPIC_RECORDS,
    "landing_files": LANDING_FILES,
    "temperature": TEMPERATURE,
    "sensor_hash": SENSOR_HASH,
}

PARSED_READING = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])
