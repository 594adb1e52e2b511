"""Streaming sources: landing areas of files and message-bus topics.

A landing area is a folder that files arrive in; Spark's file source tracks
which files it has read in the checkpoint, so a restart reads no file twice,
and files are taken oldest first, a bounded number per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelvin.schemas import TOPIC_RECORDS
from kelvin.session import use_utc

# Files stay eligible however old their modification time: landings can be late.
_NO_AGE_LIMIT = "36500d"


def landed_table_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int = 8
) -> DataFrame:
    """A stream of rows from Parquet files landing in ``landing_dir``, oldest file first."""
    use_utc(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", _NO_AGE_LIMIT)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def each_file_once(lines: DataFrame, remember: str | None = None) -> DataFrame:
    """The stream's lines without those of files that land again, in the same step, a later one or after a restart.

    The file source knows files by their path; this knows them by the name in the
    rows. A line is told by file_name and line_no, kept in the query's checkpoint:
    for ever, or with ``remember`` (such as "7 days") until files that much younger have
    landed. Then state stays small, and a copy with its old landing time is still left
    out, being late; so is a file that only now arrives with a time that old.
    """
    line = ["file_name", "line_no"]
    if remember is None:
        return lines.dropDuplicates(line)
    return lines.withWatermark("landed_at", remember).dropDuplicatesWithinWatermark(line)


def landed_text_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Raw text files landing in ``landing_dir`` as (file_name, line_no, line, landed_at).

    Each file is read whole and split at LF, so line numbers are exact; a CR
    before the LF stays in the line, as the file holds it. The LF that ends the
    last line ends it; it doesn't start another, empty one.
    """
    use_utc(spark)
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", _NO_AGE_LIMIT)
        .load(landing_dir)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("content"),
        )
    )
    return lines_of_files(files)


def lines_of_files(files: DataFrame) -> DataFrame:
    """Whole files (file_name, content, landed_at) split at LF and nowhere else, lines numbered from 1.

    Text after the last LF is a line unless it is empty, so an empty file has none.
    """
    pieces = F.split("content", "\n", -1)
    lines = F.when(F.get(pieces, F.size(pieces) - 1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return files.select("file_name", "landed_at", F.posexplode(lines).alias("_pos", "line")).select(
        "file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line", "landed_at"
    )


def topic_stream(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str | None = None,
    landing_dir: str | None = None,
    starting_offsets: str = "latest",
    max_files_per_trigger: int = 8,
) -> DataFrame:
    """Records of one topic as (topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts).

    With ``bootstrap_servers`` it reads Kafka (the connector must be on the
    classpath); consumed offsets live in the query checkpoint. Otherwise it
    reads records landed as Parquet files in ``landing_dir`` (a bus archive).
    """
    use_utc(spark)
    if bootstrap_servers:
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
        )
        return raw.select(
            "topic",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").alias("kafka_ts"),
        )
    if not landing_dir:
        raise ValueError("give bootstrap_servers or landing_dir")
    return landed_table_stream(spark, landing_dir, TOPIC_RECORDS, max_files_per_trigger).where(
        F.col("topic") == F.lit(topic)
    )
