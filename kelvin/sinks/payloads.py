"""What each sink stores, as DataFrames: the payload to write and the store afterwards.

The writers in this package only move these rows; everything that decides
*what* a store holds (last arrival per sensor, text rendering, document ids)
is a DataFrame transform here, so it runs distributed and can be checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvin.functions.parsing import is_finite, render_number, render_reading

SINK_TOPIC = "sink-test"
HASH_NAME = "sensor_temperature"
INDEX_NAME = "sensor_reading"


def labelled_lines(rows: DataFrame, label: str, text: Column, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """``label> text`` per row, the form a labelled print produces."""
    return rows.select(*keep, F.concat(F.lit(f"{label}> "), text).alias("line"))


def topic_messages(readings: DataFrame, topic: str = SINK_TOPIC, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One keyless message per reading: topic and the rendered reading as value."""
    return readings.select(
        *keep,
        F.lit(topic).alias("topic"),
        render_reading(F.col("sensor_id"), F.col("ts_ms"), F.col("temperature")).alias("value"),
    )


def last_arrival(readings: DataFrame, order: list[str], value: str = "temperature") -> DataFrame:
    """sensor_id and ``value`` of each sensor's last row in ``order`` (one write per sensor).

    A grouped maximum by the order columns; it combines map side, so a hot
    sensor costs one row per task before the shuffle, and copies of one arrival
    can't disagree. A single order column keeps the aggregate hashed.
    """
    if len(order) == 1:
        return readings.groupBy("sensor_id").agg(F.max_by(value, order[0]).alias(value))
    last = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_last")
    return readings.groupBy("sensor_id").agg(last).select("sensor_id", F.col("_last._v").alias(value))


def table_upserts(readings: DataFrame, order: list[str]) -> DataFrame:
    """(seneot, temp) rows for the relational table: finite temperatures only."""
    finite = readings.where(is_finite(F.col("temperature")))
    return last_arrival(finite, order).select(
        F.col("sensor_id").alias("seneot"), F.col("temperature").alias("temp")
    )


def upserted_table(current: DataFrame, upserts: DataFrame) -> DataFrame:
    """The table after ``upserts``: matching rows updated, others inserted, the rest kept."""
    u = upserts.select("seneot", F.col("temp").alias("_new"), F.lit(True).alias("_hit"))
    return current.join(u, "seneot", "full_outer").select(
        "seneot", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("temp")).alias("temp")
    )


def hash_fields(readings: DataFrame, order: list[str], hash_name: str = HASH_NAME) -> DataFrame:
    """(hash, field, value) rows: each sensor's last temperature as text."""
    present = readings.where(F.col("temperature").isNotNull())
    return last_arrival(present, order).select(
        F.lit(hash_name).alias("hash"),
        F.col("sensor_id").alias("field"),
        render_number(F.col("temperature")).alias("value"),
    )


def hash_store_after(current: DataFrame, fields: DataFrame) -> DataFrame:
    """The key-value store after setting ``fields``; other fields and hashes keep their values."""
    f = fields.select("hash", "field", F.col("value").alias("_new"), F.lit(True).alias("_hit"))
    return current.join(f, ["hash", "field"], "full_outer").select(
        "hash", "field", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("value")).alias("value")
    )


def differing_entries(target: str, expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Sensors for which a target doesn't hold what it should: target, sensor_id, status, expected, stored.

    ``expected`` and ``stored`` are (sensor_id, value) rows of text. status is
    ``missing`` where the target has no entry, ``unreported`` where nothing is
    expected, else ``different``.
    """
    none = F.lit(None).cast("string")
    sides = expected.select("sensor_id", F.col("value").alias("expected"), none.alias("stored"), F.lit(False).alias("held")).union(
        stored.select("sensor_id", none, "value", F.lit(True))
    )
    both = sides.groupBy("sensor_id").agg(
        F.max("expected").alias("expected"), F.max("stored").alias("stored"), F.max("held").alias("held")
    )
    status = F.when(~F.col("held"), "missing").when(F.col("expected").isNull(), "unreported").otherwise("different")
    return both.where(~F.equal_null("expected", "stored") | F.col("expected").isNull()).select(
        F.lit(target).alias("target"), "sensor_id", status.alias("status"), "expected", "stored"
    )


def search_documents(rows: DataFrame, doc_id: Column, ts: Column, index: str = INDEX_NAME) -> DataFrame:
    """One document per row: index, doc_id and the three text fields (target's own spelling)."""
    return rows.select(
        F.lit(index).alias("index"),
        doc_id.alias("doc_id"),
        F.col("sensor_id").alias("senor_id"),
        render_number(F.col("temperature")).alias("temperature"),
        ts.cast("string").alias("timestamp"),
    )
