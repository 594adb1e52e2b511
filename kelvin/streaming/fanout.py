"""One read of a topic, delivered to several targets together.

A step parses its messages once and hands the valid readings to each target in turn.
Every target can take the same step again without a trace, so a stop between two
targets, followed by a restart, leaves all of them as an unbroken run would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvin.functions.parsing import is_finite, render_number, render_reading
from kelvin.operators import parse as P
from kelvin.streaming.keyed_table import KeyedTable

#: Takes a step's valid readings (kafka_partition, kafka_offset, kafka_ts, sensor_id, ts, temperature) and its number.
Target = Callable[[DataFrame, int], None]

_ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]
_LAST = "sensor_id string, kafka_ts timestamp, kafka_partition int, kafka_offset long, temperature double"


def _last_temperatures(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, _LAST, ["sensor_id"])


def keep_last(table: KeyedTable, readings: DataFrame, batch_id: int) -> None:
    """Set each sensor's temperature to that of its last-arriving reading.

    The arrival is kept with it, so a message from a slow partition, read later
    but stored earlier, doesn't replace a newer one.
    """
    row = F.struct(*_ARRIVAL, "temperature")
    new = readings.groupBy("sensor_id").agg(F.max(row).alias("last"))
    old = table.before(batch_id).select("sensor_id", row.alias("held"))
    table.upsert(batch_id, new.join(old, "sensor_id", "left").select("sensor_id", F.greatest("last", "held").alias("last")).select("sensor_id", "last.*"))


def folder_targets(spark: SparkSession, out_dir: str) -> dict[str, Target]:
    """The topic, the table and the hash as folders on shared storage."""
    table, fields = (_last_temperatures(spark, f"{out_dir}/{name}") for name in ("table", "hash"))

    def publish(readings: DataFrame, batch_id: int) -> None:
        readings.select(
            "kafka_partition", "kafka_offset", render_reading(F.col("sensor_id"), F.col("ts"), F.col("temperature")).alias("value")
        ).write.mode("overwrite").parquet(f"{out_dir}/topic/batch_id={batch_id}")

    return {
        "topic": publish,
        # A numeric column holds neither NaN nor infinities.
        "table": lambda readings, batch_id: keep_last(table, readings.where(is_finite(F.col("temperature"))), batch_id),
        "hash": lambda readings, batch_id: keep_last(fields, readings, batch_id),
    }


def readings_fanout_stream(
    records: DataFrame, out_dir: str, checkpoint_dir: str, targets: dict[str, Target] | None = None,
    available_now: bool = True, interval: str = "5 seconds",
) -> StreamingQuery:
    """Read bus readings once and deliver them to every target; bad messages go to ``rejects``.

    ``targets`` are the folders of ``folder_targets`` unless the caller gives others,
    such as functions that call ``kelvin.sinks.writers`` for live systems.
    """
    targets = targets or folder_targets(records.sparkSession, out_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = P.with_parsed(batch, "value").persist()
        try:
            parsed.where(F.col("_p.reason").isNotNull()).select(
                "kafka_partition", "kafka_offset", F.col("value").alias("line"), F.col("_p.reason").alias("reason")
            ).write.mode("overwrite").parquet(f"{out_dir}/rejects/batch_id={batch_id}")
            valid = parsed.where(F.col("_p.reason").isNull()).select(*_ARRIVAL, "_p.sensor_id", "_p.ts", "_p.temperature")
            for deliver in targets.values():
                deliver(valid, batch_id)
        finally:
            parsed.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(each)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def delivered(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the folder targets hold, as text: target, item (message position or sensor) and value."""
    messages = spark.read.parquet(f"{out_dir}/topic/batch_id=*").select(
        F.lit("topic").alias("target"), F.concat_ws(":", "kafka_partition", "kafka_offset").alias("item"), "value"
    ).dropDuplicates(["item"])
    held = [
        _last_temperatures(spark, f"{out_dir}/{name}").latest().select(
            F.lit(name).alias("target"), F.col("sensor_id").alias("item"), render_number(F.col("temperature")).alias("value")
        )
        for name in ("table", "hash")
    ]
    return messages.unionByName(held[0]).unionByName(held[1])
