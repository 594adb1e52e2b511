"""Structured Streaming jobs over landing areas and topics.

Every job writes to folders below ``out_dir`` and checkpoints below
``checkpoint_dir``; a stopped job restarted with the same folders resumes
where it stopped. Per-key state (previous values, counts, timers) lives in
``applyInPandasWithState``; state that spans all keys (a watermark, open
windows) is carried between micro-batches by ``BatchCarry``. ``foreachBatch``
outputs go to ``batch_id=<n>`` folders that a retry overwrites, so each batch
lands exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from kelvin.functions.parsing import render_reading
from kelvin.operators import parse as P
from kelvin.operators import vehicles as V
from kelvin.operators import windows as Wn
from kelvin.operators.alerts import RISING_SUFFIX, TIMER_MS
from kelvin.operators.lateness import BOUNDED_DELAY_MS, late_flag
from kelvin.operators.readings import freezing_message
from kelvin.operators.words import tokenize_whitespace, whitespace_tokens
from kelvin.plans.segmented import BUCKET, DEFAULT_ROWS_PER_BUCKET, earlier_buckets, exclusive_prefix_max, keyed_segments
from kelvin.sinks import writers
from kelvin.sinks.payloads import search_documents
from kelvin.streaming.carry import BatchCarry
from kelvin.streaming.keyed_table import KeyedTable
from kelvin.streaming.sources import each_file_once, lines_of_files

LINE_ORDER = ["landed_at", "file_name", "line_no"]
BUS_ORDER = ["kafka_partition", "kafka_offset"]


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 second")


def _batch_dir(out: str, name: str, batch_id: int) -> str:
    return f"{out}/{name}/batch_id={batch_id}"


def read_batches(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Everything a ``foreachBatch`` job wrote under ``name``, without the batch column."""
    df = spark.read.option("basePath", f"{out_dir}/{name}").parquet(f"{out_dir}/{name}/batch_id=*")
    return df.drop("batch_id")


# ---- plain file sinks -------------------------------------------------------------------------


def line_stream(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Land each line of each new file: file_name, line_no, value (unchanged), landed_at."""
    rows = each_file_once(lines).select("file_name", "line_no", F.col("line").alias("value"), "landed_at")
    w = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    return _trigger(w, available_now, None).start(f"{out_dir}/lines")


def kafka_source(
    records: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """The topic's records as kafka_partition, kafka_offset, value (text or null), kafka_ts."""
    rows = records.select("kafka_partition", "kafka_offset", "value", "kafka_ts")
    w = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    return _trigger(w, available_now, None).start(f"{out_dir}/records")


# ---- word counts -------------------------------------------------------------------------------

_TOTALS = "word string, count long"


def stream_word_count(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> StreamingQuery:
    """One row per token occurrence with the word's running count (lines arrive in line_id order).

    A step cuts its tokens into runs of lines of about ``rows_per_bucket`` tokens and
    numbers each word within each run, so a frequent word is spread over many tasks. The
    word's totals of earlier runs, and of earlier steps from a table beside the
    checkpoint, are added.
    """
    totals = KeyedTable(lines.sparkSession, f"{checkpoint_dir}/totals", _TOTALS, ["word"])

    def each(batch: DataFrame, batch_id: int) -> None:
        tokens = tokenize_whitespace(batch).withColumnRenamed("token", "word").persist()
        try:
            runs = keyed_segments(tokens, ["word"], "line_id", rows_per_bucket, dedup=False)
            counts = runs.groupBy("word", BUCKET).agg(F.count(F.lit(1)).alias("n"))
            before = F.coalesce(F.sum("n").over(earlier_buckets(["word"])), F.lit(0)) + F.coalesce("count", F.lit(0))
            carried = counts.join(totals.before(batch_id), "word", "left").select("word", BUCKET, "n", before.alias("before")).persist()
            try:
                number = F.row_number().over(Window.partitionBy("word", BUCKET).orderBy("line_id", "pos"))
                runs.withColumn("number", number).join(carried, ["word", BUCKET]).select(
                    "line_id", "pos", "word", (F.col("before") + F.col("number")).alias("running_count")
                ).write.mode("overwrite").parquet(_batch_dir(out_dir, "counts", batch_id))
                totals.upsert(batch_id, carried.groupBy("word").agg(F.max(F.col("before") + F.col("n")).alias("count")))
            finally:
                carried.unpersist()
        finally:
            tokens.unpersist()

    w = lines.writeStream.option("checkpointLocation", f"{checkpoint_dir}/query").foreachBatch(each)
    return _trigger(w, available_now, None).start()


def stream_word_totals(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Word totals in checkpointed state; each step upserts only the totals that changed."""
    totals = lines.select(F.explode(whitespace_tokens(F.col("line"))).alias("word")).groupBy("word").count()
    table = KeyedTable(lines.sparkSession, f"{out_dir}/totals", _TOTALS, ["word"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, batch)

    w = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    return _trigger(w, available_now, None).start()


def word_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table that ``stream_word_totals`` keeps: one row per word."""
    return KeyedTable(spark, f"{out_dir}/totals", _TOTALS, ["word"]).latest()


def _with_event_ms(parsed: DataFrame) -> DataFrame:
    """Parsed lines with event_ms and _reason; seconds too many for 64-bit milliseconds are a bad timestamp."""
    ms = F.try_multiply(F.col("_p.ts"), F.lit(1000))
    return parsed.withColumn("event_ms", ms).withColumn(
        "_reason", F.coalesce("_p.reason", F.when(ms.isNull(), F.lit("bad_timestamp")))
    )


# ---- reading lines: freezing, jumps, windows ----------------------------------------------------


def freezing_alert_stream(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Every valid reading to ``main``, alerts below 32 to ``side``, bad lines to ``rejects``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = P.with_parsed(batch).persist()
        try:
            valid = parsed.where(F.col("_p.reason").isNull()).select(
                "file_name", "line_no", "landed_at",
                F.col("_p.sensor_id").alias("sensor_id"), F.col("_p.ts").alias("ts"),
                F.col("_p.temperature").alias("temperature"),
            )
            valid.write.mode("overwrite").parquet(_batch_dir(out_dir, "main", batch_id))
            t = F.col("temperature")
            valid.where((t < 32.0) & ~F.isnan(t)).select(
                "file_name", "line_no", "sensor_id", freezing_message(F.col("sensor_id")).alias("message")
            ).write.mode("overwrite").parquet(_batch_dir(out_dir, "side", batch_id))
            parsed.where(F.col("_p.reason").isNotNull()).select(
                "file_name", "line_no", "line", F.col("_p.reason").alias("reason")
            ).write.mode("overwrite").parquet(_batch_dir(out_dir, "rejects", batch_id))
        finally:
            parsed.unpersist()

    w = each_file_once(lines).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(each)
    return _trigger(w, available_now, None).start()


_JUMP_OUT = "file_name string, line_no long, sensor_id string, previous double, temperature double"


def _jump_state(threshold: float):
    def fn(key, pdfs, state):
        (sid,) = key
        prev = state.get[0] if state.exists else float("nan")
        pdf = pd.concat(list(pdfs), ignore_index=True)
        # Each file's name is compared with others once, not on every line.
        files, _ = pd.factorize(pdf["file_name"], sort=True)
        pdf = pdf.iloc[np.lexsort((pdf["line_no"], files, pdf["landed_at"]))]
        temps = pdf["temperature"].to_numpy(dtype=float)
        previous = np.concatenate([[prev], temps[:-1]])
        with np.errstate(invalid="ignore"):
            jumps = np.abs(temps - previous) > threshold
        state.update((float(temps[-1]),))
        if jumps.any():
            yield pdf.loc[jumps, ["file_name", "line_no", "temperature"]].assign(sensor_id=sid, previous=previous[jumps])[
                ["file_name", "line_no", "sensor_id", "previous", "temperature"]
            ]

    return fn


def jump_alert_stream(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, threshold: float = 10.0,
    available_now: bool = True, interval: str = "1 second",
) -> list[StreamingQuery]:
    """Alerts on jumps above ``threshold`` from each sensor's previous valid reading.

    The last value per sensor is checkpointed state that never expires. Two
    queries share the source: the alerts, and the quarantine of bad lines. Each
    remembers only its own kind of lines to know those that land again.
    """
    parsed = P.with_parsed(lines)
    valid = each_file_once(parsed.where(F.col("_p.reason").isNull()).select(
        "file_name", "line_no", "landed_at",
        F.col("_p.sensor_id").alias("sensor_id"), F.col("_p.temperature").alias("temperature"),
    ))
    alerts = valid.groupBy("sensor_id").applyInPandasWithState(
        _jump_state(threshold), _JUMP_OUT, "previous double", "append", GroupStateTimeout.NoTimeout
    )
    rejects = each_file_once(parsed.where(F.col("_p.reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_p.reason").alias("reason")
    ))
    qa = _trigger(
        alerts.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/alerts"),
        available_now, interval,
    ).start(f"{out_dir}/alerts")
    qr = _trigger(
        rejects.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/rejects"),
        available_now, interval,
    ).start(f"{out_dir}/rejects")
    return [qa, qr]


def _exclusive_max_in_files(batch: DataFrame, value: str) -> DataFrame:
    """Add ``_before``: the largest ``value`` on lines that arrived earlier in this batch.

    Arrival order is (landed_at, file_name, line_no): a per-file maximum over
    the few files of the batch, carried in file order, plus a window inside
    each file. No window spans the batch.
    """
    per_file = batch.groupBy("landed_at", "file_name").agg(F.max(value).alias("_fmax"))
    file_order = Window.orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_file.select("file_name", F.max("_fmax").over(file_order).alias("_fcarry"))
    in_file = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file of the batch: bounded by maxFilesPerTrigger, so safe to broadcast.
    return (
        batch.join(F.broadcast(carried), "file_name", "left")
        .withColumn("_before", F.greatest(F.max(value).over(in_file), F.col("_fcarry")))
        .drop("_fcarry")
    )


def window_min_stream(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    size_ms: int = Wn.WINDOW_MS,
    delay_ms: int = 60_000,
    available_now: bool = True,
) -> StreamingQuery:
    """Lowest temperature per sensor and 10 s event-time window, emitted once the window closes.

    Event time is ts seconds times 1000. A line's watermark is the largest
    event time of the lines before it, minus ``delay_ms``; a line whose window
    end minus 1 ms is at or below it is dropped. Open windows and the largest
    event time are carried between batches; ``flush_open_windows`` closes what
    is left at end of input.
    """
    return _lowest_per_window(each_file_once(lines), F.col("temperature"), out_dir, checkpoint_dir, size_ms, delay_ms, available_now)


def window_min_text_landing(
    files: DataFrame, out_dir: str, checkpoint_dir: str, size_ms: int = Wn.WINDOW_MS, delay_ms: int = 60_000,
    available_now: bool = True,
) -> StreamingQuery:
    """As ``window_min_stream``, from whole text files, with the line that holds each lowest temperature.

    ``files`` has file_name, content and landed_at. A file counts once by its name.
    Of a window's lines with the lowest temperature the one that arrived first is named.
    """
    lines = lines_of_files(files.dropDuplicates(["file_name"]))
    lowest = F.struct(F.col("temperature").alias("min_temperature"), *LINE_ORDER)
    return _lowest_per_window(lines, lowest, out_dir, checkpoint_dir, size_ms, delay_ms, available_now)


def _window_rows(windows: DataFrame, size_ms: int) -> DataFrame:
    """Windows as results: what ``lowest`` holds follows their limits."""
    with_line = isinstance(windows.schema["lowest"].dataType, T.StructType)
    lowest = [f"lowest.{c}" for c in ("min_temperature", "file_name", "line_no")] if with_line else [F.col("lowest").alias("min_temperature")]
    return windows.select("sensor_id", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"), *lowest)


def _lowest_per_window(
    lines: DataFrame, lowest: Column, out_dir: str, checkpoint_dir: str, size_ms: int, delay_ms: int, available_now: bool
) -> StreamingQuery:
    """Keep the smallest ``lowest`` of each sensor and window; a step's open windows take turns in two folders."""
    spark = lines.sparkSession
    carry = BatchCarry(spark, f"{checkpoint_dir}/carry")

    def each(batch: DataFrame, batch_id: int) -> None:
        prev = carry.before(batch_id, {"max_ms": None, "open": None, "side": 1})
        parsed = _with_event_ms(P.with_parsed(batch)).persist()
        try:
            parsed.where(F.col("_reason").isNotNull()).select(
                "file_name", "line_no", "line", F.col("_reason").alias("reason")
            ).write.mode("overwrite").parquet(_batch_dir(out_dir, "rejects", batch_id))
            valid = parsed.where(F.col("_reason").isNull()).select(
                "landed_at", "file_name", "line_no",
                F.col("_p.sensor_id").alias("sensor_id"),
                "event_ms",
                F.col("_p.temperature").alias("temperature"),
            )
            marked = _exclusive_max_in_files(valid, "event_ms")
            before = F.greatest(F.col("_before"), F.lit(prev["max_ms"]).cast("long"))
            start = Wn.window_start(F.col("event_ms"), size_ms)
            marked = marked.withColumn("window_start_ms", start).withColumn(
                "dropped", F.coalesce(start + (size_ms - 1) <= before - delay_ms, F.lit(False))
            )
            partial = marked.where(~F.col("dropped")).groupBy("sensor_id", "window_start_ms").agg(
                F.min(lowest).alias("lowest")
            )
            if prev["open"] is not None:
                partial = partial.unionByName(spark.read.parquet(prev["open"]))
            merged = partial.groupBy("sensor_id", "window_start_ms").agg(
                F.min("lowest").alias("lowest")
            )
            batch_max = valid.agg(F.max("event_ms")).first()[0]
            new_max = max(v for v in (prev["max_ms"], batch_max) if v is not None) if (
                prev["max_ms"] is not None or batch_max is not None) else None
            closed = F.lit(False) if new_max is None else (
                F.col("window_start_ms") + (size_ms - 1) <= F.lit(new_max - delay_ms)
            )
            merged = merged.withColumn("_closed", closed).persist()
            try:
                _window_rows(merged.where(F.col("_closed")), size_ms).write.mode("overwrite").parquet(_batch_dir(out_dir, "windows", batch_id))
                side = 1 - prev["side"]
                open_dir = f"{checkpoint_dir}/state/open/side={side}"
                merged.where(~F.col("_closed")).drop("_closed").write.mode("overwrite").parquet(open_dir)
            finally:
                merged.unpersist()
            carry.store(batch_id, {"max_ms": new_max, "open": open_dir, "side": side})
        finally:
            parsed.unpersist()

    w = lines.writeStream.option("checkpointLocation", f"{checkpoint_dir}/query").foreachBatch(each)
    return _trigger(w, available_now, None).start()


def search_index_stream(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, client_factory: Callable[[], writers.BulkClient] | None = None,
    available_now: bool = True, interval: str = "5 seconds",
) -> StreamingQuery:
    """One search document per valid reading line as files land, and a quarantine of the others.

    The id ``file:line`` makes a retried step or a re-landed copy overwrite its
    document. Progress is checkpointed every ``interval``. Documents also land in
    ``out_dir``; ``indexed_documents`` reads them.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = P.with_parsed(batch).persist()
        try:
            valid = parsed.where(F.col("_p.reason").isNull()).select("file_name", "line_no", "_p.*")
            doc_id = F.concat("file_name", F.lit(":"), F.col("line_no").cast("string"))
            docs = search_documents(valid, doc_id, F.col("ts")).dropDuplicates(["doc_id"])
            docs.write.mode("overwrite").parquet(_batch_dir(out_dir, "documents", batch_id))
            if client_factory is not None:
                writers.index_documents(docs, client_factory)
            parsed.where(F.col("_p.reason").isNotNull()).select(
                "file_name", "line_no", "line", F.col("_p.reason").alias("reason")
            ).write.mode("overwrite").parquet(_batch_dir(out_dir, "rejects", batch_id))
        finally:
            parsed.unpersist()

    w = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(each)
    return _trigger(w, available_now, interval).start()


def indexed_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """The documents an index holds after ``search_index_stream``, one per id."""
    return read_batches(spark, out_dir, "documents").dropDuplicates(["doc_id"])


def flush_open_windows(spark: SparkSession, out_dir: str, checkpoint_dir: str, size_ms: int = Wn.WINDOW_MS) -> None:
    """End of input: every window still open is final now."""
    last = BatchCarry(spark, f"{checkpoint_dir}/carry").latest()
    if not last or not last.get("open"):
        return
    _window_rows(spark.read.parquet(last["open"]), size_ms).write.mode("overwrite").parquet(f"{out_dir}/windows/batch_id=end")


# ---- topics ------------------------------------------------------------------------------------

_RISING_OUT = "sensor_id string, due_ms long, message string"
_RISING_STATE = "previous double, has_previous boolean, armed boolean, due long"
# The last millisecond of year 9999: event times beyond it are wrong, and no clock reaches them.
_LATEST_TIMEOUT = 253_402_300_799_999


def _rising_state(timer_ms: int):
    def fn(key, pdfs, state):
        (sid,) = key
        if state.exists:
            prev, has_prev, armed, due = state.get
        else:
            prev, has_prev, armed, due = float("nan"), False, False, 0
        if state.hasTimedOut:
            # No reading of this sensor has come since, but the bus has moved on.
            state.update((prev, has_prev, False, 0))
            yield pd.DataFrame({"sensor_id": [sid], "due_ms": pd.array([due], dtype="int64"), "message": [sid + RISING_SUFFIX]})
            return
        pdf = pd.concat(list(pdfs), ignore_index=True).sort_values(BUS_ORDER, kind="stable")
        ts = pdf["event_ms"].to_numpy(dtype=np.int64)
        temps = pdf["temperature"].to_numpy(dtype=float)
        fired = []
        for i in range(len(pdf)):
            if armed and due <= ts[i]:
                fired.append(due)
                armed = False
            t = temps[i]
            if has_prev and not math.isnan(t) and not math.isnan(prev):
                if t > prev and not armed:
                    armed, due = True, int(ts[i]) + timer_ms
                elif t < prev:
                    armed = False
            prev, has_prev = t, True
        state.update((float(prev), bool(has_prev), bool(armed), int(due)))
        if armed:
            # A reading that came late can set a timer that is already past due.
            state.setTimeoutTimestamp(max(0, min(int(due), _LATEST_TIMEOUT), state.getCurrentWatermarkMs()) + 1)
        if not fired:
            return
        yield pd.DataFrame(
            {"sensor_id": sid, "due_ms": pd.array(fired, dtype="int64"), "message": sid + RISING_SUFFIX}
        )

    return fn


def rising_alert_stream(
    records: DataFrame, out_dir: str, checkpoint_dir: str, timer_ms: int = TIMER_MS, available_now: bool = True,
    silence: str = "10 minutes",
) -> list[StreamingQuery]:
    """Rising-temperature alerts from bus readings, per sensor in (partition, offset) order.

    Event time is ts seconds times 1000. The previous value and the timer are
    checkpointed per sensor; a due timer fires when a later reading's event
    time reaches it. If the sensor has gone silent, it fires once the newest message of
    the whole topic was stored ``silence`` after it came due. A reading that arrives
    later still can no longer cancel it, and messages stored that long before the
    newest are left out: partitions must be read about evenly, and ``silence`` must
    cover what is left of the difference. Bad or null values go to the quarantine.
    """
    parsed = _with_event_ms(P.with_parsed(records, "value"))
    valid = parsed.where(F.col("_reason").isNull()).select(
        "kafka_partition", "kafka_offset",
        F.col("_p.sensor_id").alias("sensor_id"),
        "event_ms",
        F.col("_p.temperature").alias("temperature"),
        "kafka_ts",
    )
    # Kept by the time messages were stored: readings may tell older times, and are not late for it.
    alerts = valid.withWatermark("kafka_ts", silence).groupBy("sensor_id").applyInPandasWithState(
        _rising_state(timer_ms), _RISING_OUT, _RISING_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    rejects = parsed.where(F.col("_reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", F.col("value").alias("line"), F.col("_reason").alias("reason")
    )
    qa = _trigger(
        alerts.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/alerts"),
        available_now, None,
    ).start(f"{out_dir}/alerts")
    qr = _trigger(
        rejects.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/rejects"),
        available_now, None,
    ).start(f"{out_dir}/rejects")
    return [qa, qr]


def kafka_relay_stream(
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    topic: str = "sink-test",
    bootstrap_servers: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse bus readings, render them, publish to ``topic`` and print them as text lines."""

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = P.with_parsed(batch, "value").persist()
        try:
            messages = parsed.where(F.col("_p.reason").isNull()).select(
                F.col("kafka_partition").alias("source_partition"),
                F.col("kafka_offset").alias("source_offset"),
                F.lit(topic).alias("topic"),
                render_reading(F.col("_p.sensor_id"), F.col("_p.ts"), F.col("_p.temperature")).alias("value"),
            ).persist()
            try:
                messages.write.mode("overwrite").parquet(_batch_dir(out_dir, "messages", batch_id))
                messages.select(F.col("value").alias("line")).write.mode("overwrite").text(
                    _batch_dir(out_dir, "printed", batch_id)
                )
                if bootstrap_servers:
                    writers.publish_to_topic(messages.select("topic", "value"), bootstrap_servers)
            finally:
                messages.unpersist()
            parsed.where(F.col("_p.reason").isNotNull()).select(
                "kafka_partition", "kafka_offset", F.col("value").alias("line"), F.col("_p.reason").alias("reason")
            ).write.mode("overwrite").parquet(_batch_dir(out_dir, "rejects", batch_id))
        finally:
            parsed.unpersist()

    w = records.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(each)
    return _trigger(w, available_now, None).start()


def kafka_print_stream(
    records: DataFrame, out_dir: str, checkpoint_dir: str, label: str = "stream-kafka", available_now: bool = True
) -> StreamingQuery:
    """Each non-null value as ``label> value``, kept exactly as stored, written as text lines."""

    def each(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("value").isNotNull()).select(
            "kafka_partition", "kafka_offset", F.concat(F.lit(f"{label}> "), F.col("value")).alias("line")
        ).persist()
        try:
            lines.write.mode("overwrite").parquet(_batch_dir(out_dir, "lines", batch_id))
            lines.select("line").write.mode("overwrite").text(_batch_dir(out_dir, "printed", batch_id))
        finally:
            lines.unpersist()

    w = records.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(each)
    return _trigger(w, available_now, None).start()


def vehicle_notice_ingest(
    records: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Typed vehicle notifications appended per step; malformed messages quarantined with a reason."""

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = V.with_notice(batch).persist()
        try:
            parsed.where(F.col("_reason").isNull()).select(
                "kafka_partition", "kafka_offset", "id", "subscribe_id", "notification_id", "info_ids", "kafka_ts"
            ).write.mode("overwrite").parquet(_batch_dir(out_dir, "notices", batch_id))
            parsed.where(F.col("_reason").isNotNull()).select(
                "kafka_partition", "kafka_offset", "value", F.col("_reason").alias("reason")
            ).write.mode("overwrite").parquet(_batch_dir(out_dir, "rejects", batch_id))
        finally:
            parsed.unpersist()

    w = records.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(each)
    return _trigger(w, available_now, None).start()


# ---- readings feed -----------------------------------------------------------------------------


def late_audit_stream(
    readings: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    delay_ms: int = BOUNDED_DELAY_MS,
    available_now: bool = True,
) -> StreamingQuery:
    """Mark each reading late or not under the bounded watermark, carried across steps.

    Readings arrive in seq order. The carry holds the largest seq and event
    time seen before each step; a copy of an earlier reading is skipped, and
    an earlier reading that never came before fails the stream.
    """
    spark = readings.sparkSession
    carry = BatchCarry(spark, f"{checkpoint_dir}/carry")

    def _fail_on_unseen(earlier: DataFrame) -> None:
        timed = earlier.where(F.col("ts_ms").isNotNull()).select("seq")
        lowest = timed.agg(F.min("seq")).first()[0]
        if lowest is None:
            return
        audited = read_batches(spark, out_dir, "audited").where(F.col("seq") >= lowest).select("seq")
        unseen = timed.join(audited, "seq", "left_anti").first()
        if unseen:
            raise ValueError(f"reading {unseen['seq']} arrived after later ones; the feed must be in seq order")

    def each(batch: DataFrame, batch_id: int) -> None:
        prev = carry.before(batch_id, {"max_seq": None, "max_ts": None})
        rows = batch.select("seq", "sensor_id", "ts_ms")
        if prev["max_seq"] is not None:
            _fail_on_unseen(rows.where(F.col("seq") <= F.lit(prev["max_seq"])))
            rows = rows.where(F.col("seq") > F.lit(prev["max_seq"]))
        rows = rows.persist()
        try:
            stats = rows.agg(F.max("seq"), F.max("ts_ms")).first()
            timed = rows.where(F.col("ts_ms").isNotNull())
            audited = exclusive_prefix_max(timed, "seq", {"_max": F.col("ts_ms")})
            wm = F.greatest(F.col("_max"), F.lit(prev["max_ts"]).cast("long")) - F.lit(delay_ms)
            audited.select(
                "seq", "sensor_id", "ts_ms", wm.alias("watermark_ms"), late_flag(F.col("ts_ms"), wm).alias("is_late")
            ).write.mode("overwrite").parquet(_batch_dir(out_dir, "audited", batch_id))
            carry.store(
                batch_id,
                {
                    "max_seq": _max_of(prev["max_seq"], stats[0]),
                    "max_ts": _max_of(prev["max_ts"], stats[1]),
                },
            )
        finally:
            rows.unpersist()

    w = readings.writeStream.option("checkpointLocation", f"{checkpoint_dir}/query").foreachBatch(each)
    return _trigger(w, available_now, None).start()


_TTL_OUT = "seq long, sensor_id string, previous double, temperature double"


def _jump_with_expiry(threshold: float, idle_ms: int):
    def fn(key, pdfs, state):
        if state.hasTimedOut:
            state.remove()
            return
        prev, seen_us, last_seq = state.get if state.exists else (None, 0, None)
        pdf = pd.concat(list(pdfs), ignore_index=True).sort_values("seq", kind="stable").drop_duplicates("seq")
        if last_seq is not None:
            pdf = pdf[pdf["seq"] > last_seq]  # the others are redelivered copies
        jumps = np.zeros(len(pdf), bool)
        if len(pdf):
            temps, received_us = pdf["temperature"].to_numpy(dtype=float), pdf["received_us"].to_numpy()
            previous = np.concatenate([[np.nan if prev is None else prev], temps[:-1]])
            waited_us = np.diff(received_us, prepend=seen_us)
            with np.errstate(invalid="ignore"):
                jumps = (waited_us < idle_ms * 1000) & (np.abs(temps - previous) > threshold)
            prev, seen_us, last_seq = float(temps[-1]), int(received_us[-1]), int(pdf["seq"].iloc[-1])
        state.update((prev, seen_us, last_seq))
        # The watermark trails the newest reading, so no reading can still come that this value counts for.
        state.setTimeoutTimestamp(max(seen_us // 1000 + idle_ms, state.getCurrentWatermarkMs()) + 1)
        if jumps.any():
            yield pdf.loc[jumps, ["seq", "temperature"]].assign(sensor_id=key[0], previous=previous[jumps])[
                ["seq", "sensor_id", "previous", "temperature"]
            ]

    return fn


def jump_alert_ttl(
    readings: DataFrame, out_dir: str, checkpoint_dir: str, threshold: float = 10.0, idle_ms: int = 600_000,
    available_now: bool = True,
) -> StreamingQuery:
    """Jumps above ``threshold`` from a sensor's previous reading, if that came less than ``idle_ms`` before.

    Readings arrive in seq order; received_at, which then never falls, is the clock. A
    sensor without readings leaves the state once others have moved the clock on by
    twice ``idle_ms``, so state follows the active sensors. Readings without a
    temperature are ignored; NaN never alerts but keeps a sensor alive.
    """
    rows = readings.where(F.col("temperature").isNotNull()).withWatermark("received_at", f"{idle_ms} milliseconds")
    alerts = (
        rows.select("sensor_id", "seq", "temperature", F.unix_micros("received_at").alias("received_us"), "received_at")
        .groupBy("sensor_id")
        .applyInPandasWithState(
            _jump_with_expiry(threshold, idle_ms), _TTL_OUT, "previous double, received_us long, seq long", "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    w = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    return _trigger(w, available_now, None).start(f"{out_dir}/alerts")


def _max_of(a, b):
    vals = [v for v in (a, b) if v is not None]
    return max(vals) if vals else None


def window_min_engine_watermark(
    readings: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    size: str = "10 seconds",
    delay: str = "60 seconds",
    available_now: bool = True,
) -> StreamingQuery:
    """Window minimum per sensor left to the engine: ``withWatermark`` drops late rows, append mode.

    Spark's watermark advances once per micro-batch, so which rows count as
    late depends on where batches are cut; the exact rule is ``window_min_stream``.
    """
    timed = readings.where(F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull()).withColumn(
        "event_time", F.timestamp_millis(F.col("ts_ms"))
    )
    agg = (
        timed.withWatermark("event_time", delay)
        .groupBy("sensor_id", F.window("event_time", size).alias("w"))
        .agg(F.min("temperature").alias("min_temperature"))
        .select(
            "sensor_id",
            F.unix_millis(F.col("w.start")).alias("window_start_ms"),
            F.unix_millis(F.col("w.end")).alias("window_end_ms"),
            "min_temperature",
        )
    )
    w = agg.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _trigger(w, available_now, None).start(f"{out_dir}/windows")


# ---- wall-clock timers -------------------------------------------------------------------------

_WALL_OUT = "sensor_id string, fired_at_ms long, armed_at_ms long, message string"
_WALL_STATE = "previous double, armed boolean, due long"
_NO_TIMER = -1


def _wall_clock_rising(timer_ms: int, initial: float, cancel_on_fall: bool):
    def fn(key, pdfs, state):
        (sid,) = key
        now = int(state.getCurrentProcessingTimeMs())
        if state.exists:
            prev, armed, due = state.get
        else:
            prev, armed, due = initial, False, _NO_TIMER
        fired = []
        if due != _NO_TIMER and (state.hasTimedOut or due <= now):
            fired.append(int(due))
            due, armed = _NO_TIMER, False
        if not state.hasTimedOut:
            for pdf in pdfs:
                pdf = pdf.sort_values(BUS_ORDER, kind="stable")
                for t in pdf["temperature"].to_numpy(dtype=float):
                    if not math.isnan(t) and not math.isnan(prev):
                        if t > prev and not armed:
                            armed = True
                            if due == _NO_TIMER:
                                due = now + timer_ms
                        elif t < prev:
                            armed = False
                            if cancel_on_fall:
                                due = _NO_TIMER
                    prev = float(t)
        state.update((float(prev), bool(armed), int(due)))
        if due != _NO_TIMER:
            state.setTimeoutDuration(max(1, due - now))
        if fired:
            yield pd.DataFrame({
                "sensor_id": [sid] * len(fired),
                "fired_at_ms": pd.array([now] * len(fired), dtype="int64"),
                "armed_at_ms": pd.array([d - timer_ms for d in fired], dtype="int64"),
                "message": [sid + RISING_SUFFIX] * len(fired),
            })

    return fn


def rising_alert_processing_time(
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    timer_ms: int = TIMER_MS,
    initial: float = 0.0,
    cancel_on_fall: bool = False,
    interval: str = "500 milliseconds",
) -> StreamingQuery:
    """The rising alert on wall-clock timers, as the sample job wrote it.

    A rise arms a timer ``timer_ms`` after the batch's processing time unless
    the sensor is armed; the first reading is compared with ``initial``
    (0.0). A fall clears the armed flag, and with ``cancel_on_fall=False``
    leaves the pending timer to fire anyway. One timer is pending per sensor
    at a time (a rise while one is pending keeps the earlier one). Output
    depends on the wall clock.
    """
    parsed = P.with_parsed(records, "value")
    valid = parsed.where(F.col("_p.reason").isNull()).select(
        "kafka_partition", "kafka_offset",
        F.col("_p.sensor_id").alias("sensor_id"), F.col("_p.temperature").alias("temperature"),
    )
    alerts = valid.groupBy("sensor_id").applyInPandasWithState(
        _wall_clock_rising(timer_ms, initial, cancel_on_fall), _WALL_OUT, _WALL_STATE, "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    w = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    return w.trigger(processingTime=interval).start(f"{out_dir}/alerts")
