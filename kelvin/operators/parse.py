"""Ingest of reading lines: text as landed, typed readings, and the quarantine of bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.functions.parsing import (
    control_trim,
    failure_reason,
    split_fields,
    valid_temperature,
    valid_timestamp,
)

FAIL = "fail"
QUARANTINE = "quarantine"


def text_scan(lines: DataFrame) -> DataFrame:
    """One row per stored line, exactly as written: file_name, line_no, value."""
    return lines.select("file_name", "line_no", F.col("line").alias("value"))


def with_parsed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_p``: struct (sensor_id, ts, temperature, reason) parsed from ``line_col``.

    The parse runs in stages, each a projection of the one before (split,
    trim, typed fields, reason), and its result leaves through a one-row
    generator. The optimizer moves no filter on generated columns below a
    generator, so filters on the parse stay after it: each step is evaluated
    once per line. A small input in one file can be repartitioned by the caller.
    """
    line = F.col(line_col)
    staged = (
        lines
        .withColumn("_fields", split_fields(line))
        .withColumn("_n", F.when(line.isNotNull(), F.size("_fields")))
        .withColumn("_sid", control_trim(F.get("_fields", 0)))
        .withColumn("_ts_text", control_trim(F.get("_fields", 1)))
        .withColumn("_temp_text", control_trim(F.get("_fields", 2)))
        .withColumn("_ts", valid_timestamp(F.col("_ts_text")))
        .withColumn("_temp", valid_temperature(F.col("_temp_text")))
        .withColumn("_reason", failure_reason(F.col("_n"), F.col("_ts"), F.col("_temp")))
    )
    valid = F.col("_reason").isNull()
    result = F.struct(
        F.when(valid, F.col("_sid")).alias("_p_sensor_id"),
        F.when(valid, F.col("_ts")).alias("_p_ts"),
        F.when(valid, F.col("_temp")).alias("_p_temperature"),
        F.col("_reason").alias("_p_reason"),
    )
    generated = staged.select(*[F.col(c) for c in lines.columns], F.inline(F.array(result)))
    return generated.select(
        *[F.col(c) for c in lines.columns],
        F.struct(
            F.col("_p_sensor_id").alias("sensor_id"),
            F.col("_p_ts").alias("ts"),
            F.col("_p_temperature").alias("temperature"),
            F.col("_p_reason").alias("reason"),
        ).alias("_p"),
    )


def _fail_on_invalid(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    # A filter, unlike a projected column, can't be pruned away by the optimizer,
    # so every row is checked whatever the caller selects afterwards.
    check = F.when(
        F.col("_p.reason").isNull(), F.lit(True)
    ).otherwise(
        F.raise_error(F.concat(F.lit("invalid reading line at "), F.concat_ws(":", *keep), F.lit(": "), F.col("_p.reason")))
    )
    return parsed.where(check)


def valid_readings(
    lines: DataFrame,
    keep: tuple[str, ...] = ("file_name", "line_no"),
    on_error: str = FAIL,
    line_col: str = "line",
) -> DataFrame:
    """Typed readings (``keep`` columns, sensor_id, ts, temperature) from reading lines.

    ``on_error='fail'`` fails the job on the first invalid line; ``'quarantine'``
    drops invalid lines here, and ``rejected_lines`` returns them.
    """
    parsed = with_parsed(lines, line_col)
    if on_error == FAIL:
        parsed = _fail_on_invalid(parsed, keep)
    elif on_error == QUARANTINE:
        parsed = parsed.where(F.col("_p.reason").isNull())
    else:
        raise ValueError(f"on_error must be {FAIL!r} or {QUARANTINE!r}")
    return parsed.select(
        *keep,
        F.col("_p.sensor_id").alias("sensor_id"),
        F.col("_p.ts").alias("ts"),
        F.col("_p.temperature").alias("temperature"),
    )


def parse_readings(lines: DataFrame, on_error: str = FAIL) -> DataFrame:
    """file_name, line_no, sensor_id, ts, temperature for each valid line, copies included."""
    return valid_readings(lines, on_error=on_error)


def rejected_lines(
    lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"), line_col: str = "line"
) -> DataFrame:
    """The quarantine: ``keep`` columns, the line unchanged and the first reason it fails."""
    parsed = with_parsed(lines, line_col)
    return parsed.where(F.col("_p.reason").isNotNull()).select(
        *keep, F.col(line_col).alias("line"), F.col("_p.reason").alias("reason")
    )


def split_valid_and_rejected(
    lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"), line_col: str = "line"
) -> tuple[DataFrame, DataFrame]:
    """Both outputs of one parse, for jobs that write the readings and the quarantine."""
    return (
        valid_readings(lines, keep=keep, on_error=QUARANTINE, line_col=line_col),
        rejected_lines(lines, keep=keep, line_col=line_col),
    )
