"""Per-sensor folds in arrival order: running sums, the rolling reduce and jump alerts.

Each is a scan over a sensor's readings in ``seq`` order. The scans run on
(sensor, seq bucket) window partitions with the totals of earlier buckets
carried in (``kelvin.plans.segmented``), so a sensor holding a large share of
all rows is still spread over many tasks. Redelivered copies (same seq) are cut
inside the same exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelvin.plans.segmented import (
    BUCKET,
    Buckets,
    DEFAULT_ROWS_PER_BUCKET,
    carry_from_earlier_buckets,
    earlier_buckets,
    first_bucket,
    in_bucket,
    keyed_segments,
    plan_buckets,
    running_in_bucket,
)

KEY = ["sensor_id"]


def _readings_with_temperature(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("temperature").isNotNull())


def rolling_sum(readings: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """seq, sensor_id, the sensor's first ts_ms, and the running temperature total.

    Doubles are added as they are: NaN, or both infinities, make the total NaN
    from there on.
    """
    readings = _readings_with_temperature(readings).select("seq", "sensor_id", "ts_ms", "temperature")
    buckets = plan_buckets(readings, "seq", rows_per_bucket)
    seg = keyed_segments(readings, KEY, "seq", buckets=buckets)
    summaries = {"_sum": F.sum("temperature"), "_first_ts": F.min_by("ts_ms", "seq"), "_first_seq": F.min("seq")}
    carries = {
        "_c_sum": F.sum("_sum").over(earlier_buckets(KEY)),
        "_c_first_ts": F.first("_first_ts").over(first_bucket(KEY)),
        "_c_first_seq": F.first("_first_seq").over(first_bucket(KEY)),
    }
    joined = carry_from_earlier_buckets(seg, KEY, summaries, carries, buckets.rows)
    total = F.coalesce("_c_sum", F.lit(0.0)) + F.sum("temperature").over(running_in_bucket(KEY, "seq"))
    return joined.select(
        "seq",
        "sensor_id",
        # The first reading's own ts_ms, so that both sides of the join read the same columns.
        F.when(F.col("seq") == F.col("_c_first_seq"), F.col("ts_ms")).otherwise(F.col("_c_first_ts")).alias("ts_ms"),
        total.alias("running_temperature"),
    )


def rolling_reduce(
    readings: DataFrame, increment: float = 10.0, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """The sample reduce: first reading unchanged; the n-th gives (first ts + n - 1, t + increment)."""
    readings = _readings_with_temperature(readings).select("seq", "sensor_id", "ts_ms", "temperature")
    buckets = plan_buckets(readings, "seq", rows_per_bucket)
    seg = keyed_segments(readings, KEY, "seq", buckets=buckets)
    summaries = {"_rows": F.count("temperature"), "_first_ts": F.min_by("ts_ms", "seq")}
    carries = {
        "_c_rows": F.sum("_rows").over(earlier_buckets(KEY)),
        "_c_first_ts": F.first("_first_ts").over(first_bucket(KEY)),
    }
    joined = carry_from_earlier_buckets(seg, KEY, summaries, carries, buckets.rows)
    n = F.coalesce(F.col("_c_rows"), F.lit(0)) + F.row_number().over(in_bucket(KEY, "seq"))
    return joined.select(
        "seq",
        "sensor_id",
        F.when(n == 1, F.col("ts_ms")).otherwise(F.col("_c_first_ts") + n - 1).alias("ts_ms"),
        F.when(n == 1, F.col("temperature"))
        .otherwise(F.col("temperature") + F.lit(increment))
        .alias("temperature"),
    )


def with_previous(
    readings: DataFrame,
    keys: list[str] = KEY,
    order_col: str = "seq",
    value: str = "temperature",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    dedup: bool = True,
    buckets: Buckets | None = None,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``previous``: the key's preceding ``value`` in order (null for its first row).

    With ``keep_bucket`` the rows keep their bucket column, by which they stay
    partitioned, so that further scans need no exchange.
    """
    buckets = buckets or plan_buckets(readings, order_col, rows_per_bucket)
    seg = keyed_segments(readings, keys, order_col, dedup=dedup, buckets=buckets)
    # The last row is kept whole, so that both sides of the join read the same columns.
    last = F.max_by(F.struct(*[c for c in readings.columns if c not in keys]), order_col)
    joined = carry_from_earlier_buckets(
        seg, keys, {"_last": last}, {"_c_last": F.lag(f"_last.{value}").over(Window.partitionBy(*keys).orderBy(BUCKET))},
        buckets.rows,
    )
    prev_in = F.lag(value).over(in_bucket(keys, order_col))
    first_in = F.row_number().over(in_bucket(keys, order_col)) == 1
    return joined.withColumn(
        "previous", F.when(first_in, F.col("_c_last")).otherwise(prev_in)
    ).drop("_c_last", *([] if keep_bucket else [BUCKET]))


def jump_condition(previous: Column, current: Column, threshold: float) -> Column:
    """|current - previous| above threshold; a NaN on either side never alerts."""
    diff = F.abs(current - previous)
    return diff.isNotNull() & ~F.isnan(diff) & (diff > F.lit(threshold))


def jump_alert(
    readings: DataFrame,
    threshold: float = 10.0,
    initial: float | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    extra: tuple[str, ...] = (),
    buckets: Buckets | None = None,
) -> DataFrame:
    """seq, sensor_id, previous, temperature (and ``extra`` columns) for each jump above ``threshold``.

    A sensor's first reading only sets state, unless ``initial`` is given, in
    which case it is compared with that value (the zero-start variant).
    """
    prev = with_previous(
        _readings_with_temperature(readings).select("seq", "sensor_id", "temperature", *extra),
        rows_per_bucket=rows_per_bucket,
        buckets=buckets,
    )
    previous = F.col("previous")
    if initial is not None:
        previous = F.coalesce(previous, F.lit(float(initial)))
    return prev.select("seq", "sensor_id", previous.alias("previous"), "temperature", *extra).where(
        jump_condition(F.col("previous"), F.col("temperature"), threshold)
    )


def jump_alert_zero_start(
    readings: DataFrame, threshold: float = 10.0, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """As ``jump_alert``, with each sensor's first reading compared with 0.0."""
    return jump_alert(readings, threshold, initial=0.0, rows_per_bucket=rows_per_bucket)
