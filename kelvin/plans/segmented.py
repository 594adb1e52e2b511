"""Ordered scans that stay parallel: prefix maxima, running sums and previous values.

A watermark is the maximum event time over *all* earlier arrivals, and a
per-sensor running total runs over all of a sensor's earlier readings. Written
as one window ordered by arrival, either puts every row (or every row of a hot
sensor) into a single task. Here the arrival order is cut into buckets of
consecutive ``seq`` values:

1. each (key, bucket) is a window partition of bounded size, scanned in order;
2. each (key, bucket) is summarised (maximum, last value, sums, counts);
3. a small window over the summaries carries the totals of all earlier buckets;
4. the carried value is joined back and combined with the in-bucket scan.

The summaries hold one row per (key, bucket). Keys and buckets both grow with the
rows, so of many small keys there are nearly as many summaries as rows, and step 3
takes more tasks for more rows too. The global carry (no key) holds one row per
bucket, a number the planner bounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per bucket: large enough to keep the summaries small, small enough
# that one (hot key, bucket) window partition fits comfortably in a task.
DEFAULT_ROWS_PER_BUCKET = 1_000_000

BUCKET = "_bucket"

# Rows that one task sorts or groups at a time, so that its memory doesn't grow with the table.
ROWS_PER_TASK = 500_000


# Size of the sketch that finds the limits; its rank error is a few 100,000ths of all rows.
SKETCH_SIZE = 65_535
# Up to this many limits are compared one by one in generated code, more by bisection.
COMPARED_ONE_BY_ONE = 16


@dataclass(frozen=True)
class Buckets:
    """Ranges of the order column that hold about as many rows each; ``limits`` start all but the first.

    ``rows`` is how many rows they were planned for.
    """

    order_col: str
    limits: tuple[int, ...] = ()
    rows: int = 0

    @property
    def count(self) -> int:
        return len(self.limits) + 1

    def column(self) -> Column:
        """The row's bucket, from 0: how many limits are at or below its order value. Never null."""
        value = F.col(self.order_col)
        if len(self.limits) <= COMPARED_ONE_BY_ONE:
            passed = [(value >= F.lit(limit)).cast("long") for limit in self.limits]
            return F.coalesce(reduce(Column.__add__, passed, F.lit(0).cast("long")), F.lit(0).cast("long"))
        limits = F.split(F.lit(",".join(map(str, self.limits))), ",").cast("array<bigint>")
        steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(self.limits).bit_length()))])
        found = F.reduce(
            steps, F.lit(0), lambda at, step: F.when(F.get(limits, at + step - 1) <= value, at + step).otherwise(at)
        )
        return F.coalesce(found.cast("long"), F.lit(0).cast("long"))


def plan_buckets(df: DataFrame, order_col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Buckets:
    """Choose bucket limits so that each bucket holds about ``rows_per_bucket`` rows.

    The limits are quantiles of the order column, so gaps and outliers in it don't
    matter. Rows that share an order value share a bucket. The aggregates read that
    column alone.
    """
    rows = df.agg(F.count(order_col)).first()[0]
    count = -(-rows // max(1, rows_per_bucket))
    if count <= 1:
        return Buckets(order_col, rows=rows)
    ranks = ", ".join(f"{i / count}D" for i in range(1, count))
    sketch = f"kll_sketch_agg_bigint(`{order_col}`, {SKETCH_SIZE})"
    limits = df.agg(F.expr(f"kll_sketch_get_quantile_bigint({sketch}, array({ranks}))")).first()[0]
    return Buckets(order_col, tuple(sorted(set(limits))), rows)


def spread(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """Hash-partition ``df`` by ``columns`` over enough tasks for ``rows`` rows, about ROWS_PER_TASK each at most.

    So few rows that one task can take them all are left to Spark to put together.
    """
    if rows <= ROWS_PER_TASK:
        return df.repartition(*columns)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // ROWS_PER_TASK)), *columns)


def exclusive_prefix_max(
    df: DataFrame,
    order_col: str,
    values: dict[str, Column],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    dedup: bool = True,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Add, for each ``name: value``, the maximum of ``value`` over rows with a smaller ``order_col``.

    A result is null while no earlier row has a non-null value. Rows sharing an
    order value are exact copies; with ``dedup`` one of them is kept. Several
    maxima share one exchange. ``buckets`` planned once for an input serve any
    filtered part of it.
    """
    buckets = buckets or plan_buckets(df, order_col, rows_per_bucket)
    tmp = {name: f"_v_{i}" for i, name in enumerate(values)}
    b = df.withColumn(BUCKET, buckets.column())
    for name, value in values.items():
        b = b.withColumn(tmp[name], value)
    per_bucket = b.groupBy(BUCKET).agg(*[F.max(t).alias(f"{t}_b") for t in tmp.values()])
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        BUCKET, *[F.max(f"{t}_b").over(earlier).alias(f"{t}_c") for t in tmp.values()]
    )
    w = Window.partitionBy(BUCKET).orderBy(order_col)
    scanned = b.repartition(BUCKET).select(
        "*",
        *[F.max(t).over(w.rangeBetween(Window.unboundedPreceding, -1)).alias(f"{t}_i")
          for t in tmp.values()],
        F.lag(order_col).over(w).alias("_prev_order"),
    )
    if dedup:
        scanned = scanned.where(
            F.col("_prev_order").isNull() | (F.col("_prev_order") != F.col(order_col))
        )
    out = scanned.join(carry, BUCKET, "left")
    for name, t in tmp.items():
        out = out.withColumn(name, F.greatest(f"{t}_i", f"{t}_c"))
    drop = [BUCKET, "_prev_order"] + [f"{t}{s}" for t in tmp.values() for s in ("", "_i", "_c")]
    return out.drop(*drop)


def keyed_segments(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    dedup: bool = True,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Hash-partition rows by (keys, bucket of order_col), one exchange for everything after.

    Rows without a key or order value take no part.
    With ``dedup``, rows sharing an order value (exact copies) are cut to one.
    ``buckets`` planned once for an input serve any filtered part of it.
    """
    buckets = buckets or plan_buckets(df, order_col, rows_per_bucket)
    # Filtered here, since the join with the carries would filter only one of its sides early.
    for name in (*keys, order_col):
        df = df.where(F.col(name).isNotNull())
    seg = spread(df.withColumn(BUCKET, buckets.column()), buckets.rows, *keys, BUCKET)
    if dedup:
        w = Window.partitionBy(*keys, BUCKET).orderBy(order_col)
        seg = seg.withColumn("_prev_order", F.lag(order_col).over(w)).where(
            F.col("_prev_order").isNull() | (F.col("_prev_order") != F.col(order_col))
        ).drop("_prev_order")
    return seg


def carry_from_earlier_buckets(
    seg: DataFrame,
    keys: list[str],
    summaries: dict[str, Column],
    carries: dict[str, Column],
    rows: int,
) -> DataFrame:
    """Join to each (key, bucket) the combination of the key's earlier buckets.

    ``summaries`` are aggregates per (key, bucket); ``carries`` are window
    expressions over them, written with ``earlier_buckets`` or ``first_bucket``.
    ``rows`` is how many rows ``seg`` was planned for. If the summaries and the
    caller's result need the same columns of ``seg``, Spark reads and shuffles the
    rows once for both.
    """
    summary = seg.groupBy(*keys, BUCKET).agg(*[c.alias(n) for n, c in summaries.items()])
    if rows > ROWS_PER_TASK * int(seg.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        summary = spread(summary, rows, *keys)
    carry = summary.select(*keys, BUCKET, *[c.alias(n) for n, c in carries.items()])
    return seg.join(carry, [*keys, BUCKET])


def earlier_buckets(keys: list[str]) -> Window:
    """Frame over a key's summaries: every bucket before this one."""
    return Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)


def first_bucket(keys: list[str]) -> Window:
    """Frame over a key's summaries from its first bucket through this one."""
    return Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, 0)


def in_bucket(keys: list[str], order_col: str) -> Window:
    """A key's rows of one bucket in order (partition matches ``keyed_segments``)."""
    return Window.partitionBy(*keys, BUCKET).orderBy(order_col)


def running_in_bucket(keys: list[str], order_col: str) -> Window:
    return in_bucket(keys, order_col).rowsBetween(Window.unboundedPreceding, 0)
