"""A generic per-key fold in arrival order, for logic no built-in expression states.

``step(row, state) -> (output_rows, new_state)`` is called once per row of a key,
in order. Rows are hash-partitioned by key and sorted inside each partition,
then streamed through the fold batch by batch: memory holds one Arrow batch and
one state, never a whole group. A user function can't be split between tasks,
so one key is folded by one task; for sums, maxima, previous values and counters
the segmented scans in ``kelvin.operators.keyed`` spread even a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kelvin.operators.task_map import struct_of

Step = Callable[[dict[str, Any], Any], tuple[list[dict[str, Any]], Any]]


def keyed_fold(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    step: Step,
    schema: str | T.StructType,
    initial_state: Any = None,
    dedup_on: str | None = None,
) -> DataFrame:
    """Fold each key's rows in ``order_by`` order; ``dedup_on`` skips repeated values of that column.

    Rows reach ``step`` as Arrow holds them: a null is None, and 64-bit integers keep all digits.
    """
    keys, order_by = list(keys), list(order_by)
    struct = struct_of(schema)
    fields = to_arrow_schema(struct)

    def run(batches):
        current = object()
        state = initial_state
        last = object()
        for batch in batches:
            out: list[dict[str, Any]] = []
            for row in batch.to_pylist():
                k = tuple(row[c] for c in keys)
                if k != current:
                    current, state, last = k, initial_state, object()
                if dedup_on is not None:
                    if row[dedup_on] == last:
                        continue
                    last = row[dedup_on]
                emitted, state = step(row, state)
                out.extend(emitted)
            if out:
                yield pa.RecordBatch.from_pylist(out, fields)

    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return ordered.mapInArrow(run, schema=struct)


def jump_fold(threshold: float) -> Step:
    """The jump alert as a fold step: state is the previous temperature."""

    def step(row, previous):
        t = row["temperature"]
        out = []
        if previous is not None and not math.isnan(t) and not math.isnan(previous):
            if abs(t - previous) > threshold:
                out.append(
                    {"seq": row["seq"], "sensor_id": row["sensor_id"], "previous": previous, "temperature": t}
                )
        return out, t

    return step
