"""Mapping with a resource of the task's own: set up before its first row, torn down after its last.

For work that needs a connection, a model or a file open. The caller supplies all three
steps. Rows travel as Arrow batches, so nulls, NaN and 64-bit integers keep their values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def struct_of(schema: str | T.StructType) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)


@dataclass(frozen=True)
class TaskMapper:
    """What to do in each task.

    ``set_up`` gets the task's index and returns the resource. ``map`` gets the resource
    and a batch of rows and returns a batch; ``by_row`` makes one of a function of a
    single row. ``tear_down`` gets the resource, also when mapping fails.
    """

    set_up: Callable[[int], Any]
    map: Callable[[Any, pa.RecordBatch], pa.RecordBatch]
    tear_down: Callable[[Any], None]


def by_row(function: Callable[[Any, dict[str, Any]], dict[str, Any]], schema: str | T.StructType) -> Callable[[Any, pa.RecordBatch], pa.RecordBatch]:
    """A batch mapping that calls ``function`` with the resource and each row; it returns a row of ``schema``."""
    fields = to_arrow_schema(struct_of(schema))

    def run(resource: Any, batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([function(resource, row) for row in batch.to_pylist()], fields)

    return run


def map_tasks(df: DataFrame, mapper: TaskMapper, schema: str | T.StructType) -> DataFrame:
    """Map all rows of ``df`` with ``mapper``; a task without rows sets up and tears down as well."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resource = mapper.set_up(TaskContext.get().partitionId())
        try:
            for batch in batches:
                yield mapper.map(resource, batch)
        finally:
            mapper.tear_down(resource)

    return df.mapInArrow(run, struct_of(schema))


def with_stored_value(readings: DataFrame, stored: DataFrame, fields_at_once: int = 1_000_000) -> DataFrame:
    """seq, sensor_id, temperature and stored: the value of the field called like the sensor, else null.

    ``stored`` has one row per field: field and value. Names are compared exactly. Every
    task holds the store, so one of more than ``fields_at_once`` fields is cut into
    parts, and each part maps the readings whose sensors it can hold.
    """
    parts = max(1, -(-stored.count() // fields_at_once))
    columns = readings.select("seq", "sensor_id", "temperature")
    schema = T.StructType([*columns.schema, T.StructField("stored", T.StringType())])
    out = None
    for part in range(parts):
        held = stored.where(F.pmod(F.xxhash64("field"), F.lit(parts)) == part).select("field", "value").toArrow()
        contents = readings.sparkSession.sparkContext.broadcast((held.column("field").to_pylist(), held.column("value").to_pylist()))
        rows = columns if parts == 1 else columns.where(F.pmod(F.xxhash64("sensor_id"), F.lit(parts)) == part)
        mapped = map_tasks(rows, _lookup(contents), schema)
        out = mapped if out is None else out.unionByName(mapped)
    return out


def _lookup(contents) -> TaskMapper:
    def look_up(store: dict[str, str], batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [store.get(sensor) for sensor in batch.column("sensor_id").to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.string())], names=[*batch.schema.names, "stored"])

    return TaskMapper(lambda task: dict(zip(*contents.value, strict=True)), look_up, dict.clear)
