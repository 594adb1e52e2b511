"""A table keyed by some columns that streaming steps update in place.

The rows are spread by a hash of their key over a fixed number of parts, and a step
rewrites only the parts that hold a key it changes. Each part has two places: a step
reads one and writes the other, and then records which of them counts. A step that
fails halfway, or runs again after a restart, finds what it started from untouched and
writes the same rows. The table takes twice the room of its rows, however many steps it saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelvin.streaming.carry import BatchCarry

_PLACE = "_place"
_UNUSED = -1


class KeyedTable:
    """``parts`` is fixed by the first step; each is written by one task, so choose it by the expected rows."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: list[str], parts: int = 16):
        self._spark, self._keys, self._parts = spark, keys, parts
        self._schema = T.StructType.fromDDL(schema)
        self._rows = f"{folder}/rows"
        self._in_use = BatchCarry(spark, f"{folder}/in_use")

    def before(self, batch_id: int) -> DataFrame:
        """The rows that a step starts from."""
        return self._read(self._in_use.before(batch_id, []))

    def latest(self) -> DataFrame:
        """The rows after the last finished step."""
        return self._read(self._in_use.latest([]))

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Put in ``changes``, one row for each key, in place of the rows with their keys."""
        sides = self._in_use.before(batch_id, []) or [_UNUSED] * self._parts
        changes = changes.select(*self._schema.names).persist()
        try:
            part = self._part(len(sides))
            # At most one row for each part comes back.
            touched = {row[0] for row in changes.select(part).distinct().collect()}
            kept = self._read([side if i in touched else _UNUSED for i, side in enumerate(sides)])
            sides = [1 - max(side, 0) if i in touched else side for i, side in enumerate(sides)]
            place = part * 2 + F.get(F.array(*map(F.lit, sides)), part)
            rows = kept.join(changes, self._keys, "left_anti").unionByName(changes).withColumn(_PLACE, place)
            if touched:
                rows.repartition(_PLACE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                    _PLACE
                ).parquet(self._rows)
            self._in_use.store(batch_id, sides)
        finally:
            changes.unpersist()

    def _part(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(*self._keys), F.lit(parts)).cast("int")

    def _read(self, sides: list[int]) -> DataFrame:
        places = [2 * part + side for part, side in enumerate(sides) if side != _UNUSED]
        if not places:
            return self._spark.createDataFrame([], self._schema)
        stored = T.StructType([*self._schema.fields, T.StructField(_PLACE, T.IntegerType())])
        return self._spark.read.schema(stored).parquet(self._rows).where(F.col(_PLACE).isin(places)).drop(_PLACE)
