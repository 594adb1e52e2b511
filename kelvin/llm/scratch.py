"""Intermediate tables in the cluster's shared folder, and column names that clash with no other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    What follows starts from the files: it reads only the columns it needs, and
    a lost executor costs no work done before them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, row: str) -> DataFrame:
    """``df`` with a number of its own for every row in the column ``row``.

    It is written out first: computed again, the rows could get other numbers.
    """
    return written(df.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
