"""Read the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kelvin.schemas import TABLES
from kelvin.session import use_utc


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, ``<tables_dir>/<name>.parquet``, read with its declared schema.

    Parquet keeps filters and column pruning at the scan, so callers select and
    filter freely.
    """
    use_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
