"""Shared fixtures: one local Spark session, the test tables and a DuckDB view of them."""

from __future__ import annotations

import math
import os
import tempfile
import time

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

# Timestamps collected from Spark are rendered in the process time zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["readings", "reading_lines", "text_lines", "topic_records", "landing_files", "temperature", "sensor_hash"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("kelvin-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoint")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return ("null",)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return ("nan",)
        # Sums of doubles depend on the order of addition in their last digits.
        return ("num", float(f"{v:.11g}"))
    if isinstance(v, (int, np.integer)) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return ("list", tuple(_cell(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return ("ts", v.tz_localize(None) if v.tzinfo else v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return ("ts", pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v))
    return ("val", v)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    """Spark's rows equal DuckDB's for ``sql``: same columns, same multiset of rows."""
    got = spark_df.collect()
    cur = duck(tables_dir).execute(sql)
    want = cur.fetchall()
    assert spark_df.columns == [d[0] for d in cur.description]
    assert len(got) == len(want)
    assert rows_of(got) == rows_of(want)
