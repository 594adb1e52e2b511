"""Session settings the jobs rely on, and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All times in the tables are UTC; day and hour buckets must be UTC too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, cut lineage and job outputs live below it, so that
    they survive the loss of any executor. The setting is read from the
    session; a job never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their outputs: the checkpoint root, else the session's table location.

    ``spark.sql.warehouse.dir`` is the folder Spark itself writes managed tables
    to, so a session without a checkpoint folder still writes outputs where
    the cluster keeps tables.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder below the output root for one run of ``job``."""
    return f"{output_root(spark)}/kelvin/{job}/{uuid.uuid4().hex}"
