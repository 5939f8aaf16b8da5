"""Parquet table readers with declared schemas.

A data folder holds one ``<table>.parquet`` file or folder per table.  The
readers only declare the scan; Catalyst prunes the columns a job does not use
and pushes its filters into the parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its fixed schema."""
    return spark.read.schema(schemas.BY_TABLE[name]).parquet(table_path(data_dir, name))


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click table with ``ts`` (event time) as a timestamp next to ``ts_ms``."""
    return read_table(spark, data_dir, "click_events").withColumn(
        "ts", F.timestamp_millis("ts_ms")
    )


def behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour log with ``ts`` (event time) as a timestamp next to ``ts_ms``."""
    return read_table(spark, data_dir, "user_behavior").withColumn(
        "ts", F.timestamp_millis("ts_ms")
    )
