"""Streaming sources: folders where files land over time.

Every source declares its schema; nothing is inferred.  Folders are read
recursively so date or hour sub-folders need no partition discovery, and
``max_files_per_trigger`` bounds each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide import schemas
from clicktide.sources.text_files import relative_name, split_lines


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    r = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r


def parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in ``folder``, read with ``schema``."""
    return _reader(spark, max_files_per_trigger).schema(schema).parquet(folder)


def click_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Click files (seq, user_name, url, ts_ms, arrival_ms) landing in ``folder``."""
    return parquet_stream(spark, folder, schemas.CLICK_EVENTS, max_files_per_trigger)


def behavior_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed behaviour files (seq, user_id, ..., ts_ms) landing in ``folder``."""
    return parquet_stream(spark, folder, schemas.USER_BEHAVIOR, max_files_per_trigger)


def text_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per line of text files landing in ``folder``: file_name, value.

    Lines end at line feeds only, so other control characters stay in the line.
    """
    df = _reader(spark, max_files_per_trigger).option("lineSep", "\n").text(folder)
    return df.select(relative_name(F.col("_metadata.file_path"), folder).alias("file_name"), "value")


def split_line_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One row per line of text files landing in ``folder``: file_name, split, line.

    ``numbered_lines`` turns a micro-batch of it into numbered lines; a file
    lies in one micro-batch.
    """
    return split_lines(_reader(spark, max_files_per_trigger).option("lineSep", "\n").text(folder), folder)
