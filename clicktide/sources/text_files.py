"""Reading folders of UTF-8 text files, one row per line.

Lines are split at line feeds only (``lineSep="\\n"``), so a carriage
return or other control character inside a line is kept as data.  The
folder is read recursively; ``file_name`` is each file's path relative to
the folder, recovered from the scan's ``_metadata.file_path``.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _folder_marker(folder: str) -> str:
    path = urlparse(folder).path if "://" in folder or folder.startswith("file:") else folder
    return path.rstrip("/") + "/"


def relative_name(file_path: Column, folder: str) -> Column:
    """Path of a scanned file (``_metadata.file_path``, URI-encoded) relative to ``folder``."""
    marker = _folder_marker(folder)
    decoded = F.url_decode(F.regexp_replace(file_path, r"\+", "%2B"))
    pos = F.instr(decoded, marker)
    return F.when(pos > 0, decoded.substr(pos + F.lit(len(marker)), F.length(decoded))).otherwise(
        decoded
    )


def text_reader(spark: SparkSession):
    """A ``DataFrameReader`` for line-feed separated text files, read recursively."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file under ``folder``: file_name, value."""
    df = text_reader(spark).text(folder)
    return df.select(
        relative_name(F.col("_metadata.file_path"), folder).alias("file_name"), "value"
    )


def split_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Lines of a text scan with their file and part of the file: file_name, split (its first byte), line."""
    return lines.select(
        relative_name(F.col("_metadata.file_path"), folder).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of every file from 1: file_name, line_no, line.

    ``lines`` comes from ``split_lines``, directly or as a micro-batch.  Spark
    reads a large file in splits, by several tasks.  The lines of each split are
    counted first, and the counts added up along the file say at which number a
    split starts, so no task reads more than a split.
    """
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    splits = placed.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("split")) - F.col("n")
    starts = splits.select("file_name", "split", (before + 1 - F.col("first")).alias("shift"))
    numbered = placed.join(starts, ["file_name", "split"])
    return numbered.select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_numbered_lines(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every line of every file under ``folder`` with its 1-based number."""
    reader = text_reader(spark)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return numbered_lines(split_lines(reader.text(folder), folder))
