"""Writing records as UTF-8 text lines into time-bucket folders.

Lines land under one folder per bucket (``bucket=yyyy-MM-dd--HH`` for the
UTC hour), in part files that roll after ``max_records_per_file`` lines.
Spark's commit protocol publishes a part file only when its task and job
commit, so readers never see a cut file.  Rows are range-partitioned by
bucket and arrival order before writing: a busy hour is spread over several
tasks (and files), while quiet hours share one.

A bounded write refuses an existing folder rather than replacing it; a
continuous write uses the file sink, whose log and checkpoint make a
restart repeat and lose nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicktide.streaming import sinks

READ_SCHEMA = "value string, bucket string"


def write_bucketed_lines(
    lines: DataFrame,
    out_dir: str,
    bucket_col: str = "bucket",
    line_col: str = "line",
    order_col: str | None = "seq",
    max_records_per_file: int = 100_000,
    partitions: int | None = None,
) -> None:
    """Write ``line_col`` as text under one folder per ``bucket_col`` value."""
    order = [bucket_col] + ([order_col] if order_col else [])
    n = partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select(lines[line_col].alias("value"), lines[bucket_col].alias("bucket"))
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("bucket")
        .text(out_dir)
    )


def stream_bucketed_lines(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    bucket_col: str = "bucket",
    line_col: str = "line",
    max_records_per_file: int = 100_000,
    available_now: bool = True,
) -> StreamingQuery:
    """Continuously write ``line_col`` under one folder per ``bucket_col`` value."""
    return sinks.run(
        lines.select(lines[line_col].alias("value"), lines[bucket_col].alias("bucket")),
        checkpoint,
        "append",
        path=out_dir,
        fmt="text",
        partition_by=["bucket"],
        available_now=available_now,
        options={"maxRecordsPerFile": max_records_per_file},
    )


def read_bucketed_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read written lines back: bucket (the folder's value), line."""
    df = spark.read.schema(READ_SCHEMA).option("lineSep", "\n").text(out_dir)
    return df.select("bucket", df["value"].alias("line"))
