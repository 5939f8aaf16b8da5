"""Word counting over text lines (``text_lines`` or a folder of text files).

Lines are split at single spaces with the classic split rule
(``clicktide.functions.text``).  Counting is a ``groupBy(word)``, which
combines map-side, so the empty token and other very common words cost one
partial row per task.

The running count (1, 2, ... n for a word seen n times) needs no input
order: it is generated from the final counts.  A word seen a billion times
must not be expanded by one task, so each count is first cut into ranges of
at most ``chunk_rows`` numbers, the ranges are spread over the cluster, and
each range is expanded where it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.text import split_tokens
from clicktide.sources.tables import read_table

DEFAULT_CHUNK_ROWS = 1 << 20


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokenize_of(df: DataFrame) -> DataFrame:
    """One row per token: file_name, line_no, position (0-based), token."""
    return df.select(
        "file_name",
        "line_no",
        F.posexplode(split_tokens("value")).alias("position", "token"),
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_of(_lines(spark, data_dir))


def words_of(df: DataFrame) -> DataFrame:
    """One row per token occurrence: word."""
    return df.select(F.explode(split_tokens("value")).alias("word"))


def token_pairs_of(df: DataFrame) -> DataFrame:
    """``(word, 1)`` per token: word, one."""
    return words_of(df).select("word", F.lit(1).cast("long").alias("one"))


def token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_pairs_of(_lines(spark, data_dir))


def word_count_final_of(df: DataFrame) -> DataFrame:
    """Total occurrences per word: word, count."""
    return words_of(df).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_final(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_final_of(_lines(spark, data_dir))


def running_from_totals(
    totals: DataFrame,
    key: str,
    total_col: str,
    out_col: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    partitions: int | None = None,
) -> DataFrame:
    """Expand per-key totals into rows ``1..total`` per key, in bounded pieces."""
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    c = F.lit(chunk_rows).cast("long")
    pieces = totals.select(
        key,
        total_col,
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(total_col) - 1) / c))).alias("_piece"),
    )
    if partitions is None:
        partitions = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = pieces.repartition(partitions, key, "_piece")
    return spread.select(
        key,
        F.explode(
            F.sequence(
                F.col("_piece") * c + 1, F.least(F.col(total_col), (F.col("_piece") + 1) * c)
            )
        ).alias(out_col),
    )


def word_count_running_of(df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Running count per word occurrence: word, count1 (1..n per word)."""
    totals = word_count_final_of(df)
    return running_from_totals(totals, "word", "count", "count1", chunk_rows)


def word_count_running(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return word_count_running_of(_lines(spark, data_dir), **kw)


VIEW_NAME = "word_counts"

# The running-count filter as SQL text over the registered view.
FILTER_SQL = "SELECT word, count1 FROM {view} WHERE count1 > {min_count}"


def register_running_view(running: DataFrame, view: str = VIEW_NAME) -> None:
    """Register the running word count as a temporary view with columns word, count1."""
    running.toDF("word", "count1").createOrReplaceTempView(view)


def filter_by_expression(spark: SparkSession, view: str = VIEW_NAME, min_count: int = 1) -> DataFrame:
    """The view filtered with the expression API: count1 > min_count."""
    return spark.table(view).select("word", "count1").where(F.col("count1") > min_count)


def filter_by_sql(spark: SparkSession, view: str = VIEW_NAME, min_count: int = 1) -> DataFrame:
    """The same filter written as SQL text."""
    return spark.sql(FILTER_SQL.format(view=view, min_count=int(min_count)))


def word_count_view_filter(spark: SparkSession, data_dir: str, min_count: int = 1) -> DataFrame:
    """Running word count registered as a view and filtered by SQL (count1 > 1)."""
    register_running_view(word_count_running_of(_lines(spark, data_dir)))
    return filter_by_sql(spark, VIEW_NAME, min_count)


def to_changelog(df: DataFrame) -> DataFrame:
    """Insert-only changelog of a growing result: every row flagged ``is_add``."""
    return df.select(F.lit(True).alias("is_add"), "*")


def word_count_changelog(spark: SparkSession, data_dir: str, min_count: int = 1) -> DataFrame:
    return to_changelog(word_count_view_filter(spark, data_dir, min_count))
