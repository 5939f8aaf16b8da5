"""Jobs over raw behaviour CSV lines (``behavior_csv``).

The lines are parsed by position (``clicktide.sources.behavior_csv``); bad
lines are skipped by the analytics and kept, with their reason, by
``behavior_csv_rejects``.  Every good line counts, repeated lines included,
because a raw line carries no record identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.reports import hot_items_board
from clicktide.functions.timefmt import ts_text, utc_day
from clicktide.operators.ranking import top_n
from clicktide.operators.windows import window_count, window_distinct_count
from clicktide.sources import behavior_csv as csv
from clicktide.sources.tables import read_table

ACTIVE_LABEL = "Active Users Per 10 minutes"
HOURLY_LABEL = "Hourly Active Users"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_csv")


def behavior_csv_scan(spark: SparkSession, data_dir: str, on_bad: str = "skip") -> DataFrame:
    """Typed records of the good lines: file_name, line_no, user_id, item_id,
    category_id, behavior, ts."""
    return csv.good_records(_lines(spark, data_dir), on_bad)


def behavior_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the bad lines: file_name, line_no, line, reason."""
    return csv.rejects(_lines(spark, data_dir))


def hot_items_from_records(
    records: DataFrame, n: int = 5, size: str = "1 hour", slide: str = "5 minutes"
) -> DataFrame:
    """Top ``n`` items by page-view lines per sliding window.

    Columns: window_end, rank, item_id, view_count.
    """
    pv = records.where(F.col("behavior") == "pv").select("item_id", "ts")
    counts = window_count(pv, ["item_id"], "ts", size, slide, "view_count")
    ranked = top_n(
        counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id").asc()], n
    )
    return ranked.select("window_end", "rank", "item_id", "view_count")


def hot_items_report(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Hot items per window read from raw CSV lines."""
    return hot_items_from_records(csv.good_records(_lines(spark, data_dir)), **kw)


def hot_items_leaderboard_text(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """One text report per window: window_end, report."""
    return hot_items_board(hot_items_report(spark, data_dir, **kw))


def active_users_from_records(
    records: DataFrame, size: str = "10 minutes", label: str = ACTIVE_LABEL
) -> DataFrame:
    """Distinct users per tumbling window with a label: label, window_start,
    window_end, active_users."""
    counts = window_distinct_count(
        records.select("user_id", "ts"), "user_id", "ts", size, count_col="active_users"
    )
    return counts.select(F.lit(label).alias("label"), "window_start", "window_end", "active_users")


def active_users_line(df: DataFrame) -> DataFrame:
    """Adds ``{label} Window: {start}-----{end} Active Users: {n}``."""
    return df.withColumn(
        "line",
        F.format_string(
            "%s Window: %s-----%s Active Users: %d",
            F.col("label"),
            ts_text("window_start"),
            ts_text("window_end"),
            F.col("active_users"),
        ),
    )


def active_users_report(
    spark: SparkSession, data_dir: str, size: str = "10 minutes", label: str = ACTIVE_LABEL
) -> DataFrame:
    return active_users_from_records(csv.good_records(_lines(spark, data_dir)), size, label)


def hourly_active_users_report(
    spark: SparkSession, data_dir: str, size: str = "1 hour", label: str = HOURLY_LABEL
) -> DataFrame:
    return active_users_from_records(csv.good_records(_lines(spark, data_dir)), size, label)


def frequent_users_from_records(records: DataFrame, threshold: int = 3) -> DataFrame:
    """Users with more than ``threshold`` good lines on a UTC day:
    user_id, day, visit_count."""
    ms = F.unix_millis("ts")
    counts = records.groupBy("user_id", utc_day(ms).alias("day")).agg(
        F.count(F.lit(1)).alias("visit_count")
    )
    return counts.where(F.col("visit_count") > threshold)


def frequent_users_line(df: DataFrame) -> DataFrame:
    """Adds ``Frequent User: {user} Visit Count: {n}``."""
    return df.withColumn(
        "line",
        F.format_string("Frequent User: %s Visit Count: %d", F.col("user_id"), F.col("visit_count")),
    )


def frequent_users_report(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    return frequent_users_from_records(csv.good_records(_lines(spark, data_dir)), threshold)
