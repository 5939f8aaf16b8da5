"""Click jobs built from user-supplied functions.

They show the extension points of ``clicktide.operators.custom`` on real
traffic.  Functions are given as Columns where Spark can express them; the
Python functions here do the same and show the other form.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.timefmt import ts_text
from clicktide.operators import custom
from clicktide.operators.dedup import one_per_seq
from clicktide.sources.tables import read_table
from clicktide.worker import ship_by_value

ship_by_value(__name__)


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_per_seq(read_table(spark, data_dir, "click_events"))


def url_section(urls: pd.Series) -> pd.Series:
    """First path segment of a url (``/item/5`` -> ``item``); null or '' for none."""
    def section(u):
        if u is None:
            return None
        path = urlsplit(u).path
        parts = [p for p in path.split("/") if p]
        return parts[0] if parts else ""

    return urls.map(section)


def section_column() -> Column:
    """``url_section`` as a Column."""
    path = F.regexp_replace("url", r"[?#].*$", "")
    return F.regexp_extract(path, "^/*([^/]*)", 1)


def custom_map_of(df: DataFrame, section: Column | Callable[[pd.Series], pd.Series] | None = None) -> DataFrame:
    """A user scalar function and a predicate on each click.

    ``section`` computes the section of the url, by default ``section_column()``;
    clicks of the monitoring probe are dropped.  Columns: seq, user_name, section.
    """
    section = section_column() if section is None else section
    kept = custom.filter_rows(df, F.col("user_name") != F.lit("svc_probe"))
    return custom.map_column(kept, section, ["url"], "section", "string", keep=["seq", "user_name"])


def custom_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return custom_map_of(_clicks(spark, data_dir))


def url_segments(row: dict) -> Iterator[tuple]:
    """One (position, segment) per path segment of a click's url; none for null."""
    url = row.get("url")
    if not url:
        return iter(())
    parts = [p for p in urlsplit(url).path.split("/") if p]
    return ((i, p) for i, p in enumerate(parts))


def segments_column() -> Column:
    """``url_segments`` as a Column: an array of (position, segment)."""
    path = F.regexp_replace("url", r"[?#].*$", "")
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    return F.transform(parts, lambda p, i: F.struct(i.alias("position"), p.alias("segment")))


def custom_flat_map_of(df: DataFrame, segments: Column | Callable[[dict], Iterator[tuple]] | None = None) -> DataFrame:
    """Zero or more rows per click: its url's path segments.

    ``segments`` finds them, by default ``segments_column()``.  Columns: seq,
    position, segment.
    """
    segments = segments_column() if segments is None else segments
    return custom.flat_map(df.select("seq", "url"), segments, "position int, segment string", keep=["seq"])


def custom_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return custom_flat_map_of(_clicks(spark, data_dir))


def latest_click(a: tuple, b: tuple) -> tuple:
    """Associative fold keeping the click with the greater time (smaller seq on ties)."""
    (ta, sa, ua), (tb, sb, ub) = a, b
    if tb > ta or (tb == ta and sb < sa):
        return b
    return a


def custom_reduce_of(df: DataFrame, fold: Callable[[tuple, tuple], tuple] | None = None) -> DataFrame:
    """Per user, the latest click by event time.

    ``fold`` is an associative Python function such as ``latest_click``; by
    default a Spark aggregate does the same.  Columns: user_name, ts_ms, seq, url.
    """
    if fold is not None:
        return custom.reduce_by_key(df, ["user_name"], ["ts_ms", "seq", "url"], fold)
    latest = F.max_by(F.struct("ts_ms", "seq", "url"), F.struct(F.col("ts_ms"), -F.col("seq"))).alias("latest")
    return custom.reduce_by_key(df, ["user_name"], [latest]).select("user_name", "latest.*")


def custom_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    return custom_reduce_of(_clicks(spark, data_dir))


def visit_summary(start, end, clicks, users):
    """Finisher: ``Window: {start}-----{end} Clicks: {n} Users: {u}``."""
    return F.format_string(
        "Window: %s-----%s Clicks: %d Users: %d", ts_text(start), ts_text(end), clicks, users
    )


def custom_window_aggregate_of(df: DataFrame, size: str = "1 minute") -> DataFrame:
    """Clicks and distinct users per window, finished with the window bounds.

    Columns: window_start, window_end, clicks, users, summary.
    """
    rows = df.withColumn("ts", F.timestamp_millis("ts_ms"))
    return custom.window_aggregate_with_finisher(
        rows,
        [],
        "ts",
        size,
        [F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_name").alias("users")],
        visit_summary,
        name="summary",
    )


def custom_window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    return custom_window_aggregate_of(_clicks(spark, data_dir))


WINDOW_PROFILE = "window_start timestamp, window_end timestamp, clicks long, users long, top_url string"


def window_profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold the clicks of one window, batch by batch: count, distinct users and
    the most clicked url (ties to the smaller url; null urls ignored).  Only
    per-url counts and the user set are kept between batches."""
    clicks, users, per_url = 0, set(), {}
    start = end = None
    for pdf in batches:
        if not len(pdf):
            continue
        start, end = pdf["window_start"].iloc[0], pdf["window_end"].iloc[0]
        clicks += len(pdf)
        users.update(pdf["user_name"].dropna().unique())
        for url, n in pdf["url"].dropna().value_counts().items():
            per_url[url] = per_url.get(url, 0) + int(n)
    if start is None:
        return
    top = min(per_url, key=lambda u: (-per_url[u], u)) if per_url else None
    yield pd.DataFrame(
        {
            "window_start": [start],
            "window_end": [end],
            "clicks": [clicks],
            "users": [len(users)],
            "top_url": [top],
        }
    )


def custom_window_process_of(df: DataFrame, size: str = "1 minute") -> DataFrame:
    """A user function over all clicks of each window at once.

    Columns: window_start, window_end, clicks, users, top_url.
    """
    rows = df.select("user_name", "url", F.timestamp_millis("ts_ms").alias("ts"))
    return custom.window_process(rows, [], "ts", size, window_profile, WINDOW_PROFILE)


def custom_window_process(spark: SparkSession, data_dir: str) -> DataFrame:
    return custom_window_process_of(_clicks(spark, data_dir))


def name_lengths(pdf: pd.DataFrame, resource, task_index: int) -> pd.DataFrame:
    """Code-point length of each user name, tagged with the task that mapped it."""
    return pd.DataFrame(
        {
            "seq": pdf["seq"],
            "name_length": pdf["user_name"].str.len().astype("int32"),
            "task_index": pd.Series([task_index] * len(pdf), dtype="int32"),
        }
    )


def log_start(task_index: int) -> logging.Logger:
    """Open the task's log, which the mapping and ``log_end`` share."""
    log = logging.getLogger(f"clicktide.name_lengths.{task_index}")
    log.info("task %d starts", task_index)
    return log


def log_end(log: logging.Logger, task_index: int) -> None:
    log.info("task %d ends", task_index)


def name_length_map_of(df: DataFrame, setup=log_start, teardown=log_end) -> DataFrame:
    """Map each click to its user name's length with per-task setup and teardown.

    Columns: seq, name_length, task_index.
    """
    return custom.map_partitions_with_lifecycle(
        df.select("seq", "user_name"),
        name_lengths,
        "seq long, name_length int, task_index int",
        setup,
        teardown,
    )


def name_length_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_length_map_of(_clicks(spark, data_dir))
