"""How much traffic the shop has: per page, at peak moments, and from machines.

Clicks and records delivered twice share their ``seq`` and count once.  As
elsewhere, ``<job>_of(df)`` takes the log and ``<job>(spark, data_dir)`` reads
it.
"""

from __future__ import annotations

import re
import unicodedata
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.timefmt import utc_day
from clicktide.operators.dedup import one_per_seq
from clicktide.operators.transforms import spread
from clicktide.plans.clicks import session_clicks_of
from clicktide.sources.tables import read_table
from clicktide.worker import ship_by_value

ship_by_value(__name__)

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


# --- pages ------------------------------------------------------------------------------


def plain_text(value: str) -> str:
    """Text of a url part: percent escapes decoded, lower case, composed Unicode.

    Escapes stay as they are where one is malformed or they aren't UTF-8.
    """
    if "%" in value and not re.search("%(?![0-9A-Fa-f]{2})", value):
        try:
            value = unquote_to_bytes(value).decode("utf-8")
        except UnicodeDecodeError:
            pass
    return unicodedata.normalize("NFC", value.lower())


def plain_texts(values: pd.Series) -> pd.Series:
    return values.map(plain_text, na_action="ignore")


def page_traffic_of(df: DataFrame) -> DataFrame:
    """Clicks and visitors per UTC day and page, however the page's url is spelt.

    Query, fragment, case, escapes, Unicode form and trailing slashes make no
    difference.  Only urls with escapes or letters beyond ASCII go through
    Python.  Columns: day, page, clicks, visitors.
    """
    clicks = one_per_seq(df.where(F.col("url").isNotNull()).select("seq", "user_name", "url", "ts_ms"))
    path = F.regexp_extract("url", "^[^?#]*", 0)
    special = F.when(path.rlike(r"[%\P{ASCII}]"), path)
    text = F.coalesce(F.pandas_udf(plain_texts, "string")(special), F.lower(path))
    page = F.regexp_replace(text, r"/+\z", "")
    per_user = clicks.groupBy(
        utc_day("ts_ms").alias("day"), F.when(page == "", "/").otherwise(page).alias("page"), "user_name"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day", "page").agg(F.sum("n").alias("clicks"), F.count("user_name").alias("visitors"))


def page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_traffic_of(read_table(spark, data_dir, "click_events"))


# --- sessions open at once --------------------------------------------------------------


def peak_sessions_of(df: DataFrame, gap_ms: int = 5000) -> DataFrame:
    """The most user sessions open at one moment of each UTC hour, and the first such moment.

    A session is cut at full hours, so every hour is counted by itself, over
    at most one row per millisecond.  Columns: hour, sessions, peak, peak_at.
    """
    sessions = session_clicks_of(df, gap_ms).select(
        F.unix_millis("session_start").alias("start"), F.unix_millis("session_end").alias("end")
    )
    hours = F.sequence(F.floor(F.col("start") / HOUR_MS), F.floor((F.col("end") - 1) / HOUR_MS))
    pieces = sessions.where("start < end").select("start", "end", F.explode(hours).alias("hour"))
    opens = F.greatest("start", F.col("hour") * HOUR_MS)
    steps = F.array(
        F.struct(opens.alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))
    )
    moments = (
        pieces.select("hour", F.inline(steps))
        .where(F.col("at") < (F.col("hour") + 1) * HOUR_MS)
        .groupBy("hour", "at")
        .agg(F.sum("step").alias("change"), F.count_if(F.col("step") == 1).alias("opened"))
    )
    level = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peaks = moments.withColumn("level", level).groupBy("hour").agg(
        F.sum("opened").alias("sessions"), F.max(F.struct("level", (-F.col("at")).alias("before"))).alias("top")
    )
    return peaks.select(
        F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour"),
        "sessions",
        F.col("top.level").alias("peak"),
        F.timestamp_millis(-F.col("top.before")).alias("peak_at"),
    )


def peak_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_sessions_of(read_table(spark, data_dir, "click_events"))


# --- machines ---------------------------------------------------------------------------


def automated_users_of(df: DataFrame, max_pause_ms: int = 4 * HOUR_MS) -> DataFrame:
    """Users without a pause longer than ``max_pause_ms`` on a UTC day, midnight to midnight.

    Takes columns seq, user_key and ts_ms.  Pauses are found inside each hour
    of a user first, then between the hours, so a busy user is spread over
    tasks.  Columns: user_key, day, records, longest_pause_ms.
    """
    records = one_per_seq(df.select("seq", "user_key", "ts_ms"))
    by_hour = spread(records.withColumn("hour", F.floor(F.col("ts_ms") / HOUR_MS)), "user_key", "hour")
    times = by_hour.groupBy("user_key", "hour", "ts_ms").agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("ts_ms").over(Window.partitionBy("user_key", "hour").orderBy("ts_ms"))
    hours = times.withColumn("pause", F.col("ts_ms") - before).groupBy("user_key", "hour").agg(
        F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"), F.max("pause").alias("pause"), F.sum("n").alias("n")
    )
    day = F.floor(F.col("hour") / 24)
    of_day = Window.partitionBy("user_key", "day").orderBy("hour")
    since = F.col("first") - F.coalesce(F.lag("last").over(of_day), F.col("day") * DAY_MS)
    days = hours.withColumn("day", day).withColumn("since", since).groupBy("user_key", "day").agg(
        F.sum("n").alias("records"),
        F.greatest(F.max("pause"), F.max("since"), (F.col("day") + 1) * DAY_MS - F.max("last")).alias("longest_pause_ms"),
    )
    return days.where(F.col("longest_pause_ms") <= max_pause_ms).select(
        "user_key", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "records", "longest_pause_ms"
    )


def automated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automated users of both logs: log (``behavior`` or ``clicks``) and the columns above."""
    found = [
        automated_users_of(read_table(spark, data_dir, table).withColumnRenamed(user, "user_key")).select(F.lit(log).alias("log"), "*")
        for log, table, user in (("behavior", "user_behavior", "user_id"), ("clicks", "click_events", "user_name"))
    ]
    return found[0].unionByName(found[1])
