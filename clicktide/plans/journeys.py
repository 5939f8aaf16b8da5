"""How users move through the shop over time: carts, funnels, returns and paths.

Records and clicks delivered twice share their ``seq`` and count once.  As
elsewhere, ``<job>_of(df)`` takes the log and ``<job>(spark, data_dir)`` reads
it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.timefmt import utc_day
from clicktide.operators.dedup import one_per_seq
from clicktide.operators.rolling import DEFAULT_CHUNK_ROWS, Running, running
from clicktide.operators.sessions import session_starts
from clicktide.sources.behavior_csv import parse_lines
from clicktide.sources.tables import read_table

#: Epoch seconds of the first and last moment of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def abandoned_carts_of(df: DataFrame) -> DataFrame:
    """Items a user put in the cart after the last purchase of them, or never bought.

    Columns: user_id, item_id, times_carted, first_carted, last_carted.
    """
    steps = df.where(F.col("behavior").isin("cart", "buy") & F.col("item_id").isNotNull())
    steps = one_per_seq(steps.select("seq", "user_id", "item_id", "behavior", "ts_ms"))
    at = F.struct("ts_ms", "seq")
    bought = F.max(F.when(F.col("behavior") == "buy", at)).over(Window.partitionBy("user_id", "item_id"))
    open_carts = steps.withColumn("_bought", bought).where(
        (F.col("behavior") == "cart") & (F.col("_bought").isNull() | (at > F.col("_bought")))
    )
    return open_carts.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("times_carted"),
        F.timestamp_millis(F.min("ts_ms")).alias("first_carted"),
        F.timestamp_millis(F.max("ts_ms")).alias("last_carted"),
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return abandoned_carts_of(read_table(spark, data_dir, "user_behavior"))


def ordered_conversion_funnel_of(df: DataFrame) -> DataFrame:
    """Users per UTC day and category who viewed, then carted, then bought one item.

    Columns: day, category_id, viewed, carted, bought.
    """
    steps = df.where(
        F.col("behavior").isin("pv", "cart", "buy") & F.col("item_id").isNotNull() & F.col("category_id").isNotNull()
    )
    steps = one_per_seq(steps.select("seq", "user_id", "item_id", "category_id", "behavior", "ts_ms"))

    def first(step: str) -> Column:
        return F.min(F.when(F.col("behavior") == step, F.struct("ts_ms", "seq"))).alias(step)

    firsts = steps.groupBy(utc_day("ts_ms").alias("day"), "category_id", "user_id", "item_id").agg(
        first("pv"), first("cart"), first("buy")
    )
    carted = F.coalesce(F.col("pv") < F.col("cart"), F.lit(False))
    bought = carted & F.coalesce(F.col("cart") < F.col("buy"), F.lit(False))
    users = firsts.groupBy("day", "category_id", "user_id").agg(
        F.bool_or(F.col("pv").isNotNull()).alias("viewed"), F.bool_or(carted).alias("carted"), F.bool_or(bought).alias("bought")
    )
    return (
        users.where("viewed")
        .groupBy("day", "category_id")
        .agg(*(F.count_if(F.col(c)).alias(c) for c in ("viewed", "carted", "bought")))
    )


def ordered_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordered_conversion_funnel_of(read_table(spark, data_dir, "user_behavior"))


def user_retention_of(df: DataFrame) -> DataFrame:
    """For users first seen on a UTC day, how many have a record on each day since.

    Columns: cohort_day, days_since, users, share (of the cohort).
    """
    per_user = df.groupBy("user_id").agg(F.collect_set(utc_day("ts_ms")).alias("days"))
    seen = per_user.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = seen.groupBy("cohort_day", F.datediff("day", "cohort_day").cast("long").alias("days_since")).agg(
        F.count(F.lit(1)).alias("users")
    )
    size = F.max(F.when(F.col("days_since") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("share", F.col("users") / size)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_retention_of(read_table(spark, data_dir, "user_behavior"))


def session_page_paths_of(df: DataFrame, gap_ms: int = 5000, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """The distinct url sections of each user session in the order of their first click.

    A section is the url's text between its leading slash and the next ``/``,
    ``?`` or ``#``; null urls have none.  Columns: user_name, session_start,
    session_end, clicks, path.
    """
    clicks = one_per_seq(df.select("seq", "user_name", "url", "ts_ms"))
    section = F.regexp_extract("url", "^/?([^/?#]*)", 1)
    starts = session_starts(
        clicks.select("seq", "user_name", "ts_ms", section.alias("section")),
        ["user_name"], "ts_ms", gap_ms, tie="seq", rows_per_bucket=rows_per_bucket,
    )
    per_section = starts.groupBy("user_name", "session_start_ms", "section").agg(
        F.min(F.struct("ts_ms", "seq")).alias("first"), F.max("ts_ms").alias("last"), F.count(F.lit(1)).alias("n")
    )
    visited = F.when(F.col("section").isNotNull(), F.struct("first", "section"))
    per_session = per_section.groupBy("user_name", "session_start_ms").agg(
        F.max("last").alias("last"), F.sum("n").alias("clicks"), F.sort_array(F.collect_list(visited)).alias("visited")
    )
    return per_session.select(
        "user_name",
        F.timestamp_millis("session_start_ms").alias("session_start"),
        F.timestamp_millis(F.col("last") + gap_ms).alias("session_end"),
        "clicks",
        F.transform("visited", lambda v: v["section"]).alias("path"),
    )


def session_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_page_paths_of(read_table(spark, data_dir, "click_events"))


def late_rows_by_source_of(df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """How far lines of each behaviour CSV file lie behind the file's event-time clock, per hour of the clock.

    The clock is the greatest event time so far in the file.  Columns:
    file_name, hour, lines, minutes_late, hours_late, minutes_share,
    hours_share, max_behind_s.
    """
    good = parse_lines(df).where(F.col("reason").isNull() & F.col("epoch_seconds").between(FIRST_SECOND, LAST_SECOND))
    clock = Running("clock", F.col("epoch_seconds"), "max")
    clocked = running(good.select("file_name", "line_no", "epoch_seconds"), ["file_name"], "line_no", [clock], chunk_rows=chunk_rows)
    behind = F.col("clock") - F.col("epoch_seconds")
    hour = F.timestamp_seconds(F.col("clock") - F.pmod(F.col("clock"), F.lit(3600)))
    counts = clocked.groupBy("file_name", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(behind.between(60, 3599)).alias("minutes_late"),
        F.count_if(behind >= 3600).alias("hours_late"),
        F.max(behind).alias("max_behind_s"),
    )
    shares = [(F.col(f"{c}_late") / F.col("lines")).alias(f"{c}_share") for c in ("minutes", "hours")]
    return counts.select("file_name", "hour", "lines", "minutes_late", "hours_late", *shares, "max_behind_s")


def late_rows_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rows_by_source_of(read_table(spark, data_dir, "behavior_csv"))
