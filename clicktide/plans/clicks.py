"""Analytics over page clicks (``click_events``).

A click delivered twice keeps its ``seq`` and counts once; jobs that count or
order clicks deduplicate on ``seq`` after projecting the columns they need.
Distinct-user counts need no deduplication.  User names and urls compare as
exact text: case, trailing spaces, trailing slashes and Unicode form all make
different values.

Each job has a ``<job>_of(df, ...)`` form over a click DataFrame
(``seq, user_name, url, ts_ms, arrival_ms``) and a ``<job>(spark, data_dir)``
form that reads ``click_events`` with its fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.reports import click_line, top_urls_board, visit_sentence
from clicktide.functions.timefmt import hour_bucket, ts_text
from clicktide.operators import transforms
from clicktide.operators.dedup import one_per_seq
from clicktide.operators.ranking import top_n
from clicktide.operators.rolling import DEFAULT_CHUNK_ROWS, Running, count_window as _count_window, running, running_count
from clicktide.operators.sessions import DEFAULT_BUCKET_MS, sessions
from clicktide.operators.windows import approx_distinct, window_aggregate, window_count, window_distinct_count
from clicktide.session import work_folder
from clicktide.sources.tables import read_table
from clicktide.sources.text_sink import read_bucketed_lines, write_bucketed_lines


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_events")


def _ts(df: DataFrame) -> DataFrame:
    return df.withColumn("ts", F.timestamp_millis("ts_ms"))


# --- windowed counts and top URLs ------------------------------------------------------


def url_view_counts_of(df: DataFrame, size: str = "20 seconds", slide: str = "5 seconds") -> DataFrame:
    """Clicks per url per sliding window; null urls are not counted.

    Columns: url, window_start, window_end, view_count.
    """
    rows = one_per_seq(df.where(F.col("url").isNotNull()).select("seq", "url", "ts_ms"))
    return window_count(_ts(rows), ["url"], "ts", size, slide, "view_count")


def url_view_counts(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return url_view_counts_of(_clicks(spark, data_dir), **kw)


def top_urls_of(
    df: DataFrame, n: int = 2, size: str = "20 seconds", slide: str = "5 seconds"
) -> DataFrame:
    """Top ``n`` urls by clicks per sliding window, ties by url.

    Columns: window_end, rank, url, view_count.
    """
    counts = url_view_counts_of(df, size, slide)
    ranked = top_n(counts, ["window_end"], [F.col("view_count").desc(), F.col("url").asc()], n)
    return ranked.select("window_end", "rank", "url", "view_count")


def top_urls_report(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return top_urls_of(_clicks(spark, data_dir), **kw)


def top_urls_leaderboard_text(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """One text report per window: window_end, report."""
    return top_urls_board(top_urls_report(spark, data_dir, **kw))


def sliding_count_of(df: DataFrame, size: str = "60 seconds", slide: str = "2 seconds") -> DataFrame:
    """Clicks per user per sliding window: user_name, window_start, window_end, clicks."""
    tasks = transforms.tasks_for(df)
    rows = one_per_seq(df.select("seq", "user_name", "ts_ms"), tasks=tasks)
    return window_count(_ts(rows), ["user_name"], "ts", size, slide, "clicks", tasks)


def sliding_count(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return sliding_count_of(_clicks(spark, data_dir), **kw)


def sliding_count_all_of(df: DataFrame, size: str = "20 seconds", slide: str = "5 seconds") -> DataFrame:
    """All clicks per sliding window: window_start, window_end, clicks."""
    rows = one_per_seq(df.select("seq", "ts_ms"))
    return window_count(_ts(rows), [], "ts", size, slide, "clicks")


def sliding_count_all(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return sliding_count_all_of(_clicks(spark, data_dir), **kw)


def user_window_clicks_of(df: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Clicks per user per tumbling window with the time of the last click to arrive.

    ``last_ts`` is the event time of the click with the highest ``seq`` in the
    group, not the latest event time.  Columns: user_name, window_start,
    window_end, clicks, last_ts.
    """
    rows = _ts(one_per_seq(df.select("seq", "user_name", "ts_ms")))
    return window_aggregate(
        rows,
        ["user_name"],
        "ts",
        size,
        [F.count(F.lit(1)).alias("clicks"), F.max_by("ts", "seq").alias("last_ts")],
    )


def user_window_clicks_line(df: DataFrame) -> DataFrame:
    """Adds ``User: {user}, EndTime: {last_ts}, Total Click Count: {n}``."""
    return df.withColumn(
        "line",
        F.format_string(
            "User: %s, EndTime: %s, Total Click Count: %d",
            F.col("user_name"),
            ts_text("last_ts"),
            F.col("clicks"),
        ),
    )


def user_window_clicks_report(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return user_window_clicks_line(user_window_clicks_of(_clicks(spark, data_dir), **kw))


def _uv_line(df: DataFrame, hyphens: int) -> DataFrame:
    return df.withColumn(
        "line",
        F.format_string(
            "Window: %s" + "-" * hyphens + "%s Unique View: %d",
            ts_text("window_start"),
            ts_text("window_end"),
            F.col("unique_visitors"),
        ),
    )


def unique_visitors_of(df: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Exact distinct users per tumbling window, as one distinct aggregate.

    Columns: window_start, window_end, unique_visitors, line (seven hyphens).
    """
    rows = _ts(df.select("user_name", "ts_ms"))
    out = rows.groupBy(F.window("ts", size).alias("w")).agg(
        F.count_distinct("user_name").alias("unique_visitors")
    )
    out = out.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "unique_visitors"
    )
    return _uv_line(out, 7)


def unique_visitors_report(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return unique_visitors_of(_clicks(spark, data_dir), **kw)


def unique_visitors_incremental_of(df: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Distinct users per tumbling window as two chained incremental aggregates.

    First ``(window, user)`` pairs, then their count per window; the same
    plan runs on a stream in append mode.  Columns: window_start,
    window_end, unique_visitors, line (five hyphens).
    """
    rows = _ts(df.select("user_name", "ts_ms"))
    out = window_distinct_count(rows, "user_name", "ts", size, count_col="unique_visitors")
    return _uv_line(out, 5)


def unique_visitors_incremental(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return unique_visitors_incremental_of(_clicks(spark, data_dir), **kw)


def unique_visitors_approx_of(df: DataFrame, size: str = "10 seconds", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per tumbling window (sketches of bounded size).

    Columns: window_start, window_end, unique_visitors_est.
    """
    rows = _ts(df.select("user_name", "ts_ms"))
    out = rows.groupBy(F.window("ts", size).alias("w")).agg(
        approx_distinct("user_name", rsd).alias("unique_visitors_est")
    )
    return out.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("unique_visitors_est").cast("long"),
    )


def unique_visitors_approx(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return unique_visitors_approx_of(_clicks(spark, data_dir), **kw)


def session_clicks_of(
    df: DataFrame,
    gap_ms: int = 5000,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Clicks per user session (a session ends after ``gap_ms`` without a click).

    Clicks of a user within one millisecond are counted together, so a task
    sorts at most ``bucket_ms`` rows of a monitor or a load test.  With
    ``rows_per_bucket``, a user's bucket with more different times than that is
    cut into smaller pieces.
    Columns: user_name, session_start, session_end, clicks.
    """
    rows = one_per_seq(df.select("seq", "user_name", "ts_ms"))
    return sessions(
        rows, ["user_name"], "ts_ms", gap_ms, "clicks", bucket_ms=bucket_ms, rows_per_bucket=rows_per_bucket
    )


def session_clicks(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return session_clicks_of(_clicks(spark, data_dir), **kw)


# --- per-click rows ---------------------------------------------------------------------


def click_arrival_timers_of(df: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """Arrival notices and processing-time timer notices per user.

    One ``arrival`` row per click at its arrival time, and one ``timer`` row
    per distinct (user, arrival + delay): equal timers of a user fire once.
    Columns: user_name, kind, at, line.
    """
    rows = one_per_seq(df.select("seq", "user_name", "arrival_ms"))
    arrivals = rows.select(
        "user_name",
        F.lit("arrival").alias("kind"),
        F.timestamp_millis("arrival_ms").alias("at"),
    ).withColumn(
        "line", F.concat(F.col("user_name"), F.lit(" Data Processing Time: "), ts_text("at"))
    )
    timers = (
        rows.select("user_name", (F.col("arrival_ms") + F.lit(delay_ms)).alias("fire_ms"))
        .distinct()
        .select(
            "user_name",
            F.lit("timer").alias("kind"),
            F.timestamp_millis("fire_ms").alias("at"),
        )
        .withColumn("line", F.concat(F.col("user_name"), F.lit("Triggered: "), ts_text("at")))
    )
    return arrivals.unionByName(timers)


def click_arrival_timers(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return click_arrival_timers_of(_clicks(spark, data_dir), **kw)


def visit_fanout_of(df: DataFrame, first_user: str = "svc_probe", second_user: str | None = "SVC_PROBE") -> DataFrame:
    """One input, three labelled outputs, from a single scan.

    ``mapped`` holds a visit sentence per click; ``first`` and ``second`` the
    click lines of two chosen users (exact match).  Each click is expanded to
    the labels it belongs to with one ``explode``, so the input is read once.
    Columns: label, seq, text.
    """
    rows = one_per_seq(df.select("seq", "user_name", "url", "ts_ms"))
    outputs = [F.struct(F.lit("mapped").alias("label"), visit_sentence().alias("text"))]
    for label, user in (("first", first_user), ("second", second_user)):
        if user is not None:
            outputs.append(
                F.when(
                    F.col("user_name") == F.lit(user),
                    F.struct(F.lit(label).alias("label"), click_line().alias("text")),
                )
            )
    exploded = rows.select("seq", F.explode(F.filter(F.array(*outputs), lambda x: x.isNotNull())).alias("o"))
    return exploded.select(F.col("o.label").alias("label"), "seq", F.col("o.text").alias("text"))


def visit_fanout(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return visit_fanout_of(_clicks(spark, data_dir), **kw)


def project_fields_of(df: DataFrame) -> DataFrame:
    """``(url, 1)`` per click: url, one."""
    return transforms.pair_with_one(one_per_seq(df.select("seq", "url")), "url")


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_fields_of(_clicks(spark, data_dir))


def describe_visits_of(df: DataFrame) -> DataFrame:
    """``{user} visited {url}`` per click: seq, text."""
    rows = one_per_seq(df.select("seq", "user_name", "url"))
    return rows.select("seq", visit_sentence().alias("text"))


def describe_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_visits_of(_clicks(spark, data_dir))


def filter_user(spark: SparkSession, data_dir: str, user_name: str = "svc_probe") -> DataFrame:
    """Clicks of one user (exact match), rows unchanged."""
    return _clicks(spark, data_dir).where(F.col("user_name") == F.lit(user_name))


def rebalance(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    return transforms.rebalance(_clicks(spark, data_dir), n)


def random_shuffle(spark: SparkSession, data_dir: str, n: int = 4, seed: int = 42) -> DataFrame:
    return transforms.random_shuffle(_clicks(spark, data_dir), n, seed)


# --- rolling per-user aggregates -----------------------------------------------------------


def click_rolling_counts_of(df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Clicks of the user so far, in seq order: seq, user_name, clicks_so_far."""
    rows = one_per_seq(df.select("seq", "user_name"))
    out = running_count(rows, ["user_name"], "seq", "clicks_so_far", chunk_rows=chunk_rows)
    return out.select("seq", "user_name", "clicks_so_far")


def click_rolling_counts(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return click_rolling_counts_of(_clicks(spark, data_dir), **kw)


def running_click_count_final_of(df: DataFrame) -> DataFrame:
    """Final clicks per user (the last running count): user_name, clicks."""
    rows = one_per_seq(df.select("seq", "user_name"))
    return rows.groupBy("user_name").agg(F.count(F.lit(1)).alias("clicks"))


def running_click_count_final(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_click_count_final_of(_clicks(spark, data_dir))


def top_click_user_of(df: DataFrame) -> DataFrame:
    """The user with the most clicks; a tie goes to who reached the count first.

    A user reaches its final count at its last click, so the tie-break is the
    smallest last ``seq``.  Per-user totals are aggregated map-side and the
    winner is a top-1 over them.  Columns: user_name, clicks.
    """
    rows = one_per_seq(df.select("seq", "user_name"))
    totals = rows.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("clicks"), F.max("seq").alias("_reached")
    )
    return totals.orderBy(F.col("clicks").desc(), F.col("_reached").asc()).limit(1).select(
        "user_name", "clicks"
    )


def top_click_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_click_user_of(_clicks(spark, data_dir))


def running_max_of(df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Latest event time of the user so far, with the url of the user's first click.

    Columns: seq, user_name, max_ts, first_url.
    """
    rows = one_per_seq(df.select("seq", "user_name", "url", "ts_ms"))
    out = running(
        rows,
        ["user_name"],
        "seq",
        [
            Running("_max_ms", F.col("ts_ms"), "max"),
            Running("_first", F.struct(F.col("seq"), F.col("url")), "min"),
        ],
        chunk_rows=chunk_rows,
    )
    return out.select(
        "seq",
        "user_name",
        F.timestamp_millis("_max_ms").alias("max_ts"),
        F.col("_first.url").alias("first_url"),
    )


def running_max(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return running_max_of(_clicks(spark, data_dir), **kw)


def running_max_by_of(df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The whole click holding the user's latest event time so far.

    On equal times the earlier arrival (smaller seq) leads.  Columns: seq,
    user_name, max_seq, max_url, max_ts.
    """
    rows = one_per_seq(df.select("seq", "user_name", "url", "ts_ms"))
    leader = F.struct(
        F.col("ts_ms").alias("t"),
        (-F.col("seq")).alias("neg_seq"),
        F.col("seq").alias("s"),
        F.col("url").alias("u"),
    )
    out = running(rows, ["user_name"], "seq", [Running("_lead", leader, "max")], chunk_rows=chunk_rows)
    return out.select(
        "seq",
        "user_name",
        F.col("_lead.s").alias("max_seq"),
        F.col("_lead.u").alias("max_url"),
        F.timestamp_millis("_lead.t").alias("max_ts"),
    )


def running_max_by(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return running_max_by_of(_clicks(spark, data_dir), **kw)


def count_window_of(
    df: DataFrame, size: int = 5, slide: int = 2, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Per-user count windows: on every ``slide``-th click, the last ``size`` clicks.

    Columns: user_name, seq, k, window_clicks, first_seq.
    """
    rows = one_per_seq(df.select("seq", "user_name"))
    return _count_window(rows, ["user_name"], "seq", size, slide, chunk_rows)


def count_window(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return count_window_of(_clicks(spark, data_dir), **kw)


def late_rows_audit_of(df: DataFrame, delay_ms: int = 1000, chunk_rows: int = 1 << 18) -> DataFrame:
    """How far each click lags behind event-time progress.

    Progress is the greatest event time among clicks with a smaller seq; the
    running maximum is computed chunk-wise over seq ranges.  Columns: seq,
    behind_ms, late (behind by more than ``delay_ms``).
    """
    rows = one_per_seq(df.select("seq", "ts_ms"))
    prog = running(
        rows, [], "seq", [Running("progress", F.col("ts_ms"), "max")], inclusive=False,
        chunk_rows=chunk_rows,
    )
    behind = F.greatest(F.coalesce(F.col("progress") - F.col("ts_ms"), F.lit(0)), F.lit(0))
    return prog.select("seq", behind.cast("long").alias("behind_ms")).withColumn(
        "late", F.col("behind_ms") > F.lit(delay_ms)
    )


def late_rows_audit(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return late_rows_audit_of(_clicks(spark, data_dir), **kw)


def click_lines_of(df: DataFrame) -> DataFrame:
    """Each click as ``Event {user} url = {url} timestamp= {ms}`` with its arrival
    hour bucket (``yyyy-MM-dd--HH``): seq, bucket, line."""
    rows = one_per_seq(df.select("seq", "user_name", "url", "ts_ms", "arrival_ms"))
    return rows.select("seq", hour_bucket("arrival_ms").alias("bucket"), click_line().alias("line"))


def click_text_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_records_per_file: int = 1000
) -> DataFrame:
    """Write every click as a text line into hourly bucket folders and read them back.

    ``out_dir`` must not exist yet; by default a new folder under the
    session's checkpoint folder is used.  Columns: bucket, line.
    """
    out = out_dir or work_folder(spark, "click-lines")
    write_bucketed_lines(click_lines_of(_clicks(spark, data_dir)), out, max_records_per_file=max_records_per_file)
    return read_bucketed_lines(spark, out)
