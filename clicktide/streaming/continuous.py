"""Ready-made continuous jobs: landing folder in, current result out.

A continuous job owns a work folder holding its clean tables, outputs and
checkpoints.  ``run`` processes whatever has landed (``available_now``) or
keeps running on a processing-time trigger; it can be stopped and called
again at any time, and the checkpoints make the next call continue exactly
where the last one stopped.  ``result`` reads the current answer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide import schemas
from clicktide.functions.text import split_tokens
from clicktide.streaming import analytics, ingest, sinks, sources


class ContinuousJob:
    """Base: paths under one work folder."""

    def __init__(self, workdir: str):
        self.workdir = workdir

    def path(self, *parts: str) -> str:
        return os.path.join(self.workdir, *parts)

    def run(self, spark: SparkSession, landing: str, available_now: bool = True,
            max_files_per_trigger: int | None = None) -> None:
        raise NotImplementedError

    def result(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError


def _ensure_table(spark: SparkSession, path: str, schema) -> None:
    """Create the folder ``path`` if missing, so a stream can start on it.

    The clean tables are file-sink outputs written by a concurrent ingest
    query.  Only a hidden ``_created`` sub-folder is written here: a file
    stream that finds no visible file waits for the sink's log instead of
    taking the folder for plain files.
    """
    spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(
        os.path.join(path, "_created")
    )


class _CleanClicks(ContinuousJob):
    def ingest(self, spark, landing, available_now, max_files_per_trigger):
        ingest.ingest_clicks(
            spark, landing, self.path("clean_clicks"), self.path("ckpt", "ingest"),
            max_files_per_trigger, available_now=available_now,
        )

    def clean(self, spark, max_files_per_trigger=None):
        _ensure_table(spark, self.path("clean_clicks"), analytics.CLEAN_CLICKS)
        return analytics.clean_click_stream(spark, self.path("clean_clicks"), max_files_per_trigger)


class _CleanBehaviors(ContinuousJob):
    """``seq_horizon`` is for files that land in the order of ``seq``: only so many
    of the last records are remembered then, and older ones are known to be repeats.
    """

    def __init__(self, workdir: str, seq_horizon: int | None = None):
        super().__init__(workdir)
        self.seq_horizon = seq_horizon

    def ingest(self, spark, landing, available_now, max_files_per_trigger):
        ingest.ingest_behaviors(
            spark, landing, self.path("clean_behaviors"), self.path("ckpt", "ingest"),
            max_files_per_trigger, seq_horizon=self.seq_horizon, available_now=available_now,
        )

    def clean(self, spark, max_files_per_trigger=None):
        _ensure_table(spark, self.path("clean_behaviors"), schemas.USER_BEHAVIOR)
        return analytics.clean_behavior_stream(spark, self.path("clean_behaviors"), max_files_per_trigger)


class ClickIngest(_CleanClicks):
    """Click files -> clean click table: seq, user_name, url, ts.

    ``compact`` remembers seen clicks in bitmaps, for logs of any length.
    """

    def __init__(self, workdir: str, compact: bool = False):
        super().__init__(workdir)
        self.compact = compact

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        ingest.ingest_clicks(
            spark, landing, self.path("clean_clicks"), self.path("ckpt", "ingest"),
            max_files_per_trigger, available_now=available_now, compact=self.compact,
        )

    def result(self, spark):
        return spark.read.parquet(self.path("clean_clicks")).select("seq", "user_name", "url", "ts")


class BehaviorCsvIngest(ContinuousJob):
    """Behaviour CSV files -> typed records and quarantine."""

    def __init__(self, workdir: str):
        super().__init__(workdir)
        self.job = ingest.CsvIngest(self.path("records"), self.path("quarantine"))

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        self.job.run(spark, landing, self.path("ckpt", "ingest"), max_files_per_trigger, available_now)

    def result(self, spark):
        return self.job.read_records(spark)

    def quarantine(self, spark):
        return self.job.read_quarantine(spark)


class RunningClickCounts(_CleanClicks):
    """Click files -> one row per click with the user's running count."""

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        self.ingest(spark, landing, available_now, max_files_per_trigger)
        clicks = self.clean(spark)
        sinks.run(
            analytics.running_click_count_stream(clicks), self.path("ckpt", "counts"), "append",
            path=self.path("counts"), available_now=available_now,
        )

    def result(self, spark):
        return spark.read.parquet(self.path("counts"))


class HotItems(_CleanBehaviors):
    """Behaviour files -> top ``n`` items per 1-hour window sliding by 5 minutes."""

    def __init__(self, workdir: str, n: int = 5, delay: str = "0 seconds", seq_horizon: int | None = None):
        super().__init__(workdir, seq_horizon)
        self.n, self.delay = n, delay
        self.job = analytics.hot_items_job(self.path("counts"), self.path("ckpt", "counts"))

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        self.ingest(spark, landing, available_now, max_files_per_trigger)
        self.job.run(analytics.item_view_count_stream(self.clean(spark), delay=self.delay), available_now)

    def result(self, spark):
        return analytics.rank_current(self.job.current_windows(spark), "item_id", self.n)


class TopUrls(_CleanClicks):
    """Click files -> top ``n`` urls per 20-second window sliding by 5 seconds."""

    def __init__(self, workdir: str, n: int = 2, delay: str = "0 seconds"):
        super().__init__(workdir)
        self.n, self.delay = n, delay
        self.job = analytics.top_urls_job(self.path("counts"), self.path("ckpt", "counts"))

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        self.ingest(spark, landing, available_now, max_files_per_trigger)
        self.job.run(analytics.url_view_count_stream(self.clean(spark), delay=self.delay), available_now)

    def result(self, spark):
        return analytics.rank_current(self.job.current_windows(spark), "url", self.n)


class ActiveUsers(ContinuousJob):
    """Behaviour files -> distinct users per 10-minute window (1 second of disorder)."""

    def __init__(self, workdir: str, size: str = "10 minutes", delay: str = "1 second"):
        super().__init__(workdir)
        self.size, self.delay = size, delay
        self.job = analytics.members_job(self.path("pairs"), self.path("ckpt", "pairs"), "user_id")

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        rows = sources.behavior_stream(spark, landing, max_files_per_trigger).withColumn(
            "ts", F.timestamp_millis("ts_ms")
        )
        self.job.run(analytics.member_stream(rows, "user_id", self.size, self.delay), available_now)

    def result(self, spark):
        pairs = self.job.table.read_all(spark, self.job.schema)
        return analytics.distinct_members(pairs, "user_id", "active_users")


class UniqueVisitors(ContinuousJob):
    """Click files -> distinct users per 10-second window."""

    def __init__(self, workdir: str, size: str = "10 seconds", delay: str = "0 seconds"):
        super().__init__(workdir)
        self.size, self.delay = size, delay
        self.job = analytics.members_job(self.path("pairs"), self.path("ckpt", "pairs"), "user_name")

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        rows = sources.click_stream(spark, landing, max_files_per_trigger).withColumn(
            "ts", F.timestamp_millis("ts_ms")
        )
        self.job.run(analytics.member_stream(rows, "user_name", self.size, self.delay), available_now)

    def result(self, spark):
        pairs = self.job.table.read_all(spark, self.job.schema)
        return analytics.distinct_members(pairs, "user_name", "unique_visitors")


class FrequentUsers(_CleanBehaviors):
    """Behaviour files -> users with more than ``threshold`` records on a UTC day."""

    def __init__(self, workdir: str, threshold: int = 3, delay: str = "1 second", seq_horizon: int | None = None):
        super().__init__(workdir, seq_horizon)
        self.threshold, self.delay = threshold, delay
        self.job = analytics.daily_counts_job(self.path("counts"), self.path("ckpt", "counts"))

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        self.ingest(spark, landing, available_now, max_files_per_trigger)
        self.job.run(analytics.daily_count_stream(self.clean(spark), self.delay), available_now)

    def result(self, spark):
        return analytics.frequent_from_current(self.job.current(spark), self.threshold)


class UserWindowClicks(_CleanClicks):
    """Click files -> clicks per user per 10-second window with the last-arrived click's time."""

    def __init__(self, workdir: str, size: str = "10 seconds", delay: str = "1 second"):
        super().__init__(workdir)
        self.size, self.delay = size, delay
        self.job = analytics.user_window_clicks_job(self.path("counts"), self.path("ckpt", "counts"))

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        self.ingest(spark, landing, available_now, max_files_per_trigger)
        self.job.run(analytics.user_window_click_stream(self.clean(spark), self.size, self.delay), available_now)

    def result(self, spark):
        return self.job.current(spark).select(
            "user_name", "window_start", "window_end", "clicks", "last_ts"
        )


class SessionClicks(_CleanClicks):
    """Click files -> per-user sessions with a 5-second gap.

    Call ``close_input`` when a bounded input has fully landed and been
    run, to report the sessions that are still open.
    """

    def __init__(self, workdir: str, gap: str = "5 seconds"):
        super().__init__(workdir)
        self.sessions = analytics.SessionStream(
            self.path("sessions"), self.path("ckpt", "sessions"), self.path("control"), gap
        )

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        self.ingest(spark, landing, available_now, max_files_per_trigger)
        self.sessions.run(spark, self.path("clean_clicks"), available_now=available_now)

    def close_input(self, spark):
        self.sessions.close_input(spark, self.path("clean_clicks"))

    def result(self, spark):
        return self.sessions.current(spark)


class WordCounts(ContinuousJob):
    """Text files -> total occurrences per word, kept across restarts."""

    def __init__(self, workdir: str):
        super().__init__(workdir)
        self.table = sinks.VersionedTable(self.path("counts"))

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        lines = sources.text_line_stream(spark, landing, max_files_per_trigger)
        counts = (
            lines.select(F.explode(split_tokens("value")).alias("word"))
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("count"))
        )
        sinks.run(counts, self.path("ckpt", "counts"), "update", sink=self.table, available_now=available_now)

    def result(self, spark):
        return self.table.read_latest(spark, ["word"], "word string, count long")


class FrequentUsersTimed(_CleanBehaviors):
    """Behaviour files -> per-user counts closed at the next UTC midnight by an
    event-time timer, kept when above ``threshold``.

    Call ``close_input`` once a bounded input has landed and been run, to
    fire the timers that are still pending.
    """

    def __init__(self, workdir: str, threshold: int = 3, delay: str = "1 second", seq_horizon: int | None = None):
        super().__init__(workdir, seq_horizon)
        self.threshold, self.delay = threshold, delay

    def _stream(self, spark):
        _ensure_table(spark, self.path("control"), schemas.USER_BEHAVIOR)
        marker = analytics.clean_behavior_stream(spark, self.path("control"))
        rows = self.clean(spark).unionByName(marker)
        return analytics.midnight_timer_stream(rows, self.delay, self.threshold)

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        self.ingest(spark, landing, available_now, max_files_per_trigger)
        self._analyze(spark, available_now)

    def _analyze(self, spark, available_now=True):
        sinks.run(self._stream(spark), self.path("ckpt", "timers"), "append",
                  path=self.path("periods"), available_now=available_now)

    def close_input(self, spark):
        """Land two far-future marker records (null user) and run after each:
        the first moves the watermark past every pending midnight, the second
        lets the timers fire."""
        import datetime as dt

        far = int(dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
        for i in range(2):
            marker = spark.createDataFrame(
                [(-1 - i, None, None, None, None, far + i * 86_400_000)], schemas.USER_BEHAVIOR
            )
            marker.coalesce(1).write.mode("overwrite").parquet(self.path("control", f"end-of-input-{i}"))
            self._analyze(spark)

    def result(self, spark):
        return spark.read.schema(analytics.TIMED_FREQUENT).parquet(self.path("periods"))


class ArrivalTimers(ContinuousJob):
    """Click files -> arrival notices and processing-time timer notices.

    Timers only fire while the query keeps running, so run it with
    ``available_now=False`` (a processing-time trigger).
    """

    def __init__(self, workdir: str, delay_ms: int = 10_000):
        super().__init__(workdir)
        self.delay_ms = delay_ms

    def run(self, spark, landing, available_now=False, max_files_per_trigger=None,
            processing_time: str = "1 second"):
        clicks = sources.click_stream(spark, landing, max_files_per_trigger)
        return sinks.run(
            analytics.arrival_timer_stream(clicks, self.delay_ms), self.path("ckpt", "notices"), "append",
            path=self.path("notices"), available_now=available_now, processing_time=processing_time,
        )

    def result(self, spark):
        return spark.read.schema(analytics.ARRIVAL_NOTICES).parquet(self.path("notices"))


class CountWindows(_CleanClicks):
    """Click files -> per-user count windows (every ``slide``-th click, last ``size``)."""

    def __init__(self, workdir: str, size: int = 5, slide: int = 2):
        super().__init__(workdir)
        self.size, self.slide = size, slide

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        self.ingest(spark, landing, available_now, max_files_per_trigger)
        clicks = self.clean(spark)
        sinks.run(
            analytics.count_window_stream(clicks, self.size, self.slide), self.path("ckpt", "windows"),
            "append", path=self.path("windows"), available_now=available_now,
        )

    def result(self, spark):
        return spark.read.schema(analytics.COUNT_WINDOWS).parquet(self.path("windows"))


class RunningWordCounts(ContinuousJob):
    """Text files -> one row per token occurrence with its word's running count."""

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        lines = sources.text_line_stream(spark, landing, max_files_per_trigger)
        sinks.run(
            analytics.running_word_count_stream(lines), self.path("ckpt", "running"), "append",
            path=self.path("running"), available_now=available_now,
        )

    def result(self, spark):
        return spark.read.schema("word string, count1 long").parquet(self.path("running"))


class ClickTextSink(_CleanClicks):
    """Click files -> one text line per click under hourly bucket folders.

    The file sink publishes a micro-batch's part files only when the batch
    commits, and its log makes a restart repeat and lose nothing.
    """

    def __init__(self, workdir: str, max_records_per_file: int = 100_000):
        super().__init__(workdir)
        self.max_records_per_file = max_records_per_file

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        from clicktide.functions.reports import click_line
        from clicktide.functions.timefmt import hour_bucket
        from clicktide.sources.text_sink import stream_bucketed_lines

        self.ingest(spark, landing, available_now, max_files_per_trigger)
        lines = self.clean(spark).select(
            hour_bucket("arrival_ms").alias("bucket"), click_line().alias("line")
        )
        stream_bucketed_lines(
            lines, self.path("lines"), self.path("ckpt", "lines"),
            max_records_per_file=self.max_records_per_file, available_now=available_now,
        )

    def result(self, spark):
        from clicktide.sources.text_sink import read_bucketed_lines

        return read_bucketed_lines(spark, self.path("lines"))
