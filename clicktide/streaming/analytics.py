"""Analytics stage: stateful aggregates over the clean tables.

Windowed aggregates run in update mode behind an event-time watermark and
write their changed rows to a ``VersionedTable``; the current result is the
latest version of every key, ranked or filtered by the same batch code as
the table jobs.  A row older than the watermark is dropped by Spark; the
watermark trails the greatest event time of earlier micro-batches by the
allowed delay, so a row is only dropped when its window has already
closed.

Session windows cannot run in update mode, so sessions use append mode and
a bounded replay is closed by an end-of-input marker (``SessionStream``).
Running per-key counts keep a small per-key state in
``applyInPandasWithState``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clicktide.functions.text import split_tokens
from clicktide.operators.ranking import top_n
from clicktide.operators.windows import duration_us, windows_from_panes
from clicktide.streaming import sinks, sources
from clicktide.worker import ship_by_value

# Per-key state functions run in Python workers; ship them with the job.
ship_by_value(__name__)

CLEAN_CLICKS = "seq long, user_name string, url string, ts timestamp, ts_ms long, arrival_ms long"


def clean_click_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The clean click table (written by ``ingest.ingest_clicks``) as a stream."""
    from pyspark.sql.types import StructType

    return sources.parquet_stream(spark, table, StructType.fromDDL(CLEAN_CLICKS), max_files_per_trigger)


def clean_behavior_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The clean behaviour table (``ingest.ingest_behaviors``) as a stream, with ``ts``."""
    return sources.behavior_stream(spark, table, max_files_per_trigger).withColumn(
        "ts", F.timestamp_millis("ts_ms")
    )


def windowed(
    stream: DataFrame,
    keys: Sequence[str],
    size: str,
    slide: str | None,
    delay: str,
    aggs: Sequence,
    ts_col: str = "ts",
) -> DataFrame:
    """``aggs`` per keys and event-time window, bounded by a watermark of ``delay``."""
    w = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    out = stream.withWatermark(ts_col, delay).groupBy(*keys, w.alias("window")).agg(*aggs)
    rest = [c for c in out.columns if c not in set(keys) | {"window"}]
    return out.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


class WindowedJob:
    """A windowed aggregate kept current in a versioned table.

    ``keys`` identify a row of the aggregate.  ``run`` starts the aggregate
    stream in update mode (processing what has landed, or continuously);
    ``current`` reads the latest value of every key; ``compact`` writes a
    snapshot so readers can skip the batches it covers.
    """

    def __init__(self, out: str, checkpoint: str, keys: Sequence[str], schema: str):
        self.table = sinks.VersionedTable(out)
        self.checkpoint = checkpoint
        self.keys = list(keys)
        self.schema = schema

    def run(self, aggregate: DataFrame, available_now: bool = True) -> StreamingQuery:
        return sinks.run(aggregate, self.checkpoint, "update", sink=self.table, available_now=available_now)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.table.read_latest(spark, self.keys, self.schema)

    def compact(self, spark: SparkSession, upto: int) -> str:
        return self.table.snapshot(spark, self.keys, upto)


# --- hot items, top urls --------------------------------------------------------------------


def pane_count_stream(
    stream: DataFrame, keys: Sequence[str], size: str, slide: str, delay: str, ts_col: str = "ts"
) -> DataFrame:
    """Counts per keys and pane (one slide long) for sliding-window jobs.

    A row lands in one pane instead of ``size / slide`` windows, so state and
    update volume shrink by that factor; windows are summed from panes when
    the result is read.  The watermark trails by the allowed delay plus one
    window minus one slide, so a pane stays open while any window containing
    it is open, and only rows late for every window are dropped.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("size must be a multiple of slide")
    hold_us = duration_us_or_zero(delay)
    hold = f"{hold_us + size_us - slide_us} microseconds"
    out = (
        stream.withWatermark(ts_col, hold)
        .groupBy(*keys, F.window(ts_col, slide).alias("pane"))
        .agg(F.count(F.lit(1)).alias("pane_count"))
    )
    return out.select(*keys, F.unix_micros(F.col("pane.start")).alias("pane_us"), "pane_count")


def duration_us_or_zero(text: str) -> int:
    """Microseconds in ``text``, where a zero duration such as ``0 seconds`` is 0."""
    try:
        return duration_us(text)
    except ValueError:
        if text.strip().split()[0] == "0":
            return 0
        raise


class PaneJob(WindowedJob):
    """Per-pane counts kept current in a versioned table; windows summed on read."""

    def __init__(self, out: str, checkpoint: str, keys: Sequence[str], size: str, slide: str):
        super().__init__(
            out, checkpoint, [*keys, "pane_us"],
            ", ".join(f"{k} string" for k in keys) + ", pane_us long, pane_count long",
        )
        self.item_keys = list(keys)
        self.size_us, self.slide_us = duration_us(size), duration_us(slide)

    def current_windows(self, spark: SparkSession, count_col: str = "view_count") -> DataFrame:
        panes = self.current(spark)
        return windows_from_panes(panes, self.item_keys, self.size_us, self.slide_us, count_col)


def item_view_count_stream(behaviors: DataFrame, size="1 hour", slide="5 minutes", delay="0 seconds") -> DataFrame:
    pv = behaviors.where((F.col("behavior") == "pv") & F.col("item_id").isNotNull())
    return pane_count_stream(pv.select("item_id", "ts"), ["item_id"], size, slide, delay)


def hot_items_job(out: str, checkpoint: str, size="1 hour", slide="5 minutes") -> PaneJob:
    return PaneJob(out, checkpoint, ["item_id"], size, slide)


def rank_current(counts: DataFrame, item_col: str, n: int) -> DataFrame:
    """Top ``n`` of current per-window counts: window_end, rank, item, view_count."""
    ranked = top_n(counts, ["window_end"], [F.col("view_count").desc(), F.col(item_col).asc()], n)
    return ranked.select("window_end", "rank", item_col, "view_count")


def url_view_count_stream(clicks: DataFrame, size="20 seconds", slide="5 seconds", delay="0 seconds") -> DataFrame:
    rows = clicks.where(F.col("url").isNotNull()).select("url", "ts")
    return pane_count_stream(rows, ["url"], size, slide, delay)


def top_urls_job(out: str, checkpoint: str, size="20 seconds", slide="5 seconds") -> PaneJob:
    return PaneJob(out, checkpoint, ["url"], size, slide)


# --- distinct users ---------------------------------------------------------------------------


def member_stream(stream: DataFrame, member: str, size: str, delay: str) -> DataFrame:
    """(window, member) pairs seen so far; a pair is written when it first appears."""
    rows = stream.where(F.col(member).isNotNull()).select(member, "ts")
    return windowed(rows, [member], size, None, delay, [F.count(F.lit(1)).alias("n")])


def members_job(out: str, checkpoint: str, member: str) -> WindowedJob:
    return WindowedJob(
        out, checkpoint, [member, "window_start"],
        f"{member} string, window_start timestamp, window_end timestamp, n long",
    )


def distinct_members(pairs: DataFrame, member: str, count_col: str) -> DataFrame:
    """Distinct members per window from the written pairs."""
    return (
        pairs.select("window_start", "window_end", member)
        .distinct()
        .groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias(count_col))
    )


# --- frequent users and per-user windows -----------------------------------------------


def daily_count_stream(behaviors: DataFrame, delay: str = "1 second") -> DataFrame:
    return windowed(behaviors.select("user_id", "ts"), ["user_id"], "1 day", None, delay, [F.count(F.lit(1)).alias("visit_count")])


def daily_counts_job(out: str, checkpoint: str) -> WindowedJob:
    return WindowedJob(
        out, checkpoint, ["user_id", "window_start"],
        "user_id string, window_start timestamp, window_end timestamp, visit_count long",
    )


def frequent_from_current(counts: DataFrame, threshold: int = 3) -> DataFrame:
    """Current daily counts above ``threshold``: user_id, day, visit_count."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("window_start") / F.lit(86400)).cast("int"))
    return counts.where(F.col("visit_count") > threshold).select("user_id", day.alias("day"), "visit_count")


def user_window_click_stream(clicks: DataFrame, size: str = "10 seconds", delay: str = "1 second") -> DataFrame:
    return windowed(
        clicks.select("user_name", "seq", "ts"),
        ["user_name"],
        size,
        None,
        delay,
        [F.count(F.lit(1)).alias("clicks"), F.max_by("ts", "seq").alias("last_ts")],
    )


def user_window_clicks_job(out: str, checkpoint: str) -> WindowedJob:
    return WindowedJob(
        out, checkpoint, ["user_name", "window_start"],
        "user_name string, window_start timestamp, window_end timestamp, clicks long, last_ts timestamp",
    )


# --- sessions --------------------------------------------------------------------------------

# Event time of the end-of-input marker: later than any real click.
END_OF_INPUT = dt.datetime(9000, 1, 1)


class SessionStream:
    """Per-user gap sessions on a click stream, in append mode.

    A session is emitted once the watermark passes its end.  The watermark
    trails the greatest event time by the gap itself, so a click is dropped
    only when it would close a session that has already been emitted.  A
    bounded replay calls ``close_input``: it lands marker clicks far in the
    future on a control folder owned by the job, which move the watermark
    past every open session; the markers' own sessions are never emitted.
    """

    def __init__(self, out: str, checkpoint: str, control: str, gap: str = "5 seconds"):
        self.out = out
        self.checkpoint = checkpoint
        self.control = control
        self.gap = gap

    def _stream(self, spark: SparkSession, clean_table: str, max_files_per_trigger: int | None) -> DataFrame:
        from pyspark.sql.types import StructType

        schema = StructType.fromDDL(CLEAN_CLICKS)
        clicks = sources.parquet_stream(spark, clean_table, schema, max_files_per_trigger)
        # The control folder must exist before the stream starts; an empty
        # file with the schema creates it on any file system.
        spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(
            os.path.join(self.control, "open")
        )
        marker = sources.parquet_stream(spark, self.control, schema)
        rows = clicks.select("user_name", "ts", F.lit(False).alias("_marker")).unionByName(
            marker.select("user_name", "ts", F.lit(True).alias("_marker"))
        )
        sessions = (
            rows.withWatermark("ts", self.gap)
            .groupBy("user_name", F.session_window("ts", self.gap).alias("s"))
            .agg(F.count(F.lit(1)).alias("clicks"), F.max("_marker").alias("_marker"))
        )
        # The marker's session is removed by a filter on an aggregate, which
        # Catalyst cannot push below the aggregate into the scan (a filter on
        # the key would be, and would stop the marker moving the watermark).
        return sessions.where(~F.col("_marker")).select(
            "user_name",
            F.col("s.start").alias("session_start"),
            F.col("s.end").alias("session_end"),
            "clicks",
        )

    def run(self, spark: SparkSession, clean_table: str, max_files_per_trigger: int | None = None,
            available_now: bool = True) -> StreamingQuery:
        return sinks.run(
            self._stream(spark, clean_table, max_files_per_trigger),
            self.checkpoint, "append", path=self.out, available_now=available_now,
        )

    def close_input(self, spark: SparkSession, clean_table: str) -> None:
        """Emit every open session of a bounded input that has fully landed.

        A watermark moved by a micro-batch only takes effect in the next one,
        so two markers land one after the other, each followed by a run: the
        first moves the watermark past every real session, the second batch
        applies it.  Repeating the call changes nothing.
        """
        from pyspark.sql.types import StructType

        for i, when in enumerate((END_OF_INPUT, END_OF_INPUT + dt.timedelta(days=1))):
            marker = spark.createDataFrame(
                [(None, None, None, when, None, None)], StructType.fromDDL(CLEAN_CLICKS)
            )
            marker.coalesce(1).write.mode("overwrite").parquet(
                os.path.join(self.control, f"end-of-input-{i}")
            )
            self.run(spark, clean_table)

    def current(self, spark: SparkSession) -> DataFrame:
        return sinks.read_or_empty(
            spark, self.out, "user_name string, session_start timestamp, session_end timestamp, clicks long"
        )


# --- running counts ------------------------------------------------------------------------------


def _running_count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number one user's rows of a micro-batch, by seq, after those counted before."""
    count = state.get[0] if state.exists else 0
    pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates("seq").sort_values("seq")
    n = len(pdf)
    if n:
        state.update((count + n,))
        yield pd.DataFrame(
            {"seq": pdf["seq"].to_numpy(), "user_name": key[0], "clicks_so_far": range(count + 1, count + n + 1)}
        )


def running_click_count_stream(clicks: DataFrame) -> DataFrame:
    """One row per click with the user's running click count (append mode).

    The per-user state is the count.  Clicks are numbered in the order in which
    they reach the stream, by seq within a micro-batch; one that lands after
    later clicks takes the next number.
    """
    return (
        clicks.select("seq", "user_name")
        .groupBy("user_name")
        .applyInPandasWithState(
            _running_count,
            "seq long, user_name string, clicks_so_far long",
            "count long",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


# --- state of many users in one group ---------------------------------------------------------

# Python is called once per group and micro-batch, which costs more than the rows of most users.
USER_PARTS = 256


def _user_part(user: str):
    return F.pmod(F.xxhash64(user), F.lit(USER_PARTS)).alias("part")


def packed(table: pd.DataFrame) -> bytes:
    """A small table as one value of the state store."""
    arrow = pa.Table.from_pandas(table, preserve_index=False)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, arrow.schema) as writer:
        writer.write_table(arrow)
    return out.getvalue().to_pybytes()


def unpacked(value: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(bytes(value)).read_pandas()


# --- frequent users with per-user midnight timers -----------------------------------------------

_DAY_MS = 86_400_000

TIMED_FREQUENT = "user_id string, day date, visit_count long"


_PERIODS = ["user_id", "count", "deadline_ms", "threshold"]


def _midnight_timers(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count each user's records from the first one until the watermark passes
    the next UTC midnight, then emit the count if it is above the threshold
    (carried in the rows) and start again.  Deadlines that have passed are
    settled before the rows of a batch count."""
    now_ms = state.getCurrentWatermarkMs()
    known = unpacked(state.get[0]) if state.exists else pd.DataFrame(columns=_PERIODS)
    over = known["deadline_ms"] <= now_ms
    done, going = known[over], known[~over]
    done = done[done["count"] > done["threshold"]]
    day = pd.to_datetime(done["deadline_ms"].astype("int64") - _DAY_MS, unit="ms").dt.date
    yield pd.DataFrame({"user_id": done["user_id"], "day": day, "visit_count": done["count"]})
    parts = [] if state.hasTimedOut else [_first_records(pdf.assign(count=1)) for pdf in batches]
    if parts:
        new = _first_records(pd.concat(parts, ignore_index=True))
        new["deadline_ms"] = (new["ts_ms"] // _DAY_MS + 1) * _DAY_MS
        # The period that is going comes first and keeps its deadline and threshold.
        both = pd.concat([going, new[_PERIODS]], ignore_index=True) if len(going) else new[_PERIODS]
        going = both.groupby("user_id", sort=False, as_index=False).agg({"count": "sum", "deadline_ms": "first", "threshold": "first"})
    if len(going):
        state.update((packed(going),))
        # A deadline already behind the watermark fires at the next advance.
        state.setTimeoutTimestamp(max(int(going["deadline_ms"].min()), now_ms + 1))
    elif state.exists:
        state.remove()


def _first_records(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per user, the record with the smallest seq and the number of all; records without a user are left out."""
    counts = pdf.groupby("user_id")["count"].sum()
    first = pdf[pdf["user_id"].notna()].sort_values("seq").drop_duplicates("user_id")
    return first.assign(count=first["user_id"].map(counts))


def midnight_timer_stream(behaviors: DataFrame, delay: str = "1 second", threshold: int = 3) -> DataFrame:
    """Per-user counts closed by an event-time timer at the next UTC midnight.

    Rows: user_id, day (of the period's first record), visit_count, for
    periods with more than ``threshold`` records.  Records are counted in
    the period that is open when they arrive, whatever their own day.  The
    state is three numbers per user, packed into one table for each of
    ``USER_PARTS`` groups of users.
    """
    rows = behaviors.select(
        _user_part("user_id"), "seq", "user_id", "ts_ms", "ts", F.lit(int(threshold)).alias("threshold")
    ).withWatermark("ts", delay)
    return rows.groupBy("part").applyInPandasWithState(
        _midnight_timers, TIMED_FREQUENT, "periods binary", "append", GroupStateTimeout.EventTimeTimeout
    )


# --- processing-time timers --------------------------------------------------------------------

ARRIVAL_NOTICES = "user_name string, kind string, at timestamp, line string"


def _notice_text(at: pd.Timestamp) -> str:
    frac = f"{at.microsecond:06d}".rstrip("0") or "0"
    return at.strftime("%Y-%m-%d %H:%M:%S") + "." + frac


def _arrival_timer(delay_ms: int):
    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Notice every arriving click at processing time, and once more for
        each pending timer of the user that is due."""
        user, now_ms = key[0], state.getCurrentProcessingTimeMs()
        pending = list(state.get[0]) if state.exists else []
        notices = [("timer", t, "Triggered") for t in pending if t <= now_ms]
        pending = [t for t in pending if t > now_ms]
        n = 0 if state.hasTimedOut else sum(len(b) for b in batches)
        if n:
            notices += [("arrival", now_ms, " Data Processing Time")] * n
            pending.append(now_ms + delay_ms)
        if pending:
            state.update((pending,))
            state.setTimeoutDuration(max(1, pending[0] - now_ms))
        elif state.exists:
            state.remove()
        if notices:
            at = [pd.Timestamp(t, unit="ms") for _, t, _ in notices]
            lines = [f"{user}{text}: {_notice_text(t)}" for t, (_, _, text) in zip(at, notices)]
            yield pd.DataFrame({"user_name": user, "kind": [k for k, _, _ in notices], "at": at, "line": lines})

    return fold


def arrival_timer_stream(clicks: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """Per-user notices on arrival and a processing-time timer ``delay_ms`` later.

    Spark reads the processing time once per micro-batch, so the clicks of a
    user in one batch share their notice time and their timer (a user's
    timers from one batch fire once).  Any number of timers can be pending
    per user, one for each batch.  Columns: user_name, kind, at,
    line.
    """
    return (
        clicks.select("user_name")
        .groupBy("user_name")
        .applyInPandasWithState(
            _arrival_timer(int(delay_ms)),
            ARRIVAL_NOTICES,
            "pending array<long>",
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    )


# --- count windows -----------------------------------------------------------------------------

COUNT_WINDOWS = "user_name string, seq long, k long, window_clicks long, first_seq long"


def _count_window(size: int, slide: int):
    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Number the clicks of each user of a group across batches and fire on every
        ``slide``-th, keeping a user's last ``size`` clicks with their numbers as state."""
        before = unpacked(state.get[0]) if state.exists else pd.DataFrame({"user_name": pd.Series(dtype="object"), "seq": [], "k": []})
        clicks = pd.concat([pdf[["user_name", "seq"]] for pdf in batches], ignore_index=True)
        clicks = clicks.drop_duplicates("seq").sort_values("seq")
        counted = before.groupby("user_name", dropna=False, as_index=False)["k"].max()
        clicks = clicks.merge(counted, on="user_name", how="left")
        clicks["k"] = clicks["k"].fillna(0).astype("int64") + clicks.groupby("user_name", dropna=False).cumcount() + 1
        known = before["user_name"].isin(clicks["user_name"])
        rows = pd.concat([before[known], clicks], ignore_index=True).astype({"seq": "int64", "k": "int64"})
        by_user = rows.groupby("user_name", sort=False, dropna=False)
        # The oldest click of a full window lies size - 1 rows back; an early window starts at the first click.
        oldest = by_user["seq"].shift(size - 1)
        rows["first_seq"] = oldest.astype("Int64").fillna(by_user["seq"].transform("first")).astype("int64")
        rows["window_clicks"] = rows["k"].clip(upper=size)
        fired = rows.iloc[int(known.sum()):]
        yield fired.loc[fired["k"] % slide == 0, ["user_name", "seq", "k", "window_clicks", "first_seq"]]
        state.update((packed(pd.concat([before[~known], by_user.tail(size)[["user_name", "seq", "k"]]], ignore_index=True)),))

    return fold


def count_window_stream(clicks: DataFrame, size: int = 5, slide: int = 2) -> DataFrame:
    """Per-user count windows on a click stream: on every ``slide``-th click,
    the last ``size`` clicks (append mode).

    Clicks count in the order in which they reach the stream, by seq within a
    micro-batch.  Columns: user_name, seq, k, window_clicks, first_seq.
    """
    return (
        clicks.select(_user_part("user_name"), "seq", "user_name")
        .groupBy("part")
        .applyInPandasWithState(
            _count_window(int(size), int(slide)), COUNT_WINDOWS, "recent binary", "append", GroupStateTimeout.NoTimeout
        )
    )


# --- running word counts ---------------------------------------------------------------------------


def _running_word_count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number the occurrences of one word in this micro-batch after those seen before."""
    seen = state.get[0] if state.exists else 0
    n = sum(len(b) for b in batches)
    if n:
        state.update((seen + n,))
        yield pd.DataFrame({"word": [key[0]] * n, "count1": range(seen + 1, seen + n + 1)})


def running_word_count_stream(lines: DataFrame) -> DataFrame:
    """Running word count on a stream of text lines: one row per token
    occurrence with the number of times its word has been seen so far.

    The state per word is one counter.  Columns: word, count1.
    """
    tokens = lines.select(F.explode(split_tokens("value")).alias("word"))
    return tokens.groupBy("word").applyInPandasWithState(
        _running_word_count, "word string, count1 long", "seen long", "append", GroupStateTimeout.NoTimeout
    )
