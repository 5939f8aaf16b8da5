"""Arrival notices and timers on the click stream, by each click's recorded arrival time.

Every click is noticed at its arrival, and once more when its timer fires a
fixed delay later.  Any number of timers can be pending per user; equal ones of
a user are one.  Time is the greatest arrival so far, so a timer fires in the
first micro-batch after a click that arrived at its time or later, whenever the
job runs.

Spark drops rows older than the watermark.  The watermark here trails by
``TRAIL_MS`` and the timers are registered as much earlier: they fire on time,
and clicks whose file lands late are still noticed.  Timers are dealt over
``PARTS`` groups by user and time.  A group keeps its pending timers as one
packed table, so Python is called once per group and not once per user or
timer, and a monitor that holds much of the traffic is spread over tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clicktide.functions.timefmt import ts_text
from clicktide.session import DEFAULTS
from clicktide.streaming import analytics, ingest, sinks, sources
from clicktide.streaming.continuous import ContinuousJob, _ensure_table
from clicktide.worker import ship_by_value

ship_by_value(__name__)

TRAIL_MS = 40 * 365 * 86_400_000
PARTS = 256
_STORE = "spark.sql.streaming.stateStore.providerClass"


def _timers(delay_ms: int):
    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Notice the arrivals of a group, fire its timers that are due and keep the others."""
        timers = [analytics.unpacked(state.get[0])] if state.exists else []
        for pdf in () if state.hasTimedOut else batches:
            clicks = pdf.loc[pdf["user_name"].notna(), ["user_name", "arrival_ms"]]
            yield clicks.rename(columns={"arrival_ms": "at_ms"}).assign(kind="arrival")
            timers.append(pd.DataFrame({"user_name": clicks["user_name"], "at_ms": clicks["arrival_ms"].astype("int64") + delay_ms}))
        pending = pd.concat(timers, ignore_index=True).drop_duplicates()
        due = pending["at_ms"] <= state.getCurrentWatermarkMs() + TRAIL_MS
        yield pending[due].assign(kind="timer")
        pending = pending[~due]
        if len(pending):
            state.update((analytics.packed(pending),))
            state.setTimeoutTimestamp(int(pending["at_ms"].min()) - TRAIL_MS)
        elif state.exists:
            state.remove()

    return fold


def click_notices(clicks: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """user_name, kind (``arrival`` or ``timer``), at and line for a stream of clicks without copies."""
    part = F.pmod(F.xxhash64("user_name", "arrival_ms"), F.lit(PARTS)).alias("part")
    rows = clicks.select(part, "user_name", "arrival_ms", F.timestamp_millis("arrival_ms").alias("clock"))
    timed = rows.withWatermark("clock", f"{TRAIL_MS} milliseconds")
    notices = timed.groupBy("part").applyInPandasWithState(
        _timers(int(delay_ms)), "user_name string, at_ms long, kind string", "pending binary", "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    text = F.when(F.col("kind") == "arrival", " Data Processing Time: ").otherwise("Triggered: ")
    at = F.timestamp_millis("at_ms")
    return notices.select("user_name", "kind", at.alias("at"), F.concat("user_name", text, ts_text(at)).alias("line"))


class ClickTimers(ContinuousJob):
    """Click files -> a notice per click, and one when its timer fires ``delay_ms`` later.

    Call ``close_input`` once a bounded input has landed and been run, to fire
    the timers that are still pending.
    """

    def __init__(self, workdir: str, delay_ms: int = 10_000):
        super().__init__(workdir)
        self.delay_ms = delay_ms

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        ingest.ingest_clicks(
            spark, landing, self.path("clean_clicks"), self.path("ckpt", "ingest"), max_files_per_trigger,
            available_now=available_now,
        )
        return self._notice(spark, available_now)

    def _notice(self, spark, available_now=True):
        for folder in ("clean_clicks", "control"):
            _ensure_table(spark, self.path(folder), analytics.CLEAN_CLICKS)
        clicks = analytics.clean_click_stream(spark, self.path("clean_clicks"))
        marks = analytics.clean_click_stream(spark, self.path("control"))
        before = spark.conf.get(_STORE)
        spark.conf.set(_STORE, DEFAULTS[_STORE])
        try:
            return sinks.run(
                click_notices(clicks.unionByName(marks), self.delay_ms), self.path("ckpt", "notices"), "append",
                path=self.path("notices"), available_now=available_now,
            )
        finally:
            spark.conf.set(_STORE, before)

    def close_input(self, spark):
        """Move the time on to the last pending timer, by marks without a user.

        A watermark moved by one micro-batch takes effect in the next, so two
        marks land, each followed by a run.
        """
        newest = spark.read.parquet(self.path("clean_clicks")).agg(F.max("arrival_ms")).first()[0]
        for nth in range(2) if newest is not None else ():
            mark = spark.createDataFrame([(None, None, None, None, None, newest + self.delay_ms + nth)], analytics.CLEAN_CLICKS)
            mark.coalesce(1).write.parquet(os.path.join(self.path("control"), f"until-{newest}-{nth}"), mode="overwrite")
            self._notice(spark)

    def result(self, spark):
        return sinks.read_or_empty(spark, self.path("notices"), analytics.ARRIVAL_NOTICES)
