"""A caller's functions over the click stream: folds per user, and functions over whole windows.

A fold combines two values into one, such as a sum, a longest path or a sketch,
and must be associative.  Each micro-batch folds its own clicks, in pieces that
are spread over tasks even where one user has most clicks, and keeps one value
per piece; values of one window or session are folded together, in the order of
the clicks, when the result is read.  So no click is lost however late it
lands, and stored values don't grow with the number of clicks.

A function over a window sees all its clicks, so these are kept, cut by day, and
only the windows that a micro-batch touches are computed again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators.custom import window_process
from clicktide.operators.rolling import Running, running
from clicktide.operators.sessions import session_starts
from clicktide.operators.windows import duration_us
from clicktide.streaming import ingest, sinks, sources
from clicktide.streaming.continuous import ContinuousJob
from clicktide.streaming.live_reports import DAY_US, DayTable
from clicktide.worker import ship_by_value

ship_by_value(__name__)

HOUR_MS = 3_600_000
CLICKS = "seq long, user_name string, url string, ts_us long"


def _one() -> Column:
    return F.lit(1).cast("long")


@dataclass(frozen=True)
class Fold:
    """``combine`` of two values, and the ``value`` of one click.  By default, clicks are counted."""

    combine: Callable = lambda a, b: a + b
    value: Callable[[], Column] = _one
    type: str = "long"

    def folded(self, rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
        """``keys``, ``order`` (of the first row) and value of each run of rows with equal keys.

        Rows are sorted over all tasks, so a long run is cut where a task ends,
        and such a key has several rows.
        """
        columns, combine = [*keys, *order, "value"], self.combine

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            last, first, total = None, None, None
            for pdf in batches:
                done = []
                for row in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None):
                    if row[: len(keys)] == last:
                        total = combine(total, row[-1])
                        continue
                    if last is not None:
                        done.append((*first, total))
                    last, first, total = row[: len(keys)], row[:-1], row[-1]
                yield pd.DataFrame(done, columns=columns)
            if last is not None:
                yield pd.DataFrame([(*first, total)], columns=columns)

        rows = rows.select(*columns)
        ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
        return ordered.mapInPandas(run, rows.schema)

    def merged(self, pieces: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
        """``keys`` and value, from the pieces that ``folded`` made."""
        combine = self.combine

        def merge(pdf: pd.DataFrame) -> pd.DataFrame:
            total, *rest = pdf.sort_values(order)["value"].tolist()
            for value in rest:
                total = combine(total, value)
            return pdf[[*keys]].head(1).assign(value=[total])

        single = pieces.groupBy(*keys).agg(F.count("*").alias("n"), F.any_value("value").alias("value"))
        several = pieces.join(single.where("n > 1").select(*keys), keys, "left_semi")
        joined = several.select(*keys, *order, "value").groupBy(*keys).applyInPandas(
            merge, several.select(*keys, "value").schema
        )
        return single.where("n = 1").select(*keys, "value").unionByName(joined)


def distinct_users(clicks: Iterator[pd.DataFrame]) -> int:
    """Number of different users among the clicks of a window."""
    users: set[str] = set()
    for pdf in clicks:
        users.update(pdf["user_name"])
    return len(users)


class ClickFolds(ContinuousJob):
    """Click files -> a fold per user and tumbling window, and a function over all clicks of each window.

    ``window`` gets the clicks of a window as an iterator of frames (seq,
    user_name, url, ts_us) and returns a whole number.
    """

    def __init__(self, workdir: str, size: str = "10 seconds", fold: Fold | None = None,
                 window: Callable[[Iterator[pd.DataFrame]], int] = distinct_users):
        super().__init__(workdir)
        self.size, self.size_us = size, duration_us(size)
        if DAY_US % self.size_us:
            raise ValueError("a day must be a multiple of size")
        self.fold, self.window = fold or Fold(), window
        self.clicks = DayTable(self.path("clicks"), CLICKS, "ts_us")
        self.pieces = sinks.VersionedTable(self.path("pieces"))
        self.windows = sinks.VersionedTable(self.path("windows"))

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        clicks = ingest.drop_repeated_deliveries(sources.click_stream(spark, landing, max_files_per_trigger))
        return sinks.run(clicks, self.path("ckpt", "folds"), "append", sink=self._add, available_now=available_now)

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        spark, us = batch.sparkSession, F.col("ts_ms") * 1000
        start = us - F.pmod(us, F.lit(self.size_us))
        clicks = batch.where("user_name is not null").withColumns({"ts_us": us, "start_us": start}).persist()
        try:
            valued = clicks.withColumn("value", self.fold.value())
            self.pieces.write_batch(self.fold.folded(valued, ["user_name", "start_us"], ["seq"]), batch_id)
            self.clicks.write(clicks.select("seq", "user_name", "url", "ts_us"), batch_id)
            touched = clicks.select("start_us").distinct().persist()
            days = {d for (d,) in touched.select(F.floor(F.col("start_us") / DAY_US)).distinct().collect()}
            self.windows.write_batch(self._windows(spark, days, touched), batch_id)
            touched.unpersist()
        finally:
            clicks.unpersist()

    def _windows(self, spark: SparkSession, days: set[int], touched: DataFrame) -> DataFrame:
        function = self.window

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            first = next(batches)
            value = function(chain([first], batches))
            yield pd.DataFrame({"start_us": first["start_us"].head(1), "value": [value]})

        stored = self.clicks.read(spark, days).drop("day", "batch_id")
        stored = stored.withColumn("start_us", F.col("ts_us") - F.pmod("ts_us", F.lit(self.size_us)))
        stored = stored.join(touched, "start_us", "left_semi").withColumn("ts", F.timestamp_micros("ts_us"))
        return window_process(stored, [], "ts", self.size, run, "start_us long, value long")

    def _spans(self, rows: DataFrame, kind: str, user: Column) -> DataFrame:
        start, end = F.timestamp_micros("start_us"), F.timestamp_micros(F.col("start_us") + self.size_us)
        return rows.select(
            F.lit(kind).alias("kind"), user.alias("user_name"), start.alias("window_start"), end.alias("window_end"), "value"
        )

    def folds(self, spark: SparkSession) -> DataFrame:
        """kind (``fold``), user_name, window_start, window_end and value, per user and window."""
        pieces = self.pieces.read_all(spark, f"user_name string, start_us long, seq long, value {self.fold.type}")
        return self._spans(self.fold.merged(pieces, ["user_name", "start_us"], ["seq"]), "fold", F.col("user_name"))

    def window_values(self, spark: SparkSession) -> DataFrame:
        """The same columns per window: kind ``window``, and an empty user_name."""
        rows = self.windows.read_latest(spark, ["start_us"], "start_us long, value long")
        return self._spans(rows, "window", F.lit(""))

    def result(self, spark):
        """Both tables in one, for folds to whole numbers."""
        return self.folds(spark).unionByName(self.window_values(spark))


class SessionFolds(ContinuousJob):
    """Click files -> a fold per user session; a session ends after ``gap_ms`` without a click.

    Each micro-batch keeps its own fragments of sessions, which are merged
    where they touch.  A late click that joins two sessions joins their values.
    """

    def __init__(self, workdir: str, gap_ms: int = 5_000, fold: Fold | None = None):
        super().__init__(workdir)
        self.gap_ms, self.fold = int(gap_ms), fold or Fold()
        self.fragments = sinks.VersionedTable(self.path("fragments"))

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        clicks = ingest.drop_repeated_deliveries(sources.click_stream(spark, landing, max_files_per_trigger))
        return sinks.run(clicks, self.path("ckpt", "sessions"), "append", sink=self._add, available_now=available_now)

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        clicks = batch.where("user_name is not null").withColumn("value", self.fold.value()).persist()
        try:
            started = session_starts(clicks, ["user_name"], "ts_ms", self.gap_ms, tie="seq")
            keys = ["user_name", "session_start_ms"]
            pieces = self.fold.folded(started, keys, ["ts_ms", "seq"])
            ends = started.groupBy(*keys).agg(F.max("ts_ms").alias("last_ms"))
            self.fragments.write_batch(pieces.join(ends, keys), batch_id)
        finally:
            clicks.unpersist()

    def result(self, spark):
        """user_name, session_start, session_end and value."""
        schema = f"user_name string, session_start_ms long, ts_ms long, seq long, value {self.fold.type}, last_ms long"
        found = self.fragments.read_all(spark, schema)
        spans = found.groupBy("user_name", "session_start_ms").agg(F.max("last_ms").alias("last_ms"))
        start = F.col("session_start_ms")
        spans = running(spans, ["user_name"], "session_start_ms", [Running("reached", F.col("last_ms"), "max")],
                        inclusive=False, chunk_rows=HOUR_MS)
        opens = F.when(F.col("reached").isNull() | (start - F.col("reached") > self.gap_ms), start)
        spans = running(spans, ["user_name"], "session_start_ms", [Running("start_ms", opens, "max")], chunk_rows=HOUR_MS)
        merged = found.join(spans.select("user_name", "session_start_ms", "start_ms"), ["user_name", "session_start_ms"])
        values = self.fold.merged(merged, ["user_name", "start_ms"], ["ts_ms", "seq"])
        ends = spans.groupBy("user_name", "start_ms").agg(F.max("last_ms").alias("last_ms"))
        return values.join(ends, ["user_name", "start_ms"]).select(
            "user_name", F.timestamp_millis("start_ms").alias("session_start"),
            F.timestamp_millis(F.col("last_ms") + self.gap_ms).alias("session_end"), "value",
        )
