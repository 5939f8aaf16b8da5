"""Live text reports from behaviour CSV files as they land.

Every micro-batch adds its own small counts (page views per item and pane,
visits per user and slot) to tables cut by day, so nothing that was counted
before is read again but the counts of the days that new lines touch.  A
report is issued once a line shows that its window has passed.  Late lines add
to their old windows whatever their age, and the changed report is issued again
and replaces the earlier one.  The final reports therefore don't depend on how
files land or on restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.reports import hot_items_board
from clicktide.operators.ranking import top_n
from clicktide.operators.windows import duration_us, windows_from_panes
from clicktide.plans.behavior_csv import ACTIVE_LABEL, active_users_line, frequent_users_line
from clicktide.sources import behavior_csv as csv
from clicktide.sources.text_files import numbered_lines
from clicktide.streaming import sinks, sources
from clicktide.streaming.continuous import ContinuousJob

DAY_US = 86_400_000_000
#: From this many days on, all day folders are listed instead of named one by one.
_MANY_DAYS = 400
REPORTS = "report string, window_end timestamp, user_id string, text string"


class DayTable:
    """Rows of micro-batches with a start time in microseconds, in a folder per day and batch.

    A batch that is written again replaces what it wrote before.
    """

    def __init__(self, path: str, schema: str, start: str):
        self.path, self.schema, self.start = path, schema, start

    def write(self, rows: DataFrame, batch_id: int) -> None:
        day = F.floor(F.col(self.start) / F.lit(DAY_US)).cast("int")
        dealt = rows.withColumn("day", day).withColumn("batch_id", F.lit(batch_id).cast("long"))
        writer = dealt.hint("rebalance", "day").write.mode("overwrite").partitionBy("day", "batch_id")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def read(self, spark: SparkSession, days: range | set[int] | None = None) -> DataFrame:
        """All rows of ``days`` (null: of all), with batch_id and day."""
        chosen = "*" if days is None or len(days) > _MANY_DAYS else "{" + ",".join(map(str, sorted(days))) + "}"
        found = sinks.read_or_empty(
            spark, os.path.join(self.path, f"day={chosen}"), self.schema + ", day int, batch_id long", base=self.path
        )
        return found


def _slot(size_us: int) -> Column:
    us = F.unix_micros("ts")
    return us - F.pmod(us, F.lit(size_us))


class LiveReports(ContinuousJob):
    """Behaviour CSV files -> text reports on hot items, active users and frequent users.

    ``close_input`` also reports the windows that are still open, once a bounded
    input has landed and been run.  Bad lines go to a quarantine with their reason.
    """

    def __init__(self, workdir: str, n: int = 5, size: str = "1 hour", slide: str = "5 minutes",
                 active_size: str = "10 minutes", threshold: int = 3):
        super().__init__(workdir)
        self.n, self.threshold = n, threshold
        self.size_us, self.slide_us, self.active_us = map(duration_us, (size, slide, active_size))
        if self.size_us % self.slide_us or DAY_US % self.active_us:
            raise ValueError("size must be a multiple of slide, and a day one of active_size")
        self.items = DayTable(self.path("item_views"), "item_id string, pane_us long, pane_count long", "pane_us")
        self.users = DayTable(self.path("user_visits"), "user_id string, slot_us long, visits long", "slot_us")
        self.bad_lines = sinks.VersionedTable(self.path("quarantine"))
        self.clock = sinks.VersionedTable(self.path("clock"))
        self.issued = sinks.VersionedTable(self.path("reports"))
        self.still_open = sinks.VersionedTable(self.path("open_reports"))

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        lines = sources.split_line_stream(spark, landing, max_files_per_trigger)
        return sinks.run(lines, self.path("ckpt", "reports"), "append", sink=self._add, available_now=available_now)

    def result(self, spark):
        """The newest version of every report: report, window_end, user_id, text."""
        schema = REPORTS + ", batch_id long"
        versions = [
            sinks.read_or_empty(spark, os.path.join(t.path, "batch_id=*"), schema, base=t.path).withColumn("late", F.lit(late))
            for late, t in enumerate((self.issued, self.still_open))
        ]
        newest = F.max_by("text", F.struct("batch_id", "late")).alias("text")
        return versions[0].unionByName(versions[1]).groupBy("report", "window_end", "user_id").agg(newest)

    def quarantine(self, spark):
        return self.bad_lines.read_all(spark, "file_name string, line_no long, line string, reason string")

    def close_input(self, spark):
        """Report all windows that have not passed yet."""
        last, newest = self._progress(spark)
        if last is not None:
            self.still_open.write_batch(self._due(spark, None, newest, None), last)

    def _progress(self, spark: SparkSession, before: int | None = None) -> tuple[int | None, int | None]:
        """The last batch (before batch ``before``) and the greatest time that any line has shown until then."""
        seen = sinks.read_or_empty(
            spark, os.path.join(self.clock.path, "batch_id=*"), "newest_us long, batch_id long", base=self.clock.path
        )
        if before is not None:
            seen = seen.where(F.col("batch_id") < before)
        return tuple(seen.agg(F.max("batch_id"), F.max("newest_us")).first())

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = csv.parse_lines(numbered_lines(batch)).persist()
        try:
            bad = parsed.where(F.col("reason").isNotNull())
            self.bad_lines.write_batch(bad.select("file_name", "line_no", "line", "reason"), batch_id)
            good = parsed.where(F.col("reason").isNull() & F.col("ts").isNotNull())
            views = good.where(F.col("behavior") == "pv").groupBy("item_id", _slot(self.slide_us).alias("pane_us"))
            self.items.write(views.agg(F.count("*").alias("pane_count")), batch_id)
            visits = good.groupBy("user_id", _slot(self.active_us).alias("slot_us"))
            self.users.write(visits.agg(F.count("*").alias("visits")), batch_id)
            newest = good.agg(F.max(F.unix_micros("ts"))).first()[0]
        finally:
            parsed.unpersist()
        before = self._progress(spark, batch_id)[1]
        now = newest if before is None else max(before, newest or before)
        self.clock.write_batch(spark.createDataFrame([(now,)], "newest_us long").coalesce(1), batch_id)
        self.issued.write_batch(self._due(spark, batch_id, before, now), batch_id)

    def _days(self, spark: SparkSession, batch_id: int | None, before: int | None, now: int | None) -> set[int] | None:
        """Days with counts of the windows that the batch touches or that pass from ``before`` to ``now``."""
        if batch_id is None or now is None:
            return None
        if before is not None and now - before > _MANY_DAYS * DAY_US:
            return None
        own = os.path.join(self.users.path, "day=*", f"batch_id={batch_id}")
        touched = sinks.read_or_empty(spark, own, self.users.schema + ", day int", base=self.users.path)
        spread = self.size_us // DAY_US + 1
        days = {d + i for (d,) in touched.select("day").distinct().collect() for i in range(-spread, spread + 1)}
        if before is not None:
            days |= set(range((before - self.size_us) // DAY_US - 1, now // DAY_US + 1))
        return days

    def _due(self, spark: SparkSession, batch_id: int | None, before: int | None, now: int | None) -> DataFrame:
        """The reports to issue: of passed windows, those that the batch changed or that passed just now.

        Without a batch and ``now``, those of all windows that end after ``before``.
        """
        days = self._days(spark, batch_id, before, now)
        touched = F.col("batch_id") == F.lit(batch_id) if batch_id is not None else F.lit(False)

        def passed(end: Column) -> Column:
            return end <= F.lit(now) if now is not None else F.lit(batch_id is None)

        def just_now(end: Column) -> Column:
            return end > F.lit(before) if before is not None else F.lit(batch_id is None)

        def due(counts: DataFrame, ends: Column) -> DataFrame:
            """end_us of each window to report, from counts that lie in the windows ``ends``."""
            windows = counts.groupBy(ends.alias("ends")).agg(F.max(touched).alias("touched"))
            windows = windows.select("touched", F.explode("ends").alias("end_us"))
            end = F.col("end_us")
            return windows.where(passed(end) & (F.col("touched") | just_now(end))).select("end_us").distinct()

        panes, size, slide = self.items.read(spark, days), self.size_us, self.slide_us
        ends = due(panes, F.sequence(F.col("pane_us") + slide, F.col("pane_us") + size, F.lit(slide)))
        near = ends.select(F.explode(F.sequence(F.col("end_us") - size, F.col("end_us") - slide, F.lit(slide))).alias("pane_us"))
        counts = windows_from_panes(panes.join(near.distinct(), "pane_us", "left_semi"), ["item_id"], size, slide, "view_count")
        counts = counts.join(ends.select(F.timestamp_micros("end_us").alias("window_end")), "window_end", "left_semi")
        ranked = top_n(counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id").asc()], self.n)
        hot = hot_items_board(ranked.select("window_end", "rank", "item_id", "view_count"))

        visits = self.users.read(spark, days)
        slot_end = F.col("slot_us") + self.active_us
        slots = due(visits, F.array(slot_end)).select((F.col("end_us") - self.active_us).alias("slot_us"))
        present = visits.join(slots, "slot_us", "left_semi").select("slot_us", "user_id").distinct()
        active = active_users_line(present.groupBy("slot_us").agg(F.count("*").alias("active_users")).select(
            F.lit(ACTIVE_LABEL).alias("label"), F.timestamp_micros("slot_us").alias("window_start"),
            F.timestamp_micros(slot_end).alias("window_end"), "active_users",
        ))

        day_end = (F.col("day").cast("long") + 1) * DAY_US
        daily = visits.groupBy("user_id", "day").agg(F.sum("visits").alias("visit_count"), F.max(touched).alias("touched"))
        often = daily.where(passed(day_end) & (F.col("touched") | just_now(day_end)) & (F.col("visit_count") > self.threshold))
        frequent = frequent_users_line(often.withColumn("window_end", F.timestamp_micros(day_end)))

        return (
            hot.select(F.lit("hot_items").alias("report"), "window_end", F.lit("").alias("user_id"), F.col("report").alias("text"))
            .unionByName(active.select(F.lit("active_users").alias("report"), "window_end", F.lit("").alias("user_id"), F.col("line").alias("text")))
            .unionByName(frequent.select(F.lit("frequent_users").alias("report"), "window_end", "user_id", F.col("line").alias("text")))
        )
