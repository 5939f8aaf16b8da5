"""Ingest stage: landing files to clean, deduplicated tables.

A record delivered twice keeps its ``seq``.  By default every seq is
remembered in the stream's state store (RocksDB keeps it on disk), so a new
record is kept however late it lands.  A caller who knows how late files can be
may bound the state with a horizon on an arrival clock (the collector's arrival
time for clicks; the arrival number itself for the behaviour log); records that
land later than that are then lost, repeated or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.sources import behavior_csv as csv
from clicktide.sources.text_files import numbered_lines
from clicktide.session import DEFAULTS
from clicktide.streaming import sinks, sources
from clicktide.streaming.seen import first_deliveries

_SEQ_CLOCK_OFFSET = 1 << 40
_STORE = "spark.sql.streaming.stateStore.providerClass"


def drop_repeated_deliveries(
    stream: DataFrame,
    key: str = "seq",
    arrival_ms: str | None = None,
    horizon: str | None = None,
    seq_horizon: int | None = None,
) -> DataFrame:
    """Keep the first delivery of every ``key``.

    With a horizon, keys are remembered that long only: ``horizon`` is on
    the arrival time ``arrival_ms``, ``seq_horizon`` on the arrival number
    ``key`` itself, read as microseconds.
    """
    if horizon is None and seq_horizon is None:
        return stream.dropDuplicates([key])
    clock = "_arrival_clock"
    if horizon is not None:
        with_clock = stream.withColumn(clock, F.timestamp_millis(arrival_ms))
        delay = horizon
    else:
        # Spark treats a row at or before the watermark as late, and the
        # watermark starts at the epoch; the offset keeps arrival number 0
        # after it.
        with_clock = stream.withColumn(
            clock, F.timestamp_micros(F.col(key) + F.lit(_SEQ_CLOCK_OFFSET))
        )
        delay = f"{int(seq_horizon)} microseconds"
    return (
        with_clock.withWatermark(clock, delay)
        .dropDuplicatesWithinWatermark([key])
        .drop(clock)
    )


def clean_clicks(stream: DataFrame, horizon: str | None = None, compact: bool = False) -> DataFrame:
    """Deduplicated clicks projected to seq, user_name, url, ts (plus ts_ms, arrival_ms)."""
    once = first_deliveries(stream) if compact else drop_repeated_deliveries(stream, "seq", "arrival_ms", horizon)
    return once.select(
        "seq", "user_name", "url", F.timestamp_millis("ts_ms").alias("ts"), "ts_ms", "arrival_ms"
    )


def ingest_clicks(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    horizon: str | None = None,
    available_now: bool = True,
    compact: bool = False,
) -> StreamingQuery:
    """Landing click files -> clean click table (parquet, exactly once).

    With ``compact``, seen clicks take a bit each instead of a key each, and
    none is forgotten.  A checkpoint made one way can't go on the other way.
    """
    if compact and horizon is not None:
        raise ValueError("a compact memory has no horizon")
    stream = sources.click_stream(spark, landing, max_files_per_trigger)
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, DEFAULTS[_STORE] if compact else before)
    try:
        return sinks.run(
            clean_clicks(stream, horizon, compact), checkpoint, "append", path=table, available_now=available_now
        )
    finally:
        spark.conf.set(_STORE, before)


def ingest_behaviors(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    seq_horizon: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Landing typed behaviour files -> clean behaviour table, one row per seq."""
    stream = sources.behavior_stream(spark, landing, max_files_per_trigger)
    once = drop_repeated_deliveries(stream, "seq", seq_horizon=seq_horizon)
    return sinks.run(once, checkpoint, "append", path=table, available_now=available_now)


class CsvIngest:
    """Landing behaviour CSV files -> typed record table and quarantine table.

    One query parses each micro-batch once, persists it, and writes the good
    records and the rejected lines as that batch's version of two versioned
    tables, so a replayed batch replaces its own output and nothing is lost
    or written twice.
    """

    def __init__(self, records: str, quarantine: str):
        self.records = sinks.VersionedTable(records)
        self.quarantine = sinks.VersionedTable(quarantine)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = csv.parse_lines(numbered_lines(batch)).persist()
        try:
            self.records.write_batch(
                parsed.where(F.col("reason").isNull()).select(*csv.RECORD_COLUMNS), batch_id
            )
            self.quarantine.write_batch(
                parsed.where(F.col("reason").isNotNull()).select(
                    "file_name", "line_no", "line", "reason"
                ),
                batch_id,
            )
        finally:
            parsed.unpersist()

    def run(
        self,
        spark: SparkSession,
        landing: str,
        checkpoint: str,
        max_files_per_trigger: int | None = None,
        available_now: bool = True,
    ) -> StreamingQuery:
        lines = sources.split_line_stream(spark, landing, max_files_per_trigger)
        return sinks.run(lines, checkpoint, "append", sink=self, available_now=available_now)

    def read_records(self, spark: SparkSession) -> DataFrame:
        return self.records.read_all(
            spark,
            "file_name string, line_no long, user_id string, item_id string, "
            "category_id string, behavior string, ts timestamp",
        )

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return self.quarantine.read_all(
            spark, "file_name string, line_no long, line string, reason string"
        )
