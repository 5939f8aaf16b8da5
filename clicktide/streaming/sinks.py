"""Stream sinks and query runners.

``VersionedTable`` is a ``foreachBatch`` sink: micro-batch ``n`` is written
to ``<path>/batch_id=n``, replacing whatever an earlier attempt of the same
batch left there.  A restarted query replays an unfinished batch with the
same id and the same input, so the table holds every batch exactly once.
Readers take either all rows (append-style outputs) or, for update-mode
aggregates, the version with the greatest batch id per key.

A long-running update-mode query adds one small folder per batch.
``snapshot`` folds the batches up to a given id into one snapshot of the
latest row per key (under ``_snapshots``, which table scans skip), and
``read_latest`` then reads the newest snapshot plus the later batches only.
Nothing is deleted; old batch folders can be archived once a snapshot
covers them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_or_empty(spark: SparkSession, path: str, schema: str, base: str | None = None) -> DataFrame:
    """The parquet data at ``path``; an empty table if nothing has been written there yet.

    Any other failure to read is raised.
    """
    reader = spark.read.schema(schema)
    try:
        return (reader.option("basePath", base) if base else reader).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class VersionedTable:
    """A table of micro-batch outputs, one folder per batch id."""

    def __init__(self, path: str):
        self.path = path

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self.write_batch(df, batch_id)

    def read_all(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Every row of every batch, without the batch id."""
        df = self._read(spark, schema)
        return df.drop("batch_id")

    def read_latest(
        self, spark: SparkSession, keys: Sequence[str], schema: str | None = None, before: int | None = None
    ) -> DataFrame:
        """For each key, the row of the greatest batch id (the current value), or of the greatest below ``before``."""
        df = self._with_snapshot(spark, self._read(spark, schema), before)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return self._latest(df, keys)

    @staticmethod
    def _latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        values = [c for c in df.columns if c not in set(keys) | {"batch_id"}]
        latest = df.groupBy(*keys).agg(
            F.max_by(F.struct(*values), "batch_id").alias("_v")
        )
        return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def _snapshot_ids(self, spark: SparkSession) -> list[int]:
        """Snapshots recorded in the manifest (one small row per completed snapshot)."""
        rows = read_or_empty(spark, os.path.join(self.path, "_snapshots", "manifest"), "upto long").collect()
        return sorted(r.upto for r in rows)

    def has_snapshot(self, spark: SparkSession, upto: int) -> bool:
        return upto in self._snapshot_ids(spark)

    def _with_snapshot(self, spark: SparkSession, batches: DataFrame, before: int | None = None) -> DataFrame:
        ids = [i for i in self._snapshot_ids(spark) if before is None or i < before]
        if not ids:
            return batches
        upto = ids[-1]
        snap = spark.read.parquet(os.path.join(self.path, "_snapshots", f"upto={upto}"))
        later = batches.where(F.col("batch_id") > upto)
        return snap.withColumn("batch_id", F.lit(upto).cast(later.schema["batch_id"].dataType)).unionByName(later)

    def snapshot(self, spark: SparkSession, keys: Sequence[str], upto: int) -> str:
        """Write the latest row per key over batches up to ``upto``; returns its folder."""
        batches = self._with_snapshot(spark, self._read(spark, None)).where(F.col("batch_id") <= upto)
        out = os.path.join(self.path, "_snapshots", f"upto={int(upto)}")
        self._latest(batches, keys).write.mode("errorifexists").parquet(out)
        # Recorded only after the snapshot's write has committed.
        spark.createDataFrame([(int(upto),)], "upto long").coalesce(1).write.mode("append").parquet(
            os.path.join(self.path, "_snapshots", "manifest")
        )
        return out

    def _read(self, spark: SparkSession, schema: str | None) -> DataFrame:
        batches = os.path.join(self.path, "batch_id=*")
        if schema is None:
            return spark.read.option("basePath", self.path).parquet(batches)
        return read_or_empty(spark, batches, schema + ", batch_id long", base=self.path)


def run(
    df: DataFrame,
    checkpoint: str,
    output_mode: str,
    *,
    sink: VersionedTable | None = None,
    path: str | None = None,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    timeout_s: float | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Start a streaming query and, with ``available_now``, wait for it to finish.

    Give either ``sink`` (a ``VersionedTable`` fed by ``foreachBatch``) or
    ``path`` (Spark's exactly-once file sink in format ``fmt``).  Without
    ``available_now`` the query keeps running on ``processing_time``
    triggers and is returned at once.

    A run that is still going after ``timeout_s`` seconds is stopped and
    raises ``TimeoutError``: what it has written so far is committed, and a
    new run on the same checkpoint goes on from there.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if sink is not None:
        w = w.foreachBatch(sink)
    else:
        if path is None:
            raise ValueError("give sink or path")
        w = w.format(fmt).option("path", path)
        if partition_by:
            w = w.partitionBy(*partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    query = w.start()
    if available_now:
        finished = query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
        if timeout_s is not None and not finished:
            query.stop()
            raise TimeoutError(f"stream {name or query.id} did not finish within {timeout_s} seconds")
    return query
