"""Running totals per user on the behaviour stream: one row per record.

Within a micro-batch the totals are a prefix scan over chunks of records, as in
the table jobs, so a user who holds much of the traffic is spread over tasks.
To these come the user's totals of all earlier batches, one small row per user
and batch, which are folded into a snapshot now and then.  Spark's state store
remembers which records have been seen, so a record that is delivered again, in
this or a later file, counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators.rolling import Running, running
from clicktide.streaming import ingest, sinks, sources
from clicktide.streaming.continuous import ContinuousJob

_TOP = "struct<max_ms:bigint,order:bigint,max_item_id:string>"
TOTALS = f"user_id string, buys bigint, top {_TOP}"
ROWS = "seq long, user_id string, buys_so_far long, max_ts timestamp, max_seq long, max_item_id string"


class UserTotals(ContinuousJob):
    """Behaviour files -> per record, its user's purchases so far and the record with the latest event time so far.

    Records count by seq within a micro-batch and in the order of batches, so
    files should land in seq order.  Every ``snapshot_every`` batches the
    users' totals are folded into one row each.
    """

    def __init__(self, workdir: str, behavior: str = "buy", snapshot_every: int = 50):
        super().__init__(workdir)
        self.behavior, self.snapshot_every = behavior, snapshot_every
        self.rows = sinks.VersionedTable(self.path("rows"))
        self.totals = sinks.VersionedTable(self.path("totals"))

    def run(self, spark, landing, available_now=True, max_files_per_trigger=None):
        once = ingest.drop_repeated_deliveries(sources.behavior_stream(spark, landing, max_files_per_trigger))
        records = once.select("seq", "user_id", "item_id", "behavior", "ts_ms")
        return sinks.run(records, self.path("ckpt", "totals"), "append", sink=self._add, available_now=available_now)

    def result(self, spark):
        return self.rows.read_all(spark, ROWS)

    def _before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """user_id, buys and top as they stood before the batch."""
        if batch_id and batch_id % self.snapshot_every == 0 and not self.totals.has_snapshot(spark, batch_id - 1):
            self.totals.snapshot(spark, ["user_id"], batch_id - 1)
        return self.totals.read_latest(spark, ["user_id"], TOTALS, before=batch_id)

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = batch.persist()
        try:
            buys = (F.col("behavior").eqNullSafe(F.lit(self.behavior))).cast("long")
            # The greatest time; among equal ones the smallest seq.
            top = F.struct(F.col("ts_ms").alias("max_ms"), (-F.col("seq")).alias("order"), F.col("item_id").alias("max_item_id"))
            users = records.select("user_id").distinct()
            same_user = F.col("user_id").eqNullSafe(F.col("known"))
            before = self._before(spark, batch_id).select(
                F.col("user_id").alias("known"), F.col("buys").alias("buys_before"), F.col("top").alias("top_before")
            ).join(users, same_user, "left_semi").persist()
            scanned = running(records, ["user_id"], "seq", [Running("buys", buys, "sum"), Running("top", top, "max")])
            counted = scanned.join(before, same_user, "left")
            buys_so_far = F.col("buys") + F.coalesce("buys_before", F.lit(0))
            counted = counted.select("seq", "user_id", buys_so_far.alias("buys_so_far"), F.greatest("top", "top_before").alias("top"))
            self.rows.write_batch(counted.select(
                "seq", "user_id", "buys_so_far", F.timestamp_millis("top.max_ms").alias("max_ts"),
                (-F.col("top.order")).alias("max_seq"), F.col("top.max_item_id").alias("max_item_id"),
            ), batch_id)
            added = records.groupBy("user_id").agg(F.sum(buys).alias("buys"), F.max(top).alias("top"))
            joined = added.join(before, same_user, "left")
            self.totals.write_batch(joined.select(
                "user_id", (F.col("buys") + F.coalesce("buys_before", F.lit(0))).alias("buys"),
                F.greatest("top", "top_before").alias("top"),
            ), batch_id)
            before.unpersist()
        finally:
            records.unpersist()
