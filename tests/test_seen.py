"""Repeated deliveries are dropped over restarts; the clicks are made up for the test."""

from clicktide.streaming import sinks
from clicktide.streaming.seen import first_deliveries

CLICKS = "seq long, url string, ts_ms long"


def test_each_record_once_over_restarts(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    big = (1 << 53) + 1
    batches = [
        [(0, "/a", big), (63, None, None), (64, "/b", 1), (64, "/b", 1), (big, "/far", 2)],
        [(64, "/b", 1), (0, "/a", big), (1 << 22, "/c", 3), (1, "/late", 4), (big, "/far", 2), (big + 1, "/next", 5)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, CLICKS).repartition(3).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(CLICKS).parquet(landing)
        sinks.run(first_deliveries(stream), checkpoint, "append", path=table)
    found = [tuple(r) for r in spark.read.parquet(table).collect()]
    assert len(found) == 7 and set(found) == set(batches[0] + batches[1])
