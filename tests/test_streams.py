"""Continuous jobs on files that land late, out of order and repeatedly.

All clicks and behaviour records are made up for the tests.
"""

import pytest

from clicktide import schemas
from clicktide.streaming import analytics, continuous, sinks, sources

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def land_clicks(spark, folder, rows):
    """Append one file of (seq, user, seconds of arrival)."""
    data = [(seq, user, "/maps", at * 1000, at * 1000) for seq, user, at in rows]
    spark.createDataFrame(data, schemas.CLICK_EVENTS).coalesce(1).write.mode("append").parquet(folder)


def test_late_files_are_ingested_and_counted_once(spark, tmp_path):
    landing, counts = str(tmp_path / "landing"), continuous.RunningClickCounts(str(tmp_path / "work"))
    # The second file is hours and two million arrivals behind the first, and repeats one of its clicks.
    files = [
        [(2_000_010, "ravi", 90_000), (2_000_011, "ines", 90_001)],
        [(3, "ravi", 10), (4, "ravi", 11), (2_000_010, "ravi", 90_000)],
        [(2_000_012, "ravi", 90_002), (5, "odo", 12)],
    ]
    for rows in files:
        land_clicks(spark, landing, rows)
        counts.run(spark, landing)
    assert sorted((r.user_name, r.clicks_so_far, r.seq) for r in counts.result(spark).collect()) == [
        ("ines", 1, 2_000_011),
        ("odo", 1, 5),
        ("ravi", 1, 2_000_010),
        ("ravi", 2, 3),
        ("ravi", 3, 4),
        ("ravi", 4, 2_000_012),
    ]


def test_count_windows_take_late_clicks(spark, tmp_path):
    landing, windows = str(tmp_path / "landing"), continuous.CountWindows(str(tmp_path / "work"))
    for rows in ([(10, "ravi", 100), (11, "ravi", 101), (12, "ravi", 102)], [(1, "ravi", 1)]):
        land_clicks(spark, landing, rows)
        windows.run(spark, landing)
    assert sorted((r.k, r.seq, r.window_clicks) for r in windows.result(spark).collect()) == [(2, 11, 2), (4, 1, 4)]


def test_a_run_that_takes_too_long_raises(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land_clicks(spark, landing, [(1, "ravi", 1)])
    stream = sources.click_stream(spark, landing)
    with pytest.raises(TimeoutError):
        sinks.run(stream, str(tmp_path / "ckpt"), "append", path=str(tmp_path / "out"), timeout_s=0.001)
    sinks.run(stream, str(tmp_path / "ckpt"), "append", path=str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_unreadable_output_is_an_error(spark, tmp_path):
    assert sinks.read_or_empty(spark, str(tmp_path / "none"), "a long").count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("no parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        sinks.read_or_empty(spark, str(tmp_path / "bad"), "a long").collect()


def test_midnight_timer_closes_each_day_of_a_user_in_every_batch(spark, tmp_path):
    landing, job = str(tmp_path / "landing"), continuous.FrequentUsersTimed(str(tmp_path / "work"), threshold=3)
    seq = 0
    for day, records in enumerate((5, 4, 6)):
        for hour in (1, 12):  # the second file of a day moves the watermark into it
            n = records if hour == 1 else 1
            rows = [(seq + i, "u1", "i", "c", "pv", day * DAY_MS + hour * HOUR_MS + i) for i in range(n)]
            seq += n
            spark.createDataFrame(rows, schemas.USER_BEHAVIOR).coalesce(1).write.mode("append").parquet(landing)
            job.run(spark, landing)
    job.close_input(spark)
    # A batch sees the watermark of the batch before it, so a day's first file still counts for the day
    # before; the last period holds one record and stays below the threshold.
    assert sorted((str(r.day), r.visit_count) for r in job.result(spark).collect()) == [
        ("1970-01-01", 10),
        ("1970-01-02", 7),
    ]


def test_count_windows_of_many_users_share_few_groups(spark, tmp_path):
    landing, users = str(tmp_path / "landing"), 3 * analytics.USER_PARTS
    land_clicks(spark, landing, [(i, f"user{i % users}", i) for i in range(2 * users)])
    windows = analytics.count_window_stream(sources.click_stream(spark, landing))
    query = sinks.run(windows, str(tmp_path / "ckpt"), "append", path=str(tmp_path / "out"))
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= analytics.USER_PARTS
    assert spark.read.parquet(str(tmp_path / "out")).where("k = 2 AND window_clicks = 2").count() == users


def test_hot_items_of_files_in_order_remember_few_records(spark, tmp_path):
    # Made-up page views; every round delivers the very first record again.
    landing, job = str(tmp_path / "in"), continuous.HotItems(str(tmp_path / "job"), seq_horizon=10_000)
    for i in range(3):
        views = [(n * 10_000, "u", f"i{n % 2}", "c", "pv", n * 1000) for n in {0, *range(i * 20, i * 20 + 20)}]
        spark.createDataFrame(views, schemas.USER_BEHAVIOR).write.parquet(f"{landing}/{i}")
        job.run(spark, landing)
    counts = {(r.item_id, r.view_count) for r in job.result(spark).collect()}
    assert counts == {("i0", 30), ("i1", 30)}
    assert spark.read.format("statestore").load(job.path("ckpt", "ingest")).count() <= 3
