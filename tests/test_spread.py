"""Work on nearly unique keys is spread over as many tasks as the session sets, however small its input.

All clicks and records are made up for the tests.
"""

from collections import Counter

from clicktide import schemas
from clicktide.operators import transforms
from clicktide.operators.dedup import one_per_seq
from clicktide.plans import behavior, clicks, traffic

HOUR_MS = 3_600_000


def tasks(df) -> int:
    return df.rdd.getNumPartitions()


def setting(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def records(spark, rows):
    """Behaviour records of (item, ms), each delivered twice."""
    data = [(i, f"u{i % 3}", item, "7", "pv", ms) for i, (item, ms) in enumerate(rows)]
    return spark.createDataFrame(data * 2, schemas.USER_BEHAVIOR)


def test_sliding_count_sums_steps_over_all_blocks(spark):
    # Sixteen windows of 60 seconds make a block: the times lie on both sides of the edges at 0 and 960 seconds.
    times = [-3000, -1, 0, 1999, 2000, 900_000, 958_000, 959_999, 960_000, 961_000, 961_000, 1_020_000, 5_000_000]
    rows = [(i, user, "/maps", ms, 0) for i, (user, ms) in enumerate([*(("ana", t) for t in times), ("Ana", 959_000)])]
    got = clicks.sliding_count_of(spark.createDataFrame(rows * 2, schemas.CLICK_EVENTS))
    want = Counter((user, ms // 2000 * 2 - 2 * i) for _, user, _, ms, _ in rows for i in range(30))
    found = got.selectExpr("user_name", "unix_seconds(window_start) AS s", "unix_seconds(window_end) AS e", "clicks").collect()
    assert {(r.user_name, r.s): r.clicks for r in found} == want and len(found) == len(want)
    assert all(r.e == r.s + 60 for r in found)
    assert tasks(got) == setting(spark)


def test_item_view_counts_are_spread(spark):
    got = behavior.item_view_counts_of(records(spark, [("a", 0), ("a", 15 * HOUR_MS), ("b", 16 * HOUR_MS)]))
    assert got.count() == 36 and {r.view_count for r in got.collect()} == {1}
    assert tasks(got) == setting(spark)


def test_automated_users_are_spread(spark):
    rows = [(i, "bot", i * 3 * HOUR_MS) for i in range(9)] + [(9, "ana", 0)]
    got = traffic.automated_users_of(spark.createDataFrame(rows * 2, "seq long, user_key string, ts_ms long"))
    assert [(r.user_key, r.records, r.longest_pause_ms) for r in got.collect()] == [("bot", 8, 3 * HOUR_MS)]
    shuffles = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_key" in shuffles and shuffles.count("REPARTITION_BY_NUM") >= 2


def test_records_are_told_apart_in_many_tasks(spark):
    once = one_per_seq(records(spark, [("a", ms) for ms in range(50)]).select("seq", "item_id", "ts_ms"))
    assert once.count() == 50 and tasks(once) == setting(spark)


def test_category_and_daily_jobs_count_each_record_once(spark):
    log = records(spark, [("a", 0), ("a", 1), ("b", 2), ("b", 24 * HOUR_MS)])
    tops = behavior.category_hot_items_of(log)
    assert sorted((str(r.day), r.rank, r.item_id, r.view_count) for r in tops.collect()) == [
        ("1970-01-01", 1, "a", 2), ("1970-01-01", 2, "b", 1), ("1970-01-02", 1, "b", 1)
    ]
    days = behavior.daily_activity_summary_of(log)
    assert sorted(tuple(r)[1:] for r in days.collect()) == [(1, 1, 1, 0, 1), (3, 3, 3, 0, 2)]
    for job in (tops, days):
        assert "REPARTITION_BY_NUM" in job._jdf.queryExecution().executedPlan().toString()


def test_category_tops_take_more_tasks_for_more_records(spark, monkeypatch):
    monkeypatch.setattr(transforms, "ROWS_OF_TASK", 5)
    log = records(spark, [("a", ms) for ms in range(50)])
    tops = behavior.category_hot_items_of(log)
    assert [(r.item_id, r.view_count) for r in tops.collect()] == [("a", 50)] and tasks(tops) == 20 > setting(spark)


def test_item_view_counts_take_more_tasks_for_more_records(spark, monkeypatch):
    monkeypatch.setattr(transforms, "ROWS_OF_TASK", 5)
    got = behavior.item_view_counts_of(records(spark, [("a", ms) for ms in range(50)]))
    assert {r.view_count for r in got.collect()} == {50} and tasks(got) == 20 > setting(spark)
