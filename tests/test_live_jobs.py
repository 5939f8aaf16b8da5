"""Live reports, timers, running totals and folds on files that land late, repeatedly and in any order.

All lines, clicks and records are made up for the tests.
"""

import datetime as dt
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from clicktide import schemas
from clicktide.sources.text_files import read_numbered_lines
from clicktide.streaming.click_folds import ClickFolds, Fold, SessionFolds
from clicktide.streaming.click_timers import PARTS, ClickTimers
from clicktide.streaming.live_reports import LiveReports
from clicktide.streaming.user_totals import UserTotals

NOON = 1_772_452_800  # 2026-03-02 12:00 UTC


def at(seconds):
    return dt.datetime.fromtimestamp(NOON + seconds, dt.UTC).replace(tzinfo=None)


def test_lines_of_a_split_file_are_numbered(spark, tmp_path):
    texts = {"a.csv": [f"line {i} " + "x" * (i * 37 % 90) for i in range(3000)], "b c.csv": ["", "one", ""], "empty.csv": []}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        found = read_numbered_lines(spark, str(tmp_path))
        assert sorted(map(tuple, found.collect())) == sorted(
            (name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)
        )
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def land_lines(folder, name, lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(line + "\n" for line in lines))


def view(user, item, seconds):
    return f"{user},{item},7,pv,{NOON + seconds}"


def reports(job, spark, kind):
    return {(r.window_end, r.user_id): r.text for r in job.result(spark).where(F.col("report") == kind).collect()}


def test_reports_are_issued_when_their_window_has_passed_and_replaced_by_late_lines(spark, tmp_path):
    landing, job = tmp_path / "landing", LiveReports(str(tmp_path / "work"), threshold=2)
    land_lines(landing, "1.csv", [view("ana", 5, 10), view("ana", 5, 20), view("bo", 6, 30), "header,line"])
    job.run(spark, str(landing))
    assert reports(job, spark, "hot_items") == reports(job, spark, "active_users") == {}

    land_lines(landing, "2.csv", [view("cy", 5, 700)])
    job.run(spark, str(landing))
    first = reports(job, spark, "hot_items")
    assert set(first) == {(at(300), ""), (at(600), "")} and "No. 1 : ItemId: 5 Count: 2\nNo. 2 : ItemId: 6 Count: 1" in first[at(300), ""]
    assert reports(job, spark, "active_users") == {
        (at(600), ""): "Active Users Per 10 minutes Window: 2026-03-02 12:00:00.0-----2026-03-02 12:10:00.0 Active Users: 2"
    }

    land_lines(landing, "3.csv", [view("di", 6, 40), view("di", 6, 50), view("di", 6, 50)])
    job.run(spark, str(landing))
    assert "No. 1 : ItemId: 6 Count: 4\nNo. 2 : ItemId: 5 Count: 2" in reports(job, spark, "hot_items")[at(300), ""]
    assert reports(job, spark, "active_users")[at(600), ""].endswith("Active Users: 3")
    assert reports(job, spark, "frequent_users") == {}

    job.close_input(spark)
    assert len(reports(job, spark, "hot_items")) == 14
    assert reports(job, spark, "frequent_users") == {(at(43_200), "di"): "Frequent User: di Visit Count: 3"}
    assert [(r.file_name, r.line_no, r.reason) for r in job.quarantine(spark).collect()] == [("1.csv", 4, "too_few_fields")]

    # A day later the old day passes, and a line that is a year ahead changes nothing before it.
    land_lines(landing, "4.csv", [view("di", 6, 90_000), view("eo", 1, 365 * 86_400), view("ana", 9, 60)])
    job.run(spark, str(landing))
    assert reports(job, spark, "frequent_users") == {
        (at(43_200), "di"): "Frequent User: di Visit Count: 3", (at(43_200), "ana"): "Frequent User: ana Visit Count: 3"
    }


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_final_reports_do_not_depend_on_landing_order(spark, tmp_path, order):
    files = [[view(f"u{i % 5}", i % 3, i * 97 + k * 1000) for i in range(40)] for k in range(3)]
    landing, job = tmp_path / "landing", LiveReports(str(tmp_path / "work"))
    for k in order:
        land_lines(landing, f"{k}.csv", files[k])
        job.run(spark, str(landing))
    job.close_input(spark)
    whole = LiveReports(str(tmp_path / "whole"))
    whole.run(spark, str(landing))
    whole.close_input(spark)
    assert sorted(job.result(spark).collect()) == sorted(whole.result(spark).collect())


def land(spark, folder, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def click(seq, user, ms, url="/maps"):
    return seq, user, url, ms, ms


def test_timers_fire_once_and_survive_restarts(spark, tmp_path):
    landing, job = str(tmp_path / "landing"), ClickTimers(str(tmp_path / "work"))
    start = NOON * 1000

    def fired():
        return sorted((r.user_name, r.at) for r in job.result(spark).where("kind = 'timer'").collect())

    land(spark, landing, schemas.CLICK_EVENTS, [click(1, "ravi", start), click(2, "ravi", start + 4000), click(3, "ravi", start + 4000)])
    job.run(spark, landing)
    assert fired() == []
    # A copy of a click, one that is an hour old, and one that lets the first timer fire.
    land(spark, landing, schemas.CLICK_EVENTS, [click(1, "ravi", start), click(4, "ines", start - 3_600_000), click(5, "ines", start + 11_000)])
    job.run(spark, landing)
    job.close_input(spark)
    assert fired() == [("ines", at(-3590)), ("ines", at(21)), ("ravi", at(10)), ("ravi", at(14))]
    assert job.result(spark).where("kind = 'arrival'").count() == 5
    land(spark, landing, schemas.CLICK_EVENTS, [click(6, "ravi", start + 12_000)])
    job.run(spark, landing)
    job.close_input(spark)
    assert len(fired()) == 5 and ("ravi", at(22)) in fired()


def test_timers_of_many_users_share_few_groups(spark, tmp_path):
    landing, job = str(tmp_path / "landing"), ClickTimers(str(tmp_path / "work"))
    start = NOON * 1000
    land(spark, landing, schemas.CLICK_EVENTS, [click(i, f"user{i}", start + i % 7) for i in range(3 * PARTS)])
    query = job.run(spark, landing)
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= PARTS
    job.close_input(spark)
    assert job.result(spark).where("kind = 'timer'").count() == 3 * PARTS


def test_user_totals_over_batches_and_snapshots(spark, tmp_path):
    landing, job = str(tmp_path / "landing"), UserTotals(str(tmp_path / "work"), snapshot_every=2)
    records = [(i, "ana" if i % 3 else None, f"i{i}" if i % 4 else None, "7", "buy" if i % 2 else None, 1000 * (i * 7 % 10)) for i in range(40)]
    for first in range(0, 40, 8):
        land(spark, landing, schemas.USER_BEHAVIOR, records[max(first - 2, 0) : first + 8])
        job.run(spark, landing)
    want, state = {}, {}
    for seq, user, item, _, behavior, ms in records:
        buys, top = state.get(user, (0, (-1, 0, None)))
        state[user] = buys + (behavior == "buy"), (ms, seq, item) if ms > top[0] else top
        want[seq] = (user, state[user][0], *state[user][1])
    rows = job.result(spark).select("seq", "user_id", "buys_so_far", F.unix_millis("max_ts"), "max_seq", "max_item_id").collect()
    assert len(rows) == 40 and {r[0]: tuple(r[1:]) for r in rows} == want


PATH = Fold(lambda a, b: f"{a}>{b}", lambda: F.col("url"), "string")


def test_folds_keep_the_order_of_clicks(spark, tmp_path):
    landing = str(tmp_path / "landing")
    job = ClickFolds(str(tmp_path / "work"), fold=PATH)
    clicks = [click(i, "ravi", NOON * 1000 + i * i, f"/{i}") for i in range(60)]
    for rows in (clicks[:25], clicks[20:45], clicks[45:]):
        land(spark, landing, schemas.CLICK_EVENTS, rows)
        job.run(spark, landing)
    found = [tuple(r) for r in job.folds(spark).collect()]
    assert found == [("fold", "ravi", at(0), at(10), ">".join(f"/{i}" for i in range(60)))]


def test_window_function_sees_all_clicks(spark, tmp_path):
    landing = str(tmp_path / "landing")

    def longest(clicks):
        times = sorted(t for pdf in clicks for t in pdf["ts_us"].tolist())
        return max(b - a for a, b in pairwise(times))

    job = ClickFolds(str(tmp_path / "work"), window=longest)
    for rows in ([click(1, "ravi", NOON * 1000), click(2, "ines", NOON * 1000 + 9000)], [click(3, "odo", NOON * 1000 + 2000)]):
        land(spark, landing, schemas.CLICK_EVENTS, rows)
        job.run(spark, landing)
        found = [r.value for r in job.result(spark).where("kind = 'window'").collect()]
    assert found == [7_000_000]


def test_late_click_joins_two_sessions(spark, tmp_path):
    landing, job = str(tmp_path / "landing"), SessionFolds(str(tmp_path / "work"), fold=PATH)
    start = NOON * 1000
    steps = [
        ([click(1, "ravi", start, "a"), click(2, "ravi", start + 9000, "c")], [(at(0), at(5), "a"), (at(9), at(14), "c")]),
        ([click(3, "ravi", start + 5000, "b"), click(4, None, start)], [(at(0), at(14), "a>b>c")]),
    ]
    for rows, want in steps:
        land(spark, landing, schemas.CLICK_EVENTS, rows)
        job.run(spark, landing)
        assert sorted(tuple(r)[1:] for r in job.result(spark).collect()) == want
