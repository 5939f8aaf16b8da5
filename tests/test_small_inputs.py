"""Jobs on small hand-built inputs with answers worked out by hand.

All rows are made up for the tests: visitors of a museum's pages, and
behaviour lines on window edges.  Times are seconds after the epoch.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicktide.functions.text import split_tokens
from clicktide.functions.timefmt import ts_text
from clicktide.plans import behavior_csv, clicks, misc, words
from clicktide.sources import behavior_csv as csv

CLICK_SCHEMA = "seq long, user_name string, url string, ts_ms long, arrival_ms long"

# In arrival order; the fifth click happened before the others of its visitor.
MUSEUM = [
    ("ravi", "/tickets", 3), ("ines", "/maps", 4), ("ravi", "/maps", 4), ("ines", "/maps", 12),
    ("ravi", "/cafe", 2), ("odo", "/tickets", 13), ("ravi", "/tickets", 21), ("ines", "/cafe", 17),
    ("ravi", "/maps", 21), ("ines", "/tickets", 30), ("ravi", "/cafe", 33),
]


def click_df(spark, rows):
    data = [(i, user, url, sec * 1000, sec * 1000) for i, (user, url, sec) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, CLICK_SCHEMA)


def ts(sec):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=sec)


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 20])
def test_rolling_counts_and_maxima(spark, chunk):
    df = click_df(spark, MUSEUM)
    counts = sorted((r.seq, r.clicks_so_far) for r in clicks.click_rolling_counts_of(df, chunk).collect())
    assert [n for _, n in counts] == [1, 1, 2, 2, 3, 1, 4, 3, 5, 4, 6]
    latest = sorted((r.seq, r.first_url, r.max_ts) for r in clicks.running_max_of(df, chunk).collect())
    assert [u for _, u, _ in latest] == [
        {"ravi": "/tickets", "ines": "/maps", "odo": "/tickets"}[user] for user, _, _ in MUSEUM
    ]
    assert [t for _, _, t in latest] == [ts(t) for t in (3, 4, 4, 12, 4, 13, 21, 17, 21, 30, 33)]
    holding = sorted((r.seq, r.max_seq) for r in clicks.running_max_by_of(df, chunk).collect())
    assert [s for _, s in holding] == [1, 2, 3, 4, 3, 6, 7, 8, 7, 10, 11]


@pytest.mark.parametrize("chunk", [1, 2, 1 << 20])
def test_running_max_ties(spark, chunk):
    rows = [("u", "/a", 1), ("u", "/b", 3), ("u", "/c", 2), ("u", "/d", 3)]
    df = click_df(spark, rows)
    mx = sorted(clicks.running_max_of(df, chunk).collect())
    assert [r.max_ts for r in mx] == [ts(1), ts(3), ts(3), ts(3)]
    assert {r.first_url for r in mx} == {"/a"}
    mb = sorted(clicks.running_max_by_of(df, chunk).collect())
    assert [r.max_url for r in mb] == ["/a", "/b", "/b", "/b"]
    assert [r.max_seq for r in mb] == [1, 2, 2, 2]


def test_top_click_user(spark):
    df = click_df(spark, MUSEUM)
    assert [tuple(r) for r in clicks.top_click_user_of(df).collect()] == [("ravi", 6)]
    # Without two of ravi's clicks both have four, and ravi had them first.
    tied = df.where(~F.col("seq").isin(9, 11))
    assert [tuple(r) for r in clicks.top_click_user_of(tied).collect()] == [("ravi", 4)]


def test_duplicate_deliveries_count_once(spark):
    df = click_df(spark, MUSEUM)
    doubled = df.unionByName(df.where("seq in (3, 10)"))
    assert sorted(map(tuple, clicks.click_rolling_counts_of(doubled).collect())) == sorted(
        map(tuple, clicks.click_rolling_counts_of(df).collect())
    )


@pytest.mark.parametrize("bucket_ms", [1000, 3000, 7000, 3_600_000])
def test_sessions(spark, bucket_ms):
    sessions = clicks.session_clicks_of(click_df(spark, MUSEUM), 5000, bucket_ms).collect()
    assert {(r.user_name, r.session_start, r.session_end, r.clicks) for r in sessions} == {
        ("ravi", ts(2), ts(9), 3),
        ("ravi", ts(21), ts(26), 2),
        ("ravi", ts(33), ts(38), 1),
        ("ines", ts(4), ts(9), 1),
        ("ines", ts(12), ts(22), 2),
        ("ines", ts(30), ts(35), 1),
        ("odo", ts(13), ts(18), 1),
    }


@pytest.mark.parametrize("chunk", [1, 3, 1 << 20])
def test_count_window(spark, chunk):
    windows = clicks.count_window_of(click_df(spark, MUSEUM), 5, 2, chunk).collect()
    assert sorted((r.user_name, r.k, r.window_clicks) for r in windows) == [
        ("ines", 2, 2), ("ines", 4, 4), ("ravi", 2, 2), ("ravi", 4, 4), ("ravi", 6, 5),
    ]


def test_user_window_clicks_last_arrival(spark):
    windows = clicks.user_window_clicks_of(click_df(spark, MUSEUM), "10 seconds")
    assert {(r.user_name, r.window_start, r.clicks, r.last_ts) for r in windows.collect()} == {
        ("ravi", ts(0), 3, ts(2)), ("ravi", ts(20), 2, ts(21)), ("ravi", ts(30), 1, ts(33)),
        ("ines", ts(0), 1, ts(4)), ("ines", ts(10), 2, ts(17)), ("ines", ts(30), 1, ts(30)),
        ("odo", ts(10), 1, ts(13)),
    }
    line = clicks.user_window_clicks_line(windows).where("user_name = 'ravi' AND clicks = 3").first().line
    assert line == "User: ravi, EndTime: 1970-01-01 00:00:02.0, Total Click Count: 3"


def test_unique_visitors(spark):
    df = click_df(spark, MUSEUM)
    want = {(ts(0), 2), (ts(10), 2), (ts(20), 1), (ts(30), 2)}
    for job in (clicks.unique_visitors_of, clicks.unique_visitors_incremental_of):
        assert {(r.window_start, r.unique_visitors) for r in job(df).collect()} == want


def test_top_urls_sliding(spark):
    top = clicks.top_urls_of(click_df(spark, MUSEUM))
    ranked = {(r.window_end, r.rank): (r.url, r.view_count) for r in top.collect()}
    assert {end for end, _ in ranked} == {ts(s) for s in range(5, 55, 5)}
    assert ranked[ts(5), 1] == ("/maps", 2) and ranked[ts(20), 1] == ("/maps", 3)
    assert ranked[ts(15), 1] == ("/maps", 3) and ranked[ts(15), 2] == ("/tickets", 2)
    assert ranked[ts(40), 1] == ("/tickets", 2)
    board = clicks.top_urls_board(top).where(F.col("window_end") == ts(15)).first()
    assert board.report == (
        "=" * 25 + "\nWindow End time: 1970-01-01 00:00:15.0\n"
        "No. 1 Url: /maps ViewCount: 3 \nNo. 2 Url: /tickets ViewCount: 2 \n" + "=" * 25 + "\n"
    )


def test_split_keeps_inner_empty_tokens(spark):
    want = {
        "": [""], "   ": [], " x": ["", "x"], "x   y ": ["x", "", "", "y"], "x\ty": ["x\ty"],
        "night train": ["night", "train"],
    }
    df = spark.createDataFrame([(c,) for c in want], "value string")
    assert {r.value: list(r.t) for r in df.select("value", split_tokens("value").alias("t")).collect()} == want


def test_word_counts(spark):
    lines = [("f", 1, "reed otter reed"), ("f", 2, "heron reed")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, value string")
    assert {r.word: r["count"] for r in words.word_count_final_of(df).collect()} == {"reed": 3, "otter": 1, "heron": 1}
    for chunk in (1, 4, 1 << 20):
        running = sorted((r.word, r.count1) for r in words.word_count_running_of(df, chunk).collect())
        assert running == [("heron", 1), ("otter", 1), ("reed", 1), ("reed", 2), ("reed", 3)]
    words.register_running_view(words.word_count_running_of(df), "wc_test")
    for repeated in (words.filter_by_expression(spark, "wc_test"), words.filter_by_sql(spark, "wc_test")):
        assert sorted(tuple(r) for r in repeated.collect()) == [("reed", 2), ("reed", 3)]
    assert {r.is_add for r in words.to_changelog(spark.table("wc_test")).collect()} == {True}


def test_time_text(spark):
    df = spark.createDataFrame([(0,), (250,), (3_600_000,), (1_772_409_600_123,), (None,)], "ms long")
    got = [r.t for r in df.select(ts_text(F.timestamp_millis("ms")).alias("t")).collect()]
    assert got == [
        "1970-01-01 00:00:00.0", "1970-01-01 00:00:00.25", "1970-01-01 01:00:00.0",
        "2026-03-02 00:00:00.123", None,
    ]


# Behaviour CSV rows sitting on window edges and around the UTC midnight at 172800 s.
CSV_LINES = [
    "u1,i1,c1,pv,86400", "u2,i1,c1,pv,86460", "u1,i2,c1,pv,86699", "u1,i2,c1,cart,86700",
    "u3,i3,c2,pv,86700", "u2,i2,c1,pv,87000", "u2,i1,c1,buy,90000", "u1,i3,c2,fav,172799",
    "u2,i1,c1,buy,172800", "u2,i3,c2,fav,172802", "u2,i3,c2,cart,172803",
]
BAD_LINES = {
    "u1,i1,c1,pv": "too_few_fields",
    "u1,i1,c1,pv,1.5": "bad_time",
    "u1,i1,c1,pv, 12": "bad_time",
    "u1,i1,c1,pv,12\r": "bad_time",
    "user_id,item_id,category_id,behavior,timestamp": "bad_time",
    "": "too_few_fields",
    ",,,,": "too_few_fields",
    "a,b,c,d,,x": "bad_time",
}


def csv_df(spark, lines):
    return spark.createDataFrame(
        [("f.csv", i, line) for i, line in enumerate(lines, start=1)], "file_name string, line_no long, line string"
    )


def test_csv_good_and_bad_lines(spark):
    lines = CSV_LINES + list(BAD_LINES) + ["u9,,c1,pv,12,extra", 'u9,"i9",c1,pv,-5']
    df = csv_df(spark, lines)
    good = csv.good_records(df).collect()
    bad = {r.line: r.reason for r in csv.rejects(df).collect()}
    assert bad == BAD_LINES
    assert len(good) + len(bad) == len(lines)
    extra = [r for r in good if r.user_id == "u9"]
    assert {(r.item_id, r.ts) for r in extra} == {("", ts(12)), ('"i9"', ts(-5))}
    with pytest.raises(Exception, match="bad behaviour line"):
        csv.good_records(df, on_bad="fail").collect()


def test_csv_hot_items_windows(spark):
    records = csv.good_records(csv_df(spark, CSV_LINES))
    rows = behavior_csv.hot_items_from_records(records).collect()
    assert len(rows) == 38
    assert len({r.window_end for r in rows}) == 14
    by_end = {}
    for r in rows:
        by_end.setdefault(r.window_end, []).append((r.rank, r.item_id, r.view_count))
    assert sorted(by_end[ts(86700)]) == [(1, "i1", 2), (2, "i2", 1)]
    assert sorted(by_end[ts(87000)]) == [(1, "i1", 2), (2, "i2", 1), (3, "i3", 1)]
    assert sorted(by_end[ts(90600)]) == [(1, "i2", 1)]


def test_csv_active_and_frequent_users(spark):
    records = csv.good_records(csv_df(spark, CSV_LINES))
    ten = {(r.window_start, r.active_users) for r in behavior_csv.active_users_from_records(records).collect()}
    assert ten == {(ts(86400), 3), (ts(87000), 1), (ts(90000), 1), (ts(172200), 1), (ts(172800), 1)}
    hour = {
        (r.window_start, r.active_users)
        for r in behavior_csv.active_users_from_records(records, "1 hour").collect()
    }
    assert hour == {(ts(86400), 3), (ts(90000), 1), (ts(169200), 1), (ts(172800), 1)}
    freq = [tuple(r) for r in behavior_csv.frequent_users_from_records(records).collect()]
    assert freq == [("u1", dt.date(1970, 1, 2), 4)]


def test_csv_times_at_both_ends_of_64_bits(spark):
    lines = [f"u1,i1,c1,pv,{t}" for t in (-(2**63), 2**63 - 1, 2**63)]
    df = csv_df(spark, lines)
    good = csv.good_records(df).collect()
    assert [(r.line_no, r.ts) for r in sorted(good)] == [(1, None), (2, None)]
    assert [(r.line_no, r.reason) for r in csv.parse_lines(df).orderBy("line_no").collect()] == [
        (1, None), (2, None), (3, "bad_time"),
    ]


def test_visits_and_fanout(spark):
    df = click_df(spark, MUSEUM)
    assert clicks.describe_visits_of(df).where("seq = 8").first().text == "ines visited /cafe"
    fan = clicks.visit_fanout_of(df, "odo", "ines").collect()
    by_label = {label: {r.seq for r in fan if r.label == label} for label in ("mapped", "first", "second")}
    assert by_label == {"mapped": set(range(1, 12)), "first": {6}, "second": {2, 4, 8, 10}}
    assert [r.text for r in fan if r.label == "first"] == ["Event odo url = /tickets timestamp= 13000"]
    assert sorted(map(tuple, clicks.project_fields_of(df).collect())) == sorted((url, 1) for _, url, _ in MUSEUM)


def test_small_record_jobs(spark):
    colors = spark.createDataFrame([("blue",), ("white",), ("green",), (None,), ("White",)], "value string")
    assert sorted(r.value for r in misc.replicate_by_value_of(colors).collect()) == ["blue"] * 2 + ["white"] * 3
    people = [("Ilse", 15), ("Marek", 16), ("Oona", 3), ("Pia", None), ("Quim", -1)]
    persons = spark.createDataFrame(people, "name string, age int")
    assert sorted(tuple(r) for r in misc.filter_minors_of(persons).collect()) == [
        ("Ilse", 15, "Ilse age : 15"), ("Oona", 3, "Oona age : 3"), ("Quim", -1, "Quim age : -1"),
    ]
    ints = spark.createDataFrame([(7,), (7,), (300,)], "value int")
    longs = spark.createDataFrame([(5_000_000_000,), (-(2**63),)], "value long")
    assert sorted(r.value for r in misc.typed_feed_merge_of(ints, longs).collect()) == [
        "Integer: 300", "Integer: 7", "Integer: 7", "Long: -9223372036854775808", "Long: 5000000000",
    ]
    assert sorted(r[0] for r in misc.sequence_scan(spark, 40, 44).collect()) == [40, 41, 42, 43, 44]
