"""Jobs built from user functions equal their built-in counterparts."""

import os
import tempfile

from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from clicktide.plans import clicks, custom


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def _clicks(spark, d):
    return custom._clicks(spark, d)


def test_custom_map_matches_expression(spark, sf_dir):
    df = _clicks(spark, sf_dir)
    got = custom.custom_map_of(df, custom.url_section)
    assert sorted_rows(custom.custom_map_of(df)) == sorted_rows(got)
    path = F.regexp_replace(F.col("url"), r"[?#].*$", "")
    section = F.when(F.col("url").isNull(), None).otherwise(
        F.coalesce(F.regexp_extract(path, r"^/*([^/]+)", 1), F.lit(""))
    )
    exp = df.where(F.col("user_name") != "svc_probe").select("seq", "user_name", section.alias("section"))
    assert sorted_rows(got) == sorted_rows(exp)


def test_custom_flat_map_matches_explode(spark, sf_dir):
    df = _clicks(spark, sf_dir)
    got = custom.custom_flat_map_of(df, custom.url_segments)
    assert sorted_rows(custom.custom_flat_map_of(df)) == sorted_rows(got)
    path = F.regexp_replace(F.col("url"), r"[?#].*$", "")
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    exp = df.where(F.col("url") != "").select("seq", F.posexplode(parts).alias("position", "segment"))
    assert sorted_rows(got) == sorted_rows(exp)


def test_custom_reduce_matches_max_by(spark, sf_dir):
    df = _clicks(spark, sf_dir)
    got = custom.custom_reduce_of(df.repartition(5), custom.latest_click)
    assert sorted_rows(custom.custom_reduce_of(df)) == sorted_rows(got)
    lead = F.max_by(F.struct("ts_ms", "seq", "url"), F.struct(F.col("ts_ms"), -F.col("seq")))
    exp = df.groupBy("user_name").agg(lead.alias("l")).select("user_name", "l.ts_ms", "l.seq", "l.url")
    assert sorted_rows(got) == sorted_rows(exp)


def test_window_aggregate_and_process_agree(spark, sf_dir):
    df = _clicks(spark, sf_dir)
    agg = custom.custom_window_aggregate_of(df)
    proc = custom.custom_window_process_of(df)
    a = {(r.window_start, r.clicks, r.users) for r in agg.collect()}
    p = {(r.window_start, r.clicks, r.users) for r in proc.collect()}
    assert a == p and len(a) > 0
    line = agg.orderBy("window_start").first().summary
    assert line.startswith("Window: ") and "-----" in line and "Clicks: " in line
    w = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("url"))
    exp_top = (
        df.where(F.col("url").isNotNull())
        .groupBy(F.window(F.timestamp_millis("ts_ms"), "1 minute").start.alias("window_start"), "url")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("r", F.row_number().over(w))
        .where("r = 1")
        .select("window_start", "url")
    )
    got_top = {(r.window_start, r.top_url) for r in proc.collect() if r.top_url is not None}
    assert got_top == {tuple(r) for r in exp_top.collect()}


def test_name_length_map_lifecycle(spark, sf_dir):
    marks = tempfile.mkdtemp(prefix="lifecycle-")

    def setup(index):
        open(os.path.join(marks, f"setup-{index}"), "a").write("x")
        return index

    def teardown(resource, index):
        open(os.path.join(marks, f"teardown-{index}"), "a").write("x")

    df = _clicks(spark, sf_dir).repartition(4)
    out = custom.name_length_map_of(df, setup, teardown)
    rows = out.collect()
    exp = {r.seq: r.n for r in df.select("seq", F.length("user_name").alias("n")).collect()}
    assert {r.seq: r.name_length for r in rows} == exp
    assert {r.task_index for r in rows} <= set(range(4))
    names = os.listdir(marks)
    setups = sorted(n for n in names if n.startswith("setup"))
    teardowns = sorted(n for n in names if n.startswith("teardown"))
    assert len(setups) == 4 and [s.replace("setup", "teardown") for s in setups] == teardowns
    assert all(open(os.path.join(marks, n)).read() == "x" for n in names)


def test_rebalance_and_random_shuffle_keep_rows(spark, sf_dir):
    base = sorted_rows(clicks._clicks(spark, sf_dir))
    one = clicks._clicks(spark, sf_dir).coalesce(1)
    bal = clicks.transforms.rebalance(one, 4)
    sizes = bal.rdd.glom().map(len).collect()
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1
    assert sorted_rows(bal) == base
    a = clicks.random_shuffle(spark, sf_dir, 4, 7)
    b = clicks.random_shuffle(spark, sf_dir, 4, 7)
    assert sorted_rows(a) == base
    place = lambda df: sorted(df.rdd.mapPartitionsWithIndex(lambda i, it: [(tuple(r), i) for r in it]).collect())
    assert place(a) == place(b)


def test_rebalance_deals_rows_in_the_order_of_their_columns(spark):
    rows = [(i // 2, f"u{i % 7}" if i % 5 else None) for i in range(1_000)]  # repeats and nulls, made up for the test
    dealt = []
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, "`a.b` long, name string").coalesce(1)
        dealt.append([sorted(map(str, part)) for part in clicks.transforms.rebalance(df, 4).rdd.glom().collect()])
    ordered = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    assert dealt[0] == dealt[1] == [sorted(str(Row(**{"a.b": a, "name": b})) for a, b in ordered[i::4]) for i in range(4)]
    numbers = spark.createDataFrame([(float("nan"),), (0.0,), (-0.0,)], "x double")
    assert clicks.transforms.rebalance(numbers, 2).count() == 3


def test_reduce_with_spark_aggregates_matches_python_fold(spark, sf_dir):
    from clicktide.operators.custom import reduce_by_key

    df = _clicks(spark, sf_dir)
    lead = F.max_by(F.struct("ts_ms", "seq", "url"), F.struct(F.col("ts_ms"), -F.col("seq"))).alias("l")
    native = reduce_by_key(df, ["user_name"], [lead]).select("user_name", "l.ts_ms", "l.seq", "l.url")
    assert sorted_rows(native) == sorted_rows(custom.custom_reduce_of(df, custom.latest_click))
