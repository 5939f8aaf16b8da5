"""Property tests on generated inputs against plain-Python brute force.

The generated clicks and lines are made up for the tests; one user is hot
(about a third of the rows) so chunking and bucketing are exercised.
"""

import datetime as dt
import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.functions.text import java_split
from clicktide.plans import clicks

CLICK_SCHEMA = "seq long, user_name string, url string, ts_ms long, arrival_ms long"


def split_model(s: str, sep: str) -> list[str]:
    """The classic split rule: trailing empty fields dropped, '' -> ['']."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet=" ,a\tbé\r", max_size=12), min_size=1, max_size=60))
def test_split_matches_model(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, v string")
    got = {r.i: list(r.s) for r in df.select("i", java_split("v", " ").alias("s")).collect()}
    got_c = {r.i: list(r.s) for r in df.select("i", java_split("v", ",").alias("s")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == split_model(s, " ")
        assert got_c[i] == split_model(s, ",")


def ms(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)) / dt.timedelta(milliseconds=1))


def random_clicks(rng: random.Random, n: int) -> pd.DataFrame:
    users = ["hot"] * 5 + [f"u{i}" for i in range(10)]
    seqs = rng.sample(range(10 * n), n)
    rows = []
    for s in seqs:
        ts = rng.randrange(0, 60_000)
        rows.append((s, rng.choice(users), rng.choice(["/a", "/b", None, ""]), ts, ts))
    return pd.DataFrame(rows, columns=["seq", "user_name", "url", "ts_ms", "arrival_ms"])


def brute_running(pdf: pd.DataFrame) -> dict:
    out = {}
    for user, g in pdf.sort_values("seq").groupby("user_name"):
        best = None
        first_url = g.iloc[0].url
        count = 0
        max_ts = None
        for r in g.itertuples():
            count += 1
            max_ts = r.ts_ms if max_ts is None else max(max_ts, r.ts_ms)
            if best is None or r.ts_ms > best[0]:
                best = (r.ts_ms, r.seq, r.url)
            out[r.seq] = (count, max_ts, first_url, best[1], best[2])
    return out


def brute_sessions(pdf: pd.DataFrame, gap: int) -> set:
    out = set()
    for user, g in pdf.sort_values(["ts_ms", "seq"]).groupby("user_name"):
        start = last = None
        n = 0
        for t in g.ts_ms:
            if last is not None and t - last > gap:
                out.add((user, start, last + gap, n))
                start, n = t, 0
            if start is None:
                start = t
            last, n = t, n + 1
        out.add((user, start, last + gap, n))
    return out


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=40))
def test_chunked_running_aggregates_match_brute_force(spark, seed, chunk):
    pdf = random_clicks(random.Random(seed), 300)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), CLICK_SCHEMA)
    exp = brute_running(pdf)
    counts = {r.seq: r.clicks_so_far for r in clicks.click_rolling_counts_of(df, chunk).collect()}
    maxes = {r.seq: r for r in clicks.running_max_of(df, chunk).collect()}
    leaders = {r.seq: r for r in clicks.running_max_by_of(df, chunk).collect()}
    for seq, (count, max_ts, first_url, lead_seq, lead_url) in exp.items():
        assert counts[seq] == count
        assert ms(maxes[seq].max_ts) == max_ts
        assert maxes[seq].first_url == first_url
        assert leaders[seq].max_seq == lead_seq and leaders[seq].max_url == lead_url


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.sampled_from([1_000, 3_000, 7_000, 3_600_000]))
def test_bucketed_sessions_match_brute_force(spark, seed, bucket_ms):
    pdf = random_clicks(random.Random(seed), 300)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), CLICK_SCHEMA)
    got = {
        (r.user_name, ms(r.session_start), ms(r.session_end), r.clicks)
        for r in clicks.session_clicks_of(df, 2_000, bucket_ms).collect()
    }
    assert got == brute_sessions(pdf, 2_000)


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=30))
def test_adaptive_session_buckets_match_brute_force(spark, seed, rows_per_bucket):
    pdf = random_clicks(random.Random(seed), 300)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), CLICK_SCHEMA)
    got = {
        (r.user_name, ms(r.session_start), ms(r.session_end), r.clicks)
        for r in clicks.session_clicks_of(df, 2_000, 20_000, rows_per_bucket).collect()
    }
    assert got == brute_sessions(pdf, 2_000)


@settings(max_examples=3, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 40), st.integers(1, 7), st.integers(1, 4))
def test_count_windows_over_chunks_match_brute_force(spark, seed, chunk, size, slide):
    pdf = random_clicks(random.Random(seed), 300)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), CLICK_SCHEMA)
    expected = set()
    for user, g in pdf.groupby("user_name"):
        seqs = sorted(g.seq)
        for k in range(slide, len(seqs) + 1, slide):
            expected.add((user, seqs[k - 1], k, min(k, size), seqs[max(k - size, 0)]))
    windows = clicks.count_window_of(df, size, slide, chunk).collect()
    assert {tuple(r) for r in windows} == expected and len(windows) == len(expected)


def test_burst_within_a_moment_is_one_session(spark):
    burst = spark.range(200_000).selectExpr("id seq", "'bot' user_name", "'/a' url", "5000 + id % 7 ts_ms", "id arrival_ms")
    (row,) = clicks.session_clicks_of(burst, 2_000).collect()
    assert (ms(row.session_start), ms(row.session_end), row.clicks) == (5_000, 7_006, 200_000)
