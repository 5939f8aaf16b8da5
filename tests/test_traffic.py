"""Page spellings, peak sessions and automated users on small inputs; all rows are made up for the tests."""

import datetime as dt
import re
import unicodedata
from collections import defaultdict
from urllib.parse import unquote

from clicktide.plans import traffic

CLICKS = "seq long, user_name string, url string, ts_ms long"
NOON = 12 * traffic.HOUR_MS


def pages(spark, urls):
    rows = [(i, f"u{i % 2}", url, 0) for i, url in enumerate(urls)]
    return {r.page: (r.clicks, r.visitors) for r in traffic.page_traffic_of(spark.createDataFrame(rows, CLICKS)).collect()}


def test_spellings_of_a_page_are_one(spark):
    assert pages(spark, ["/Home", "/home/", "/home?utm=1/", "/home#top", "/%48ome//"]) == {"/home": (5, 2)}
    assert pages(spark, ["/grün", "/gru\u0308n", "/gr%C3%BCn", "/GRÜN/"]) == {"/grün": (4, 2)}


def test_odd_urls_keep_their_text(spark):
    assert pages(spark, ["", "/", "?q=1", "%2F", None]) == {"/": (4, 2)}
    assert pages(spark, ["/100%", "/%41%zz", "/%FF", "/a%3Fb", "/a\n/"]) == {
        "/100%": (1, 1), "/%41%zz": (1, 1), "/%ff": (1, 1), "/a?b": (1, 1), "/a\n": (1, 1)
    }


def test_page_traffic_matches_plain_python(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/click_events.parquet")
    found = defaultdict(list)
    for r in df.select("seq", "user_name", "url", "ts_ms").distinct().collect():
        if r.url is not None:
            path = re.split("[?#]", r.url)[0]
            page = unicodedata.normalize("NFC", unquote(path, errors="strict").lower()).rstrip("/") or "/"
            found[dt.date(1970, 1, 1) + dt.timedelta(days=r.ts_ms // traffic.DAY_MS), page].append(r.user_name)
    expected = {(*key, len(users), len(set(users))) for key, users in found.items()}
    assert {tuple(r) for r in traffic.page_traffic(spark, odd_dir).collect()} == expected


def test_peak_over_a_full_hour(spark):
    # a: 11:59:58 to 12:00:03; b: 12:00:01 to 12:00:06; c opens as a closes.
    rows = [(1, "a", None, NOON - 2000), (2, "b", None, NOON + 1000), (3, "c", None, NOON + 3000), (3, "c", None, NOON + 3000)]
    peaks = traffic.peak_sessions_of(spark.createDataFrame(rows, CLICKS)).orderBy("hour").collect()
    at = dt.datetime(1970, 1, 1, 12)
    assert [tuple(r) for r in peaks] == [
        (at - dt.timedelta(hours=1), 1, 1, at - dt.timedelta(seconds=2)),
        (at, 3, 2, at + dt.timedelta(seconds=1)),
    ]


def test_pauses_of_exactly_the_limit_still_count(spark):
    hours = {"robot": [4, 8, 12, 16, 20], "sleeper": [4, 8, 12, 16], "late": [5, 9, 13, 17, 21]}
    rows = [(i * 100 + h, user, h * traffic.HOUR_MS) for i, (user, hs) in enumerate(hours.items()) for h in hs]
    found = traffic.automated_users_of(spark.createDataFrame(rows, "seq long, user_key string, ts_ms long")).collect()
    assert [tuple(r) for r in found] == [("robot", dt.date(1970, 1, 1), 5, 4 * traffic.HOUR_MS)]
