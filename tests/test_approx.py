"""Approximate jobs stay within their error bounds of the exact jobs."""

import math

from clicktide.plans import behavior, clicks


def test_hot_items_approx_bounds(spark, sf_dir):
    approx = behavior.hot_items_approx(spark, sf_dir).toPandas()
    counts = behavior.item_view_counts(spark, sf_dir).toPandas()
    exact = {(r.window_end, r.item_id): r.view_count for r in counts.itertuples()}
    by_window = counts.groupby("window_end").view_count.apply(lambda s: sorted(s, reverse=True))
    for w, group in approx.groupby("window_end"):
        ranked = sorted(by_window[w], reverse=True)
        floor = ranked[min(5, len(ranked)) - 1]
        assert len(group) == min(5, len(ranked))
        assert list(group.sort_values("rank")["rank"]) == list(range(1, len(group) + 1))
        g = group.sort_values("rank")
        assert list(g.view_count_est) == sorted(g.view_count_est, reverse=True)
        for r in g.itertuples():
            x = exact[(w, r.item_id)]
            assert abs(r.view_count_est - x) <= 0.01 * x
            assert x >= 0.99 * floor
    assert set(approx.window_end) == set(counts.window_end)


def _within(est, exact):
    return math.floor(0.95 * exact) <= est <= math.ceil(1.05 * exact)


def test_active_users_approx_bounds(spark, sf_dir):
    exact = {r.window_start: r.active_users for r in behavior.active_users(spark, sf_dir).collect()}
    approx = {r.window_start: r.active_users_est for r in behavior.active_users_approx(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[w], exact[w]) for w in exact)


def test_unique_visitors_approx_bounds(spark, sf_dir):
    exact = {r.window_start: r.unique_visitors for r in clicks.unique_visitors_report(spark, sf_dir).collect()}
    approx = {r.window_start: r.unique_visitors_est for r in clicks.unique_visitors_approx(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[w], exact[w]) for w in exact)
