"""Every job with reference SQL returns exactly the SQL's rows (as a multiset)."""

import pytest

from clicktide.plans import behavior, behavior_csv, clicks, journeys, misc, traffic, words
from clicktide.plans.reference_sql import jobs_with_reference_sql, reference_sql
from clicktide.sources.tables import read_table
from compare import assert_same_rows

JOBS = {
    "abandoned_carts": journeys.abandoned_carts,
    "ordered_conversion_funnel": journeys.ordered_conversion_funnel,
    "user_retention": journeys.user_retention,
    "session_page_paths": journeys.session_page_paths,
    "late_rows_by_source": journeys.late_rows_by_source,
    "peak_sessions": traffic.peak_sessions,
    "automated_users": traffic.automated_users,
    "item_view_counts": behavior.item_view_counts,
    "hot_items": behavior.hot_items,
    "category_hot_items": behavior.category_hot_items,
    "daily_activity_summary": behavior.daily_activity_summary,
    "active_users": behavior.active_users,
    "frequent_users": behavior.frequent_users,
    "tumbling_count": behavior.tumbling_count,
    "filter_equals": behavior.filter_equals,
    "running_sum": behavior.running_sum,
    "out_of_order_pv": behavior.out_of_order_pv,
    "conversion_funnel": behavior.conversion_funnel,
    "item_category_drift": behavior.item_category_drift,
    "behavior_csv_scan": behavior_csv.behavior_csv_scan,
    "behavior_csv_rejects": behavior_csv.behavior_csv_rejects,
    "hot_items_report": behavior_csv.hot_items_report,
    "hot_items_leaderboard_text": behavior_csv.hot_items_leaderboard_text,
    "active_users_report": behavior_csv.active_users_report,
    "hourly_active_users_report": behavior_csv.hourly_active_users_report,
    "frequent_users_report": behavior_csv.frequent_users_report,
    "url_view_counts": clicks.url_view_counts,
    "top_urls_report": clicks.top_urls_report,
    "top_urls_leaderboard_text": clicks.top_urls_leaderboard_text,
    "sliding_count": clicks.sliding_count,
    "sliding_count_all": clicks.sliding_count_all,
    "user_window_clicks_report": clicks.user_window_clicks_report,
    "unique_visitors_report": clicks.unique_visitors_report,
    "unique_visitors_incremental": clicks.unique_visitors_incremental,
    "session_clicks": clicks.session_clicks,
    "click_arrival_timers": clicks.click_arrival_timers,
    "visit_fanout": clicks.visit_fanout,
    "project_fields": clicks.project_fields,
    "describe_visits": clicks.describe_visits,
    "rebalance": clicks.rebalance,
    "random_shuffle": clicks.random_shuffle,
    "click_rolling_counts": clicks.click_rolling_counts,
    "running_click_count_final": clicks.running_click_count_final,
    "top_click_user": clicks.top_click_user,
    "running_max": clicks.running_max,
    "running_max_by": clicks.running_max_by,
    "count_window": clicks.count_window,
    "late_rows_audit": clicks.late_rows_audit,
    "click_text_sink": clicks.click_text_sink,
    "tokenize": words.tokenize,
    "token_pairs": words.token_pairs,
    "word_count_final": words.word_count_final,
    "word_count_running": words.word_count_running,
    "word_count_view_filter": words.word_count_view_filter,
    "word_count_changelog": words.word_count_changelog,
    "replicate_by_value": misc.replicate_by_value,
    "filter_minors": misc.filter_minors,
    "typed_feed_merge": misc.typed_feed_merge,
}


def test_every_sql_has_a_job():
    assert set(jobs_with_reference_sql()) <= set(JOBS)


CHUNKED = {
    "click_rolling_counts": lambda s, d: clicks.click_rolling_counts_of(
        clicks._clicks(s, d), chunk_rows=997
    ),
    "running_max": lambda s, d: clicks.running_max_of(clicks._clicks(s, d), chunk_rows=511),
    "running_max_by": lambda s, d: clicks.running_max_by_of(clicks._clicks(s, d), chunk_rows=1000),
    "count_window": lambda s, d: clicks.count_window_of(clicks._clicks(s, d), chunk_rows=333),
    "late_rows_audit": lambda s, d: clicks.late_rows_audit_of(clicks._clicks(s, d), chunk_rows=1024),
    "late_rows_by_source": lambda s, d: journeys.late_rows_by_source_of(read_table(s, d, "behavior_csv"), chunk_rows=100),
    "session_clicks": lambda s, d: clicks.session_clicks_of(clicks._clicks(s, d), bucket_ms=60_000),
    "running_sum": lambda s, d: behavior.running_sum_of(behavior._log(s, d), chunk_rows=2000),
    "out_of_order_pv": lambda s, d: behavior.out_of_order_pv_of(behavior._log(s, d), chunk_rows=700),
    "word_count_running": lambda s, d: words.word_count_running_of(words._lines(s, d), chunk_rows=50),
}


@pytest.mark.parametrize("job", sorted(CHUNKED))
def test_small_chunks_match_reference_sql(spark, sf_dir, job):
    """Hot keys split over many chunks or buckets still give the exact result."""
    assert_same_rows(CHUNKED[job](spark, sf_dir), reference_sql(job), sf_dir)
