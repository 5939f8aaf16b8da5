"""Physical plans: native jobs stay in the JVM, filters and columns reach the scan."""

import contextlib
import io

import pytest

from clicktide.plans import behavior, behavior_csv, clicks, misc, words

NATIVE = {
    "hot_items": behavior.hot_items,
    "item_view_counts": behavior.item_view_counts,
    "category_hot_items": behavior.category_hot_items,
    "daily_activity_summary": behavior.daily_activity_summary,
    "active_users": behavior.active_users,
    "active_users_approx": behavior.active_users_approx,
    "hot_items_approx": behavior.hot_items_approx,
    "frequent_users": behavior.frequent_users,
    "running_sum": behavior.running_sum,
    "out_of_order_pv": behavior.out_of_order_pv,
    "conversion_funnel": behavior.conversion_funnel,
    "hot_items_report": behavior_csv.hot_items_report,
    "behavior_csv_rejects": behavior_csv.behavior_csv_rejects,
    "top_urls_report": clicks.top_urls_report,
    "sliding_count": clicks.sliding_count,
    "user_window_clicks_report": clicks.user_window_clicks_report,
    "unique_visitors_report": clicks.unique_visitors_report,
    "session_clicks": clicks.session_clicks,
    "click_rolling_counts": clicks.click_rolling_counts,
    "running_max_by": clicks.running_max_by,
    "count_window": clicks.count_window,
    "late_rows_audit": clicks.late_rows_audit,
    "top_click_user": clicks.top_click_user,
    "visit_fanout": clicks.visit_fanout,
    "word_count_running": words.word_count_running,
    "tokenize": words.tokenize,
    "replicate_by_value": misc.replicate_by_value,
}

# Jobs whose only single-partition exchange carries bounded summaries: one row
# per chunk of arrivals, or the final top-1 row.
SUMMARY_ONLY = {"late_rows_audit", "out_of_order_pv", "top_click_user"}

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", sorted(NATIVE))
def test_no_python_and_no_single_partition_rows(spark, sf_dir, job):
    text = plan_text(NATIVE[job](spark, sf_dir))
    assert not any(node in text for node in PYTHON_NODES), job
    if job not in SUMMARY_ONLY:
        assert "SinglePartition" not in text, job
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_hot_items_scan_is_pruned_and_filtered(spark, sf_dir):
    text = plan_text(behavior.hot_items(spark, sf_dir))
    scan = text[text.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema: "):].splitlines()[0]
    for col in ("seq", "item_id", "behavior", "ts_ms"):
        assert col in read_schema
    for col in ("user_id", "category_id"):
        assert col not in read_schema
    pushed = scan[scan.index("PushedFilters: "):].splitlines()[0]
    assert "EqualTo(behavior,pv)" in pushed and "IsNotNull(item_id)" in pushed


def test_top_n_limits_before_the_shuffle(spark, sf_dir):
    text = plan_text(behavior.hot_items(spark, sf_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize(
    "job", [behavior.running_sum, behavior.daily_activity_summary, clicks.running_max, clicks.running_max_by, clicks.click_rolling_counts]
)
def test_the_log_is_scanned_once(spark, sf_dir, job):
    result = job(spark, sf_dir)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    final = plan[: plan.index("== Initial Plan ==")] if "== Initial Plan ==" in plan else plan
    assert final.count("FileScan parquet") - final.count("ReusedExchange") <= 1
