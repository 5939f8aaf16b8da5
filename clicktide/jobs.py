"""Job entry points: read an input, run a job, write every output.

Each job takes its input location and its parameters and writes its
results under one output folder; nothing is collected to the driver.
Outputs must not exist yet: a job never replaces data it did not write in
the same run.

Report jobs write the typed table, the rendered text and, for raw CSV
input, the quarantine of bad lines, from one parse of the input (the parsed
lines are persisted for the duration of the job).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.reports import hot_items_board, top_urls_board
from clicktide.plans import behavior, behavior_csv, clicks, custom, misc, words
from clicktide.sources import behavior_csv as csv
from clicktide.sources.tables import read_table
from clicktide.sources.text_files import read_numbered_lines, read_text_folder


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def behavior_lines(spark: SparkSession, input_path: str, raw: bool) -> DataFrame:
    """Raw behaviour lines: a folder of CSV files (``raw``) or a data folder's table."""
    if raw:
        return read_numbered_lines(spark, input_path)
    return read_table(spark, input_path, "behavior_csv")


def _parsed(spark, input_path, raw):
    parsed = csv.parse_lines(behavior_lines(spark, input_path, raw)).persist()
    good = parsed.where(F.col("reason").isNull()).select(*csv.RECORD_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return parsed, good, bad


def hot_items_report_job(spark, input_path, out, raw=False, n=5, size="1 hour", slide="5 minutes"):
    """Ranking table, one text report per window, and the quarantine."""
    parsed, good, bad = _parsed(spark, input_path, raw)
    try:
        ranked = behavior_csv.hot_items_from_records(good, n, size, slide).persist()
        write_table(ranked, os.path.join(out, "ranking"))
        write_lines(hot_items_board(ranked), "report", os.path.join(out, "report"))
        write_table(bad, os.path.join(out, "quarantine"))
        ranked.unpersist()
    finally:
        parsed.unpersist()


def active_users_report_job(spark, input_path, out, raw=False, size="10 minutes",
                            label=behavior_csv.ACTIVE_LABEL):
    """Counts table, one text line per window, and the quarantine."""
    parsed, good, bad = _parsed(spark, input_path, raw)
    try:
        counts = behavior_csv.active_users_line(behavior_csv.active_users_from_records(good, size, label))
        counts = counts.persist()
        write_table(counts.drop("line"), os.path.join(out, "counts"))
        write_lines(counts, "line", os.path.join(out, "lines"))
        write_table(bad, os.path.join(out, "quarantine"))
        counts.unpersist()
    finally:
        parsed.unpersist()


def hourly_active_users_report_job(spark, input_path, out, raw=False):
    active_users_report_job(spark, input_path, out, raw, "1 hour", behavior_csv.HOURLY_LABEL)


def frequent_users_report_job(spark, input_path, out, raw=False, threshold=3):
    """Users table, one text line per user and day, and the quarantine."""
    parsed, good, bad = _parsed(spark, input_path, raw)
    try:
        users = behavior_csv.frequent_users_line(
            behavior_csv.frequent_users_from_records(good, threshold)
        ).persist()
        write_table(users.drop("line"), os.path.join(out, "users"))
        write_lines(users, "line", os.path.join(out, "lines"))
        write_table(bad, os.path.join(out, "quarantine"))
        users.unpersist()
    finally:
        parsed.unpersist()


def behavior_csv_scan_job(spark, input_path, out, raw=False, on_bad="skip"):
    """Typed records and, when skipping, the quarantine; ``on_bad=fail`` stops
    at the first bad line instead."""
    if on_bad == "fail":
        write_table(csv.good_records(behavior_lines(spark, input_path, raw), "fail"), os.path.join(out, "records"))
        return
    parsed, good, bad = _parsed(spark, input_path, raw)
    try:
        write_table(good, os.path.join(out, "records"))
        write_table(bad, os.path.join(out, "quarantine"))
    finally:
        parsed.unpersist()


def top_urls_report_job(spark, input_path, out, n=2, size="20 seconds", slide="5 seconds"):
    """Ranking table and one text report per window."""
    ranked = clicks.top_urls_report(spark, input_path, n=n, size=size, slide=slide).persist()
    try:
        write_table(ranked, os.path.join(out, "ranking"))
        write_lines(top_urls_board(ranked), "report", os.path.join(out, "report"))
    finally:
        ranked.unpersist()


def visit_fanout_job(spark, input_path, out, first_user="svc_probe", second_user="SVC_PROBE"):
    """One folder per label (``label=mapped``, ``label=first``, ...) from one scan."""
    fanned = clicks.visit_fanout(spark, input_path, first_user=first_user, second_user=second_user)
    fanned.write.mode("errorifexists").partitionBy("label").parquet(out)


def click_text_sink_job(spark, input_path, out, max_records_per_file=100_000):
    clicks.click_text_sink(spark, input_path, out, max_records_per_file)


def word_count_view_filter_job(spark, input_path, out, min_count=1, raw_text=False):
    """Register the running word count as a view and write the filter twice:
    by the expression API (``by_expression``) and by SQL text (``by_sql``)."""
    lines = read_text_folder(spark, input_path) if raw_text else read_table(spark, input_path, "text_lines")
    words.register_running_view(words.word_count_running_of(lines))
    write_table(words.filter_by_expression(spark, words.VIEW_NAME, min_count), os.path.join(out, "by_expression"))
    write_table(words.filter_by_sql(spark, words.VIEW_NAME, min_count), os.path.join(out, "by_sql"))


def word_count_from_files_job(spark, input_path, out):
    """Word counts over a folder of text files."""
    lines = read_text_folder(spark, input_path)
    write_table(words.word_count_final_of(lines), out)


def table_job(fn):
    """A job writing the single table ``fn(spark, data_dir, **params)`` returns."""

    def run(spark, input_path, out, **params):
        write_table(fn(spark, input_path, **params), out)

    run.__doc__ = fn.__doc__
    run.__wrapped__ = fn
    return run


JOBS = {
    "hot-items-report": hot_items_report_job,
    "active-users-report": active_users_report_job,
    "hourly-active-users-report": hourly_active_users_report_job,
    "frequent-users-report": frequent_users_report_job,
    "behavior-csv-scan": behavior_csv_scan_job,
    "top-urls-report": top_urls_report_job,
    "visit-fanout": visit_fanout_job,
    "click-text-sink": click_text_sink_job,
    "word-count-files": word_count_from_files_job,
    "hot-items": table_job(behavior.hot_items),
    "item-view-counts": table_job(behavior.item_view_counts),
    "category-hot-items": table_job(behavior.category_hot_items),
    "daily-activity-summary": table_job(behavior.daily_activity_summary),
    "active-users": table_job(behavior.active_users),
    "active-users-approx": table_job(behavior.active_users_approx),
    "hot-items-approx": table_job(behavior.hot_items_approx),
    "frequent-users": table_job(behavior.frequent_users),
    "tumbling-count": table_job(behavior.tumbling_count),
    "filter-equals": table_job(behavior.filter_equals),
    "running-sum": table_job(behavior.running_sum),
    "out-of-order-pv": table_job(behavior.out_of_order_pv),
    "conversion-funnel": table_job(behavior.conversion_funnel),
    "item-category-drift": table_job(behavior.item_category_drift),
    "behavior-csv-rejects": table_job(behavior_csv.behavior_csv_rejects),
    "url-view-counts": table_job(clicks.url_view_counts),
    "sliding-count": table_job(clicks.sliding_count),
    "sliding-count-all": table_job(clicks.sliding_count_all),
    "user-window-clicks-report": table_job(clicks.user_window_clicks_report),
    "unique-visitors-report": table_job(clicks.unique_visitors_report),
    "unique-visitors-incremental": table_job(clicks.unique_visitors_incremental),
    "unique-visitors-approx": table_job(clicks.unique_visitors_approx),
    "session-clicks": table_job(clicks.session_clicks),
    "click-arrival-timers": table_job(clicks.click_arrival_timers),
    "project-fields": table_job(clicks.project_fields),
    "describe-visits": table_job(clicks.describe_visits),
    "rebalance": table_job(clicks.rebalance),
    "random-shuffle": table_job(clicks.random_shuffle),
    "click-rolling-counts": table_job(clicks.click_rolling_counts),
    "running-click-count-final": table_job(clicks.running_click_count_final),
    "top-click-user": table_job(clicks.top_click_user),
    "running-max": table_job(clicks.running_max),
    "running-max-by": table_job(clicks.running_max_by),
    "count-window": table_job(clicks.count_window),
    "late-rows-audit": table_job(clicks.late_rows_audit),
    "name-length-map": table_job(custom.name_length_map),
    "custom-map": table_job(custom.custom_map),
    "custom-flat-map": table_job(custom.custom_flat_map),
    "custom-reduce": table_job(custom.custom_reduce),
    "custom-window-aggregate": table_job(custom.custom_window_aggregate),
    "custom-window-process": table_job(custom.custom_window_process),
    "tokenize": table_job(words.tokenize),
    "token-pairs": table_job(words.token_pairs),
    "word-count-final": table_job(words.word_count_final),
    "word-count-running": table_job(words.word_count_running),
    "word-count-view-filter": word_count_view_filter_job,
    "word-count-changelog": table_job(words.word_count_changelog),
    "replicate-by-value": table_job(misc.replicate_by_value),
    "filter-minors": table_job(misc.filter_minors),
    "typed-feed-merge": table_job(misc.typed_feed_merge),
}
