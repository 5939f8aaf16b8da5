"""Analytics over the typed behaviour log (``user_behavior``).

Records delivered twice share their ``seq`` and count once.  Each job first
filters and projects (both commute with deduplication because copies are
identical), then deduplicates on ``seq``, then aggregates, so the shuffles
move only the columns and rows the job needs.

Every job comes in two forms: ``<job>_of(df, ...)`` takes a behaviour
DataFrame (``seq, user_id, item_id, category_id, behavior, ts_ms``) and
``<job>(spark, data_dir, ...)`` reads ``user_behavior`` from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.timefmt import utc_day
from clicktide.operators.dedup import one_per_seq
from clicktide.operators.ranking import top_n
from clicktide.operators.rolling import DEFAULT_CHUNK_ROWS, Running, running
from clicktide.operators.windows import approx_distinct, duration_us, window_count, window_distinct_count
from clicktide.operators.transforms import spread, tasks_for
from clicktide.sources.tables import read_table

PAGE_VIEW = "pv"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_behavior")


def page_views(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Page views (behavior exactly ``pv``) with an item, one row per record."""
    pv = df.where((F.col("behavior") == PAGE_VIEW) & F.col("item_id").isNotNull())
    return one_per_seq(pv.select("seq", "item_id", "ts_ms"), tasks=tasks)


# --- item view counts and hot items -------------------------------------------------


def item_view_counts_of(
    df: DataFrame, size: str = "1 hour", slide: str = "5 minutes"
) -> DataFrame:
    """Page views per item in every sliding window.

    Columns: item_id, window_start, window_end, view_count.
    """
    tasks = tasks_for(df)
    pv = page_views(df, tasks).withColumn("ts", F.timestamp_millis("ts_ms"))
    return window_count(pv, ["item_id"], "ts", size, slide, "view_count", tasks)


def item_view_counts(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return item_view_counts_of(_log(spark, data_dir), **kw)


def hot_items_of(
    df: DataFrame, n: int = 5, size: str = "1 hour", slide: str = "5 minutes"
) -> DataFrame:
    """Top ``n`` items by page views in every sliding window.

    Ties go to the smaller item id (code-point order).  Columns: window_end,
    rank, item_id, view_count.
    """
    counts = item_view_counts_of(df, size, slide)
    ranked = top_n(
        counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id").asc()], n
    )
    return ranked.select("window_end", "rank", "item_id", "view_count")


def hot_items(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return hot_items_of(_log(spark, data_dir), **kw)


def category_hot_items_of(df: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` items by page views per category and UTC day.

    The category is the one on each record, so an item may rank in two
    categories.  Columns: category_id, day, rank, item_id, view_count.
    """
    pv = df.where(
        (F.col("behavior") == PAGE_VIEW)
        & F.col("item_id").isNotNull()
        & F.col("category_id").isNotNull()
    )
    tasks = tasks_for(df)
    pv = one_per_seq(pv.select("seq", "category_id", "item_id", "ts_ms"), tasks=tasks)
    views = pv.select("category_id", utc_day("ts_ms").alias("day"), "item_id")
    counts = spread(views, "category_id", "day", "item_id", tasks=tasks).groupBy("category_id", "day", "item_id").agg(
        F.count(F.lit(1)).alias("view_count")
    )
    ranked = top_n(
        spread(counts, "category_id", "day", tasks=tasks),
        ["category_id", "day"],
        [F.col("view_count").desc(), F.col("item_id").asc()],
        n,
    )
    return ranked.select("category_id", "day", "rank", "item_id", "view_count")


def category_hot_items(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return category_hot_items_of(_log(spark, data_dir), **kw)


# --- users ----------------------------------------------------------------------------


def active_users_of(df: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Exact distinct users per tumbling window, every behaviour counted.

    Copies change nothing, so no deduplication is needed.  Columns:
    window_start, window_end, active_users.
    """
    rows = df.select("user_id", F.timestamp_millis("ts_ms").alias("ts"))
    return window_distinct_count(rows, "user_id", "ts", size, count_col="active_users")


def active_users(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return active_users_of(_log(spark, data_dir), **kw)


def active_users_approx_of(
    df: DataFrame, size: str = "10 minutes", rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct users per tumbling window (HyperLogLog sketches).

    Each window keeps a sketch of bounded size instead of its member set, and
    partial sketches merge map-side, so memory does not grow with users.
    With ``rsd=0.01`` an estimate is within 5% of the exact count with
    overwhelming probability; hashing makes it deterministic.  Columns:
    window_start, window_end, active_users_est.
    """
    rows = df.select("user_id", F.timestamp_millis("ts_ms").alias("ts"))
    out = rows.groupBy(F.window("ts", size).alias("w")).agg(
        approx_distinct("user_id", rsd).alias("active_users_est")
    )
    return out.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("active_users_est").cast("long"),
    )


def active_users_approx(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return active_users_approx_of(_log(spark, data_dir), **kw)


def frequent_users_of(df: DataFrame, threshold: int = 3) -> DataFrame:
    """Users with more than ``threshold`` records on a UTC day.

    Each record belongs to the day of its own event time, whatever its
    arrival.  Columns: user_id, day, visit_count.
    """
    rows = one_per_seq(df.select("seq", "user_id", "ts_ms"))
    counts = rows.groupBy("user_id", utc_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("visit_count")
    )
    return counts.where(F.col("visit_count") > threshold)


def frequent_users(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return frequent_users_of(_log(spark, data_dir), **kw)


def tumbling_count_of(df: DataFrame, size: str = "1 hour") -> DataFrame:
    """Records per user in tumbling windows.  Columns: user_id, window_start,
    window_end, records."""
    rows = one_per_seq(df.select("seq", "user_id", "ts_ms")).withColumn(
        "ts", F.timestamp_millis("ts_ms")
    )
    return window_count(rows, ["user_id"], "ts", size, count_col="records")


def tumbling_count(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return tumbling_count_of(_log(spark, data_dir), **kw)


def daily_activity_summary_of(df: DataFrame, threshold: int = 3) -> DataFrame:
    """One row per UTC day: records, page_views, active_users, frequent_users,
    items_viewed.

    Each record gives one row for its user and, if it is a page view, one for
    its item.  Counting these per key and then per day answers everything in
    one pass over the log.
    """
    rows = one_per_seq(df.select("seq", "user_id", "item_id", "behavior", "ts_ms"))
    is_pv = F.coalesce(F.col("behavior") == PAGE_VIEW, F.lit(False))
    user = F.struct(F.lit(True).alias("is_user"), F.col("user_id").alias("key"), is_pv.alias("is_pv"))
    item = F.struct(F.lit(False).alias("is_user"), F.when(is_pv, F.col("item_id")).alias("key"), is_pv.alias("is_pv"))
    keys = rows.select(utc_day("ts_ms").alias("day"), F.inline(F.array(user, item)))
    per_key = keys.where("is_user OR key IS NOT NULL").groupBy("day", "is_user", "key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_pv").alias("pv")
    )
    is_user = F.col("is_user")
    return per_key.groupBy("day").agg(
        F.sum(F.when(is_user, F.col("n"))).alias("records"),
        F.sum(F.when(is_user, F.col("pv"))).alias("page_views"),
        F.count_if(is_user).alias("active_users"),
        F.count_if(is_user & (F.col("n") > threshold)).alias("frequent_users"),
        F.count_if(~is_user).alias("items_viewed"),
    )


def daily_activity_summary(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return daily_activity_summary_of(_log(spark, data_dir), **kw)


# --- record-level jobs -------------------------------------------------------------


def filter_equals_of(df: DataFrame, column: str = "behavior", value: str = PAGE_VIEW) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (null never matches).

    Rows are kept unchanged, repeats included.
    """
    return df.where(F.col(column) == F.lit(value))


def filter_equals(spark: SparkSession, data_dir: str, value: str = PAGE_VIEW) -> DataFrame:
    return filter_equals_of(_log(spark, data_dir), "behavior", value)


def running_sum_of(
    df: DataFrame, behavior: str = "buy", chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Running number of ``behavior`` records per user in arrival order.

    Columns: seq, user_id, buys_so_far.
    """
    rows = one_per_seq(df.select("seq", "user_id", "behavior"))
    hit = F.when(F.col("behavior") == behavior, F.lit(1)).otherwise(F.lit(0)).cast("long")
    out = running(
        rows, ["user_id"], "seq", [Running("buys_so_far", hit, "sum")], chunk_rows=chunk_rows
    )
    return out.select("seq", "user_id", "buys_so_far")


def running_sum(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return running_sum_of(_log(spark, data_dir), **kw)


def out_of_order_pv_of(df: DataFrame, chunk_rows: int = 1 << 18) -> DataFrame:
    """How far page-view event times break arrival order.

    A page view is out of order when its time is below the greatest time of
    page views that arrived before it.  The running maximum over all earlier
    page views is computed chunk-wise (``clicktide.operators.rolling``), never
    in one task.  One row: page_views, out_of_order, max_behind_ms.
    """
    pv = one_per_seq(df.where(F.col("behavior") == PAGE_VIEW).select("seq", "ts_ms"))
    prog = running(
        pv, [], "seq", [Running("progress", F.col("ts_ms"), "max")], inclusive=False,
        chunk_rows=chunk_rows,
    )
    behind = F.col("progress") - F.col("ts_ms")
    return prog.agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count(F.when(behind > 0, F.lit(1))).alias("out_of_order"),
        F.coalesce(F.max(F.when(behind > 0, behind)), F.lit(0)).cast("long").alias(
            "max_behind_ms"
        ),
    )


def out_of_order_pv(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return out_of_order_pv_of(_log(spark, data_dir), **kw)


def hot_items_approx_of(
    df: DataFrame,
    n: int = 5,
    size: str = "1 hour",
    slide: str = "5 minutes",
    max_items_tracked: int = 100_000,
) -> DataFrame:
    """Approximate top ``n`` items per sliding window with fixed memory per window.

    Each pane (one slide long) gets a frequent-items sketch of at most
    ``max_items_tracked`` entries, built map-side and merged per pane; a
    window merges the sketches of its panes and reads its heaviest items
    from the merged sketch.  No per-item state is kept, so memory per window
    does not grow with the catalogue.  Estimates are exact while a window
    holds fewer distinct items than the sketch tracks; beyond that an
    estimate errs by a small fraction of the window's page views.  Ranks
    follow estimates descending, ties by item id.  Columns: window_end, rank,
    item_id, view_count_est.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("size must be a multiple of slide")
    panes = size_us // slide_us
    us = F.unix_micros(F.timestamp_millis("ts_ms"))
    pv = page_views(df).select("item_id", (us - F.pmod(us, F.lit(slide_us))).alias("pane_us"))
    per_pane = pv.groupBy("pane_us").agg(
        F.expr(f"approx_top_k_accumulate(item_id, {int(max_items_tracked)})").alias("sketch")
    )
    per_window = per_pane.select(
        "pane_us",
        F.explode(F.sequence(F.lit(0), F.lit(panes - 1))).alias("i"),
        "sketch",
    ).select((F.col("pane_us") - F.col("i").cast("long") * F.lit(slide_us)).alias("start_us"), "sketch")
    # Ask for more than n so that items tied with the n-th are normally all
    # seen before the tie is broken by item id; a larger tie group yields some
    # of its items, each with the same estimate.
    wide = n * 4 + 20
    merged = per_window.groupBy("start_us").agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {int(max_items_tracked)}), {wide})").alias("top")
    )
    ordered = F.slice(
        F.array_sort(
            F.transform("top", lambda x: F.struct((-x["count"]).alias("neg"), x["item"].alias("item"), x["count"].alias("count")))
        ),
        1,
        n,
    )
    return merged.select(
        F.timestamp_micros(F.col("start_us") + F.lit(size_us)).alias("window_end"),
        F.posexplode(ordered).alias("pos", "e"),
    ).select(
        "window_end",
        (F.col("pos") + 1).cast("long").alias("rank"),
        F.col("e.item").alias("item_id"),
        F.col("e.count").cast("long").alias("view_count_est"),
    )


def hot_items_approx(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return hot_items_approx_of(_log(spark, data_dir), **kw)


def conversion_funnel_of(df: DataFrame) -> DataFrame:
    """Distinct users per UTC day at each stage of the shop funnel.

    Per day: viewers (any page view), carters (any ``cart``), buyers (any
    ``buy``), viewers_who_carted and carters_who_bought (users with both
    behaviours that day).  Computed as flags per (day, user), combined
    map-side, then counted per day.  Columns: day, viewers, carters, buyers,
    viewers_who_carted, carters_who_bought.
    """
    rows = one_per_seq(df.select("seq", "user_id", "behavior", "ts_ms"))
    per_user = rows.groupBy(utc_day("ts_ms").alias("day"), "user_id").agg(
        F.max((F.col("behavior") == PAGE_VIEW).cast("int")).alias("pv"),
        F.max((F.col("behavior") == "cart").cast("int")).alias("cart"),
        F.max((F.col("behavior") == "buy").cast("int")).alias("buy"),
    )
    flag = lambda c: F.coalesce(F.col(c), F.lit(0)) == 1
    return per_user.groupBy("day").agg(
        F.count(F.when(flag("pv"), 1)).alias("viewers"),
        F.count(F.when(flag("cart"), 1)).alias("carters"),
        F.count(F.when(flag("buy"), 1)).alias("buyers"),
        F.count(F.when(flag("pv") & flag("cart"), 1)).alias("viewers_who_carted"),
        F.count(F.when(flag("cart") & flag("buy"), 1)).alias("carters_who_bought"),
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_funnel_of(_log(spark, data_dir))


def item_category_drift_of(df: DataFrame) -> DataFrame:
    """Items whose records name more than one category, with each category's share.

    Counts per (item, category) are combined map-side; the per-item totals
    come from a window over an item's few categories.  Columns: item_id,
    category_id, records, share (of the item's records with a category).
    """
    rows = one_per_seq(
        df.where(F.col("item_id").isNotNull() & F.col("category_id").isNotNull()).select(
            "seq", "item_id", "category_id"
        )
    )
    per_pair = rows.groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("item_id")
    out = per_pair.withColumn("_cats", F.count(F.lit(1)).over(w)).withColumn(
        "_total", F.sum("records").over(w)
    )
    return out.where(F.col("_cats") > 1).select(
        "item_id", "category_id", "records", (F.col("records") / F.col("_total")).alias("share")
    )


def item_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_category_drift_of(_log(spark, data_dir))
