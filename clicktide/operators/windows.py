"""Event-time windows: tumbling and sliding.

Time windows are half-open ``[start, end)`` and aligned to the epoch, the
semantics of Spark's ``window`` expression.  Empty windows produce no row.
Aggregations run as ``groupBy(keys, window)``, so Spark combines map-side
before the shuffle and a hot key costs one partial row per task.  Session
windows live in ``clicktide.operators.sessions``, count windows in
``clicktide.operators.rolling``.

Sliding counts with many overlapping windows are computed over panes: when
the slide divides the size, every window is the union of ``size / slide``
consecutive panes of one slide each.  Rows are counted per ``(keys, pane)`` first.
A pane's count is added at the first window that contains the pane and taken
off after the last, so a running sum over these two steps gives every window's
count.  Windows are written out as they are found: neither a shuffle nor a
hash table holds a row for each overlapping window.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators.transforms import spread

# Pane counting pays one extra shuffle of pane counts to avoid expanding every
# row into size/slide windows; measured, it wins from about 8 panes per window
# (1 hour by 5 minutes: 12; 60 s by 2 s: 30) and loses at 4 (20 s by 5 s).
MIN_PANES = 8
BLOCK_WINDOWS = 16

_UNIT_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def duration_us(text: str) -> int:
    """Microseconds in a duration such as ``"5 minutes"`` or ``"1 hour 30 minutes"``."""
    parts = re.findall(r"(\d+)\s*([a-z]+?)s?\b", text.strip().lower())
    if not parts or re.sub(r"[\d\sa-z]", "", text.lower()):
        raise ValueError(f"cannot read duration {text!r}")
    total = 0
    for n, unit in parts:
        if unit not in _UNIT_US:
            raise ValueError(f"unknown time unit in {text!r}")
        total += int(n) * _UNIT_US[unit]
    if total <= 0:
        raise ValueError(f"duration must be positive: {text!r}")
    return total


def with_window(
    df: DataFrame, ts_col: str, size: str, slide: str | None = None, name: str = "window"
) -> DataFrame:
    """Assign each row to its tumbling (or, with ``slide``, sliding) windows.

    For sliding windows a row is expanded into ``size / slide`` rows; use this
    only under an aggregate, which Spark combines map-side.
    """
    w = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    return df.withColumn(name, w)


def window_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    size: str,
    aggs: Sequence[Column],
    slide: str | None = None,
) -> DataFrame:
    """``aggs`` per ``keys`` and window, with ``window_start``/``window_end`` columns."""
    w = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    out = df.groupBy(*keys, w.alias("window")).agg(*aggs)
    rest = [c for c in out.columns if c not in set(keys) | {"window"}]
    return out.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


def window_count(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    size: str,
    slide: str | None = None,
    count_col: str = "count",
    tasks: int | None = None,
) -> DataFrame:
    """Rows per ``keys`` and window: keys, window_start, window_end, count.

    ``tasks`` is the number of tasks for sliding windows counted over panes.
    """
    if slide:
        size_us, slide_us = duration_us(size), duration_us(slide)
        if size_us % slide_us == 0 and size_us // slide_us >= MIN_PANES:
            return pane_window_count(df, keys, ts_col, size_us, slide_us, count_col, tasks)
    return window_aggregate(
        df, keys, ts_col, size, [F.count(F.lit(1)).alias(count_col)], slide
    )


def pane_window_count(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    size_us: int,
    slide_us: int,
    count_col: str = "count",
    tasks: int | None = None,
) -> DataFrame:
    """Sliding-window counts from per-pane counts (``size_us`` a multiple of ``slide_us``)."""
    keys = list(keys)
    us = F.unix_micros(F.col(ts_col))
    rows = df.where(F.col(ts_col).isNotNull()).select(*keys, (us - F.pmod(us, F.lit(slide_us))).alias("pane_us"))
    dealt = spread(rows, *keys, "pane_us", tasks=tasks)
    per_pane = dealt.groupBy(*keys, "pane_us").agg(F.count(F.lit(1)).alias("pane_count"))
    return windows_from_panes(per_pane, keys, size_us, slide_us, count_col, tasks=tasks)


def windows_from_panes(
    per_pane: DataFrame,
    keys: Sequence[str],
    size_us: int,
    slide_us: int,
    count_col: str = "count",
    pane_col: str = "pane_us",
    pane_count: str = "pane_count",
    tasks: int | None = None,
) -> DataFrame:
    """Sum per-pane counts (``pane_col`` = pane start in epoch microseconds)
    into every sliding window containing the pane.

    Windows are dealt over blocks of ``BLOCK_WINDOWS`` window lengths by their
    start, so that a key with rows at all times is spread over tasks.
    """
    keys = list(keys)
    block_us = BLOCK_WINDOWS * size_us
    first, after = F.col(pane_col) - F.lit(size_us - slide_us), F.col(pane_col) + F.lit(slide_us)
    blocks = F.sequence(F.floor(first / F.lit(block_us)), F.floor(F.col(pane_col) / F.lit(block_us)))
    panes = per_pane.select(*keys, first.alias("_first"), after.alias("_after"), pane_count, F.explode(blocks).alias("_block"))
    block_start, block_end = F.col("_block") * F.lit(block_us), (F.col("_block") + 1) * F.lit(block_us)
    steps = F.array(
        F.struct(F.greatest("_first", block_start).alias("_start_us"), F.col(pane_count).alias("_change")),
        F.struct(F.col("_after").alias("_start_us"), (-F.col(pane_count)).alias("_change")),
    )
    changes = panes.select(*keys, "_block", F.inline(steps)).where(F.col("_start_us") < block_end)
    in_block = Window.partitionBy(*keys, "_block").orderBy("_start_us")
    levels = spread(changes, *keys, "_block", tasks=tasks).select(
        *keys,
        "_start_us",
        F.coalesce(F.lead("_start_us").over(in_block), block_end).alias("_until_us"),
        F.sum("_change").over(in_block.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias(count_col),
    )
    starts = F.sequence("_start_us", F.col("_until_us") - F.lit(slide_us), F.lit(slide_us).cast("long"))
    counts = levels.where((F.col(count_col) > 0) & (F.col("_start_us") < F.col("_until_us"))).select(
        *keys, F.explode(starts).alias("_start_us"), count_col
    )
    return counts.select(
        *keys,
        F.timestamp_micros("_start_us").alias("window_start"),
        F.timestamp_micros(F.col("_start_us") + F.lit(size_us)).alias("window_end"),
        count_col,
    )


def window_distinct_count(
    df: DataFrame,
    value_col: str,
    ts_col: str,
    size: str,
    slide: str | None = None,
    keys: Sequence[str] = (),
    count_col: str = "distinct_count",
) -> DataFrame:
    """Exact number of distinct non-null ``value_col`` per window.

    Planned as two chained aggregates, first on ``(window, value)`` and then
    on the window, so the work is spread by value and no window's member set
    is ever held in one place.  Repeated rows change nothing.
    """
    w = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    members = (
        df.where(F.col(value_col).isNotNull())
        .select(*keys, w.alias("window"), value_col)
        .distinct()
    )
    out = members.groupBy(*keys, "window").agg(F.count(F.lit(1)).alias(count_col))
    return out.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        count_col,
    )


def approx_distinct(value_col: str, rsd: float = 0.01) -> Column:
    """Approximate number of distinct non-null values, with a relative standard deviation of ``rsd``.

    The sketch holds the hashes themselves while they are few, so many small
    groups stay small; a large group's sketch stops growing at a fixed size.
    """
    size_log2 = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    hashed = F.when(F.col(value_col).isNotNull(), F.xxhash64(value_col))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, size_log2))
