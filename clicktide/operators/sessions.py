"""Gap-based sessions per key.

A session of a key is a maximal run of its rows, in event-time order, whose
consecutive times differ by at most ``gap`` (a difference of exactly ``gap``
still merges).  It starts at its first row and ends at its last row plus
``gap``.

Deciding where sessions start needs each row's predecessor in time order.
A plain ``Window.partitionBy(key)`` would sort all rows of a hot key in one
task, so rows are cut into time buckets (``bucket_ms``, one hour by default)
and ordered only inside ``(key, bucket)``:

* inside a bucket, ``lag`` gives the predecessor of every row but the first;
* a per-``(key, bucket)`` summary gives each bucket the last time of the
  previous non-empty bucket of its key, and the last session start seen in
  earlier buckets, with a window over at most ``span / bucket_ms`` summary
  rows per key;
* the summary joins back on ``(key, bucket)``, the partitioning the rows
  already have, and each row learns the start of its session.

Sessions are then a plain ``groupBy(key, session_start)``, combined map-side.
``sessions`` also counts rows of equal time together before all this.
Rows with a null time are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators.rolling import null_free_keys

DEFAULT_BUCKET_MS = 3_600_000


def session_starts(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str,
    gap_ms: int,
    tie: str | None = None,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Add ``session_start_ms``, the epoch-ms start of each row's session.

    ``tie`` orders rows with equal times (for example ``seq``); it does not
    change which session a row belongs to.  With ``rows_per_bucket``, a
    (key, bucket) holding more rows is cut into equal-width sub-buckets sized
    for that many rows, so even a key holding a large share of all rows in
    one bucket is sorted in pieces; the bucket row counts are a map-side
    combined aggregate joined back on (key, bucket).
    """
    if gap_ms < 0:
        raise ValueError("gap must not be negative")
    if bucket_ms < 1:
        raise ValueError("bucket_ms must be positive")
    b = "_sess_bucket"
    order = [ts_ms] + ([tie] if tie else [])
    rows, nk = null_free_keys(df.where(F.col(ts_ms).isNotNull()), list(keys))
    coarse = F.floor(F.col(ts_ms) / F.lit(bucket_ms))
    if rows_per_bucket:
        # Only busy (key, bucket) pairs get a narrower width; there are at most
        # rows / rows_per_bucket of them, so the left join below is small on
        # its right side and adaptive execution can broadcast it.
        rows = rows.withColumn("_sess_coarse", coarse)
        busy = (
            rows.groupBy(*nk, "_sess_coarse")
            .agg(F.count(F.lit(1)).alias("_sess_n"))
            .where(F.col("_sess_n") > F.lit(int(rows_per_bucket)))
            .select(
                *nk,
                "_sess_coarse",
                F.greatest(
                    F.lit(1).cast("long"),
                    F.floor(
                        F.lit(bucket_ms).cast("long") * F.lit(int(rows_per_bucket)).cast("long")
                        / F.col("_sess_n")
                    ),
                ).alias("_sess_width"),
            )
        )
        rows = rows.join(busy, [*nk, "_sess_coarse"], "left")
        width = F.coalesce(F.col("_sess_width"), F.lit(bucket_ms).cast("long"))
        offset = F.col(ts_ms) - F.col("_sess_coarse") * F.lit(bucket_ms).cast("long")
        rows = rows.withColumn(
            b, F.col("_sess_coarse") * F.lit(bucket_ms).cast("long") + F.floor(offset / width)
        ).drop("_sess_coarse", "_sess_width")
    else:
        rows = rows.withColumn(b, coarse)
    w_in = Window.partitionBy(*nk, b).orderBy(*order)
    rows = rows.withColumn("_sess_prev", F.lag(ts_ms).over(w_in))
    inner_start = F.col("_sess_prev").isNotNull() & (
        F.col(ts_ms) - F.col("_sess_prev") > F.lit(gap_ms)
    )
    summary = rows.groupBy(*nk, b).agg(
        F.min(ts_ms).alias("_sess_first"),
        F.max(ts_ms).alias("_sess_last"),
        F.max(F.when(inner_start, F.col(ts_ms))).alias("_sess_inner_start"),
    )
    w_key = Window.partitionBy(*nk).orderBy(b)
    prev_last = F.lag("_sess_last").over(w_key)
    summary = summary.select(
        *nk,
        b,
        (prev_last.isNull() | (F.col("_sess_first") - prev_last > F.lit(gap_ms))).alias(
            "_sess_first_starts"
        ),
        "_sess_first",
        "_sess_inner_start",
    )
    summary = summary.withColumn(
        "_sess_chunk_last_start",
        F.coalesce(
            F.col("_sess_inner_start"),
            F.when(F.col("_sess_first_starts"), F.col("_sess_first")),
        ),
    ).withColumn(
        "_sess_carry",
        F.last("_sess_chunk_last_start", ignorenulls=True).over(
            w_key.rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*nk, b, "_sess_first_starts", "_sess_carry")

    joined = rows.join(summary, [*nk, b], "inner")
    is_start = F.when(
        F.col("_sess_prev").isNull(), F.col("_sess_first_starts")
    ).otherwise(F.col(ts_ms) - F.col("_sess_prev") > F.lit(gap_ms))
    w_run = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_start = F.last(F.when(is_start, F.col(ts_ms)), ignorenulls=True).over(w_run)
    out = joined.withColumn("session_start_ms", F.coalesce(local_start, F.col("_sess_carry")))
    return out.select(*df.columns, "session_start_ms")


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str,
    gap_ms: int,
    count_col: str = "count",
    bucket_ms: int = DEFAULT_BUCKET_MS,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """One row per session: keys, ``session_start``, ``session_end``, row count.

    Rows of a key with equal times are counted first, on the map side too.  A
    bucket then holds at most one row per millisecond of a key, so a burst of
    any size costs no task more than ``bucket_ms`` rows.
    """
    times = df.groupBy(*keys, ts_ms).agg(F.count(F.lit(1)).alias("_rows"))
    starts = session_starts(times, keys, ts_ms, gap_ms, bucket_ms=bucket_ms, rows_per_bucket=rows_per_bucket)
    out = starts.groupBy(*keys, "session_start_ms").agg(F.max(ts_ms).alias("_last"), F.sum("_rows").alias(count_col))
    return out.select(
        *keys,
        F.timestamp_millis("session_start_ms").alias("session_start"),
        F.timestamp_millis(F.col("_last") + F.lit(gap_ms)).alias("session_end"),
        count_col,
    )
