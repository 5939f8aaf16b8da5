"""Running (rolling) aggregates: one output row per input row.

A keyed stream reduced row by row emits the updated aggregate after every
row.  In a table the same result is a running window frame over the rows of
a key in arrival order.  A plain ``Window.partitionBy(key)`` would put every
row of a hot key (a load-test account, a monitoring probe) into one task, so
busy keys are split:

1. Rows are counted per key.  A key with more than ``chunk_rows`` rows is busy
   and is cut into chunks of consecutive ``order`` values; any other key is one
   chunk.  Inside a ``(key, chunk)`` partition the running value is an ordinary
   window frame.
2. Each chunk of a busy key is summarised to one row, and a window over the
   summaries of a key carries the aggregate of all earlier chunks.
3. The carry is joined on and combined with the in-chunk value.

So the rows are shuffled once.  The busy keys are broadcast, the ``MAX_BUSY``
busiest of them at any size of the input; a key beyond those holds less than
1 / ``MAX_BUSY`` of all rows and stays whole.

Every aggregate is described by its kind: ``sum`` (counts are sums of 1),
``max`` or ``min``.  Structs compare field by field, so "the url of the first
row" is ``min(struct(seq, url)).url`` and "the row with the greatest time,
earliest on ties" is ``max(struct(ts, -seq, ...))``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CHUNK_ROWS = 1 << 20
MAX_BUSY = 100_000

_CHUNK = "_rolling_chunk"
_BUSY = "_rolling_busy"

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Running:
    """One running aggregate: output ``name`` of ``kind`` over ``value``."""

    name: str
    value: Column
    kind: str  # "sum", "max" or "min"

    def __post_init__(self):
        if self.kind not in _AGG:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")


def null_free_keys(df: DataFrame, keys: Sequence[str], prefix: str = "_nk") -> tuple[DataFrame, list[str]]:
    """Add null-free stand-ins for ``keys``: a value and an is-null flag each.

    Windows and equi-joins on the stand-ins treat a null key as one group, and
    because a join on them uses the very columns the rows were partitioned by,
    Spark needs no second shuffle (a null-safe join condition would make it
    repartition on ``coalesce(key)``).
    """
    out, cols = df, []
    for i, k in enumerate(keys):
        typ = df.schema[k].dataType
        if isinstance(typ, T.StringType):
            default = F.lit("")
        elif isinstance(typ, T.NumericType):
            default = F.lit(0).cast(typ)
        elif isinstance(typ, T.BooleanType):
            default = F.lit(False)
        else:
            default = None
        if default is None:
            out = out.withColumn(f"{prefix}{i}", F.col(k))
            cols.append(f"{prefix}{i}")
            continue
        out = out.withColumn(f"{prefix}{i}", F.coalesce(F.col(k), default)).withColumn(
            f"{prefix}{i}_null", F.col(k).isNull()
        )
        cols += [f"{prefix}{i}", f"{prefix}{i}_null"]
    return out, cols


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggs: Sequence[Running],
    inclusive: bool = True,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add one column per ``aggs`` holding its running value per ``keys``.

    Rows of a key are taken in ``order`` (which must be unique within a key).
    With ``inclusive`` the frame ends at the current row, otherwise just
    before it (the aggregate over strictly earlier rows; null or 0 for the
    first).  ``keys`` may be empty for one running value over all rows.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    tmp = [f"_rolling_v{i}" for i in range(len(aggs))]
    rows, nk = null_free_keys(df, list(keys))
    rows = _chunked(rows, nk, order, chunk_rows)
    for t, a in zip(tmp, aggs):
        rows = rows.withColumn(t, a.value)

    end = Window.currentRow if inclusive else -1
    w_local = (
        Window.partitionBy(*nk, _CHUNK)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, end)
    )
    local = rows
    for t, a in zip(tmp, aggs):
        local = local.withColumn(t + "_local", _AGG[a.kind](t).over(w_local))

    summary = rows.where(_BUSY).groupBy(*nk, _CHUNK).agg(
        *[_AGG[a.kind](t).alias(t + "_total") for t, a in zip(tmp, aggs)]
    )
    w_prev = Window.partitionBy(*nk).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carries = summary.select(
        *nk, _CHUNK, *[_AGG[a.kind](t + "_total").over(w_prev).alias(t + "_carry") for t, a in zip(tmp, aggs)]
    )

    joined = local.join(carries, [*nk, _CHUNK], "left")
    out_cols = [F.col(c) for c in df.columns]
    for t, a in zip(tmp, aggs):
        out_cols.append(_combine(a.kind, F.col(f"{t}_carry"), F.col(f"{t}_local")).alias(a.name))
    return joined.select(*out_cols)


def _chunked(rows: DataFrame, nk: Sequence[str], order: str, chunk_rows: int) -> DataFrame:
    """Add the chunk of each row, rising with ``order``, and whether its key has several.

    A busy key's span of ``order`` values is cut evenly, into twice as many
    chunks as its rows fill.  Without keys, chunks are ``chunk_rows`` values wide.
    """
    if not nk:
        chunk = F.coalesce(F.floor(F.col(order) / F.lit(chunk_rows)), F.lit(-1).cast("long"))
        return rows.withColumn(_CHUNK, chunk).withColumn(_BUSY, F.lit(True))
    stats = rows.groupBy(*nk).agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_low"), (F.max(order) - F.min(order) + 1).alias("_span")
    )
    busy = stats.where(F.col("_n") > chunk_rows).orderBy(F.col("_n").desc(), *nk).limit(MAX_BUSY)
    width = F.ceil(F.col("_span") / F.ceil(2 * F.col("_n") / F.lit(chunk_rows)))
    busy = busy.select(*nk, "_low", width.alias("_width"))
    chunk = F.floor((F.col(order) - F.col("_low")) / F.col("_width"))
    return (
        rows.join(F.broadcast(busy), list(nk), "left")
        .withColumn(_CHUNK, F.coalesce(chunk, F.lit(-1).cast("long")))
        .withColumn(_BUSY, F.col("_width").isNotNull())
        .drop("_low", "_width")
    )


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "seq",
    name: str = "running_count",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Number of rows of the key so far, this one included (1, 2, ... n)."""
    return running(
        df, keys, order, [Running(name, F.lit(1).cast("long"), "sum")], chunk_rows=chunk_rows
    )


def count_window(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "seq",
    size: int = 5,
    slide: int = 2,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Per-key count windows: on every ``slide``-th row, cover the last ``size`` rows.

    Rows of a key are numbered ``k = 1..n`` in ``order``.  A window fires at
    every ``k`` divisible by ``slide`` and covers rows ``max(1, k-size+1)..k``,
    so early windows are partial and leftover rows never fire.  Returns one
    row per firing: keys, the firing row's ``order`` value, ``k``,
    ``window_clicks`` and ``first_<order>`` (the oldest covered row).  The
    oldest row lies in the same chunk, or among the last ``size - 1`` rows of
    the chunks before, which are carried over.
    """
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be positive")
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    keys = list(keys)
    rows, nk = null_free_keys(df.select(*keys, order), keys)
    rows = _chunked(rows, nk, order, chunk_rows)
    part = Window.partitionBy(*nk, _CHUNK)
    local = rows.select(
        "*",
        F.row_number().over(part.orderBy(order)).alias("_n"),
        F.lag(order, size - 1).over(part.orderBy(order)).alias("_nth_back"),
        F.first(order).over(part.orderBy(order)).alias("_oldest"),
    )

    kept = max(size - 1, 1)
    busy = rows.where(_BUSY)
    totals = busy.groupBy(*nk, _CHUNK).agg(F.count(F.lit(1)).alias("_total"))
    last = busy.withColumn("_from_end", F.row_number().over(part.orderBy(F.col(order).desc()))).where(
        F.col("_from_end") <= kept
    )
    tails = last.groupBy(*nk, _CHUNK).agg(F.sort_array(F.collect_list(order)).alias("_tail"))
    chunks = Window.partitionBy(*nk).orderBy(_CHUNK)
    carries = totals.join(tails, [*nk, _CHUNK]).select(
        *nk,
        _CHUNK,
        F.sum("_total").over(chunks.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.flatten(F.collect_list("_tail").over(chunks.rowsBetween(-kept, -1))).alias("_earlier"),
    )

    place = F.greatest(F.size("_earlier") - (F.lit(size) - F.col("_n")), F.lit(0))
    k = F.coalesce(F.col("_before"), F.lit(0)) + F.col("_n")
    joined = local.join(carries, [*nk, _CHUNK], "left").withColumn("k", k.cast("long"))
    return joined.where(F.pmod(F.col("k"), F.lit(slide)) == 0).select(
        *keys,
        order,
        "k",
        F.least(F.col("k"), F.lit(size)).cast("long").alias("window_clicks"),
        F.coalesce("_nth_back", F.get("_earlier", place), "_oldest").alias(f"first_{order}"),
    )
