"""Operators driven by user-supplied code.

Each operator accepts a Spark ``Column`` expression first, which stays in
the JVM and in whole-stage code generation.  Python functions are the
fallback and always run in Arrow batches (``pandas_udf``, ``mapInPandas``,
``applyInPandas``), never one row per call across the JVM boundary.

``reduce_by_key`` folds map-side: each task folds its own rows per key
into one partial value, and only the partials are shuffled and folded
again, so a hot key costs one partial per task rather than one group
holding all its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide.worker import ship_by_value

ship_by_value(__name__)


def _schema(schema) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def _spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash rows on ``keys`` into the session's shuffle partitions.

    Grouped Python stages are CPU-bound even when their input is small in
    bytes; an explicit partition count keeps adaptive execution from
    coalescing them into a single task.  The grouping that follows reuses
    this partitioning.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


# --- map, filter, key ------------------------------------------------------------------------


def map_column(
    df: DataFrame,
    fn: Column | Callable[..., pd.Series],
    inputs: Sequence[str] = (),
    name: str = "value",
    return_type: str = "string",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add or compute one value per row.

    ``fn`` is either a Column or a Python function mapping pandas Series
    (one per ``inputs`` column) to a Series, run as a vectorised
    ``pandas_udf``.  Returns ``keep`` columns plus ``name``.
    """
    if isinstance(fn, Column):
        value = fn
    else:
        udf = F.pandas_udf(fn, return_type)
        value = udf(*[F.col(c) for c in inputs])
    return df.select(*keep, value.alias(name))


def filter_rows(df: DataFrame, predicate: Column | Callable[..., pd.Series], inputs: Sequence[str] = ()) -> DataFrame:
    """Rows for which ``predicate`` is true (a Column, or a Series -> bool Series function)."""
    if isinstance(predicate, Column):
        return df.where(predicate)
    udf = F.pandas_udf(predicate, "boolean")
    return df.where(udf(*[F.col(c) for c in inputs]))


def key_by(df: DataFrame, key: Column | Callable[..., pd.Series], inputs: Sequence[str] = (), name: str = "key") -> DataFrame:
    """All columns plus a derived ``name`` key column (a Column or a Series function)."""
    value = key if isinstance(key, Column) else F.pandas_udf(key, "string")(*[F.col(c) for c in inputs])
    return df.withColumn(name, value)


# --- flat map -------------------------------------------------------------------------------


def flat_map(
    df: DataFrame,
    fn: Column | Callable[[dict], Iterable[tuple]],
    schema,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Zero or more output rows per input row.

    ``fn`` is either a Column producing an array of structs (exploded in the
    JVM), or a Python function from one row (as a dict) to an iterable of
    output tuples matching ``schema``, applied over Arrow batches.  Output
    rows are prefixed with the ``keep`` columns of their input row.
    """
    out_schema = _schema(schema)
    if isinstance(fn, Column):
        return df.select(*keep, F.inline(fn))
    keep = list(keep)
    full = StructType([df.schema[c] for c in keep] + list(out_schema.fields))
    names = [f.name for f in full.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                prefix = tuple(rec[c] for c in keep)
                rows.extend(prefix + tuple(t) for t in fn(rec))
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, full)


# --- map with per-task lifecycle ---------------------------------------------------------


def map_partitions_with_lifecycle(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, object, int], pd.DataFrame],
    schema,
    setup: Callable[[int], object] | None = None,
    teardown: Callable[[object, int], None] | None = None,
) -> DataFrame:
    """Map Arrow batches with per-task setup and teardown.

    ``setup(task_index)`` runs once before a task's first batch and returns
    a resource; ``fn(batch, resource, task_index)`` maps each batch;
    ``teardown(resource, task_index)`` runs once after the last batch, also
    when the task fails.  ``task_index`` is the partition the task works on.
    """
    out = _schema(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx is not None else 0
        resource = setup(index) if setup else None
        try:
            for pdf in batches:
                yield fn(pdf, resource, index)
        finally:
            if teardown:
                teardown(resource, index)

    return df.mapInPandas(run, out)


# --- reduce ------------------------------------------------------------------------------------


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] | Sequence[Column],
    fn: Callable[[tuple, tuple], tuple] | None = None,
) -> DataFrame:
    """Fold rows per key.

    With ``fn=None``, ``values`` are Spark aggregate Columns (``F.sum``,
    ``F.max_by`` ...) and the fold is a plain ``groupBy(keys).agg`` in the
    JVM.  Otherwise ``values`` are column names and ``fn(acc, row) -> acc``
    is an associative Python fold over tuples in ``values`` order: tasks fold
    their own rows first (map-side combine), and the partials of a key, at
    most one per task, are folded in one small group.  The result has the key
    columns and the folded values.
    """
    if fn is None:
        return df.groupBy(*keys).agg(*values)
    keys, values = list(keys), list(values)
    schema = StructType([df.schema[c] for c in keys + values])

    def fold_rows(pdf: pd.DataFrame, acc: dict) -> None:
        for rec in pdf[keys + values].itertuples(index=False, name=None):
            k, v = rec[: len(keys)], rec[len(keys):]
            acc[k] = fn(acc[k], v) if k in acc else v

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            fold_rows(pdf, acc)
        yield pd.DataFrame([k + v for k, v in acc.items()], columns=keys + values)

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        acc: dict = {}
        fold_rows(pdf, acc)
        return pd.DataFrame([k + v for k, v in acc.items()], columns=keys + values)

    partials = df.select(*keys, *values).mapInPandas(partial, schema)
    return _spread(partials, keys).groupBy(*keys).applyInPandas(final, schema)


# --- windows -------------------------------------------------------------------------------------


def window_aggregate_with_finisher(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    size: str,
    aggs: Sequence[Column],
    finisher: Callable[..., Column],
    slide: str | None = None,
    name: str = "result",
) -> DataFrame:
    """Incremental window aggregate followed by a finisher that sees the bounds.

    ``aggs`` are Spark aggregate expressions (combined map-side);
    ``finisher(window_start, window_end, *agg_columns)`` builds the output
    column from them.  Columns: keys, window_start, window_end, aggs, ``name``.
    """
    w = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    out = df.groupBy(*keys, w.alias("_w")).agg(*aggs)
    agg_names = [c for c in out.columns if c not in set(keys) | {"_w"}]
    out = out.select(
        *keys,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *agg_names,
    )
    return out.withColumn(
        name, finisher(F.col("window_start"), F.col("window_end"), *[F.col(c) for c in agg_names])
    )


def window_process(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    size: str,
    fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema,
    slide: str | None = None,
) -> DataFrame:
    """Apply ``fn`` to all rows of each (keys, window) group.

    ``fn`` is annotated ``(batches: Iterator[pd.DataFrame]) ->
    Iterator[pd.DataFrame]``: it receives the group's rows (with
    ``window_start`` and ``window_end`` columns) as a stream of Arrow batches
    and yields rows matching ``schema``.  A window is never materialised as
    one frame, so a busy window costs only what ``fn`` keeps between
    batches.  Prefer ``window_aggregate_with_finisher`` when the result can
    be built from Spark aggregates.
    """
    w = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    rows = df.withColumn("_w", w).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")
    group = [*keys, "window_start", "window_end"]
    return _spread(rows, group).groupBy(*group).applyInPandas(fn, _schema(schema))
