"""Row-level transforms: projections, filters, flat-maps, merges, redistribution.

All are narrow (no shuffle) except the redistribution operators, whose whole
point is to move rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pair_with_one(df: DataFrame, column: str, name: str | None = None, one: str = "one") -> DataFrame:
    """``(column, 1)`` per row: the input form of per-key counting."""
    return df.select(F.col(column).alias(name or column), F.lit(1).cast("long").alias(one))


def keep_at_most(df: DataFrame, column: str, bound) -> DataFrame:
    """Rows whose ``column`` is at most ``bound``; nulls are dropped."""
    return df.where(F.col(column) <= F.lit(bound))


def replicate_by_value(
    df: DataFrame, column: str, copies: Mapping[str, int], name: str | None = None
) -> DataFrame:
    """Repeat each row by the copy count of its exact value; others are dropped.

    ``copies`` maps an exact value to its number of copies.  Implemented as
    ``explode(array_repeat(...))``, which stays inside code generation.
    """
    n = F.lit(0)
    for value, k in reversed(list(copies.items())):
        n = F.when(F.col(column) == F.lit(value), F.lit(int(k))).otherwise(n)
    out = df.select(F.explode(F.array_repeat(F.col(column), n)).alias(name or column))
    return out


def merge_mapped(left: DataFrame, left_map: Column, right: DataFrame, right_map: Column, name: str = "value") -> DataFrame:
    """Map two differently typed inputs to one column each and merge them.

    Duplicates stay; nothing is matched.  ``unionByName`` is a narrow
    concatenation of the two plans.
    """
    return left.select(left_map.alias(name)).unionByName(right.select(right_map.alias(name)))


def rebalance(df: DataFrame, n: int = 4) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions; contents unchanged.

    From a single input partition the partition sizes differ by at most one.
    Rows are sorted before they are dealt out, so a retried task places them the
    same way.  They are sorted by their columns where equal values are always
    identical: neighbouring rows are then alike, so that less is shuffled than in
    the order of their hashes, which Spark takes otherwise.
    """
    if n < 1:
        raise ValueError("n must be positive")
    exact = all(f.dataType == T.StringType() or isinstance(f.dataType, T.IntegralType) for f in df.schema)
    if not df.columns or not exact or len(set(df.columns)) < len(df.columns):
        return df.repartition(n)
    place = "_" * (1 + max(map(len, df.columns)))  # longer than any column's name
    dealt = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(n)).cast("int")
    ordered = df.sortWithinPartitions(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns])
    return ordered.withColumn(place, dealt).repartitionById(n, place).drop(place)


def random_shuffle(df: DataFrame, n: int = 4, seed: int = 42) -> DataFrame:
    """Spread rows pseudo-randomly over ``n`` partitions; contents unchanged.

    A row's partition is a hash of its content and ``seed``, so reruns and
    retried tasks place it the same way.
    """
    if n < 1:
        raise ValueError("n must be positive")
    h = F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed))
    return df.repartition(n, h)


#: Rows of a table for which one task is enough.
ROWS_OF_TASK = 1 << 20


def tasks_for(df: DataFrame) -> int:
    """As many tasks as ``spark.sql.shuffle.partitions`` says, or more where they would get over ``ROWS_OF_TASK`` rows each.

    Counts the rows, which is cheap for a table as it is read from its files.
    """
    setting = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(setting, -(-df.count() // ROWS_OF_TASK))


def spread(df: DataFrame, *columns: str, tasks: int | None = None) -> DataFrame:
    """Route rows by ``columns`` to ``tasks`` tasks, by default as many as ``spark.sql.shuffle.partitions`` says.

    Adaptive execution merges the partitions of other shuffles until a task
    has many megabytes of compressed rows.  A hash table or sort over nearly
    unique keys then takes memory that grows with the input; here a task's
    share stays as small as ``tasks`` (see ``tasks_for``) makes it.
    """
    return df.repartition(tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
