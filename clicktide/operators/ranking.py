"""Top-N per group.

``top_n`` numbers the rows of each group with ``row_number`` and keeps ranks
1..n.  Spark plans the filter on ``row_number`` as a ``WindowGroupLimit``:
each task keeps only its own top n per group before the shuffle, so a group
with millions of candidates ships at most n rows per task.  A group with
fewer than n rows keeps the rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order_cols`` order.

    ``order_cols`` must make the order total (add an id tie-break) so the
    result does not depend on partitioning.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(
        F.col(rank_col) <= n
    )
