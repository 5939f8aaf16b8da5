"""Removing repeated deliveries.

A record delivered twice keeps its arrival number (``seq``), and the two
copies are identical.  Deduplication hashes on ``seq``, which is unique per
record and spread evenly, so no partition gets a hot key.  Callers filter
and project first: because copies are identical, a filter commutes with the
deduplication, and the shuffle then moves only the needed columns of the
needed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicktide.operators.transforms import spread, tasks_for


def one_per_seq(df: DataFrame, key: str = "seq", tasks: int | None = None) -> DataFrame:
    """Keep one row per ``key`` (default ``seq``), in ``tasks`` tasks (default: ``tasks_for`` the rows).

    Copies are identical, so when ``df`` is a projection that contains
    ``key`` this is a plain ``distinct``: a hash aggregate on the projected
    columns with no aggregate buffers, instead of a sort aggregate that keeps
    the first value of every other column.
    """
    if key not in df.columns:
        raise ValueError(f"{key!r} must be among the columns to deduplicate on it")
    # Copies are rare, so a map-side hash table would remove almost nothing;
    # hashing on the key routes every copy to one task, where the distinct
    # runs without another exchange.
    return spread(df, key, tasks=tasks or tasks_for(df)).distinct()
