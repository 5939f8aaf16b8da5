"""Join help shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small_side(keys: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``keys`` (a few narrow columns) marked for broadcast if they are at most ``max_rows``.

    More rows than that are joined by a shuffle, with the same result.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys
