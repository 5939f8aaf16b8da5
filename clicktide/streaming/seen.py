"""Remembering which records of a stream were seen, one bit each.

Arrival numbers are dense, so a record needs no key of its own in the state
store: numbers are dealt over ``1 << PART_BITS`` groups by their last bits, and
a group keeps a compressed bitmap per range of ``1 << RANGE_BITS`` numbers.
Neighbouring numbers lie in different groups, which spreads a micro-batch over
tasks.  Nothing is ever forgotten, so a record is kept however late it lands.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from clicktide.worker import ship_by_value

ship_by_value(__name__)

PART_BITS = 6
RANGE_BITS = 16


class _Seen(StatefulProcessor):
    """Passes on the first row of each bit, over all micro-batches."""

    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "bits binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if self.seen.exists():
            bits = np.unpackbits(np.frombuffer(zlib.decompress(self.seen.get()[0]), np.uint8))
        else:
            bits = np.zeros(1 << RANGE_BITS, np.uint8)
        for pdf in rows:
            first = pdf.drop_duplicates("seen_bit")
            new = first[bits[first["seen_bit"].to_numpy()] == 0]
            bits[new["seen_bit"].to_numpy()] = 1
            yield new[self.columns]
        self.seen.update((zlib.compress(np.packbits(bits).tobytes()),))

    def close(self) -> None:
        pass


def first_deliveries(stream: DataFrame, key: str = "seq") -> DataFrame:
    """The first row of every ``key``, a whole number that is never null.

    Other columns are text or whole numbers.  The state store must be RocksDB.
    """
    for field in stream.schema:
        if not isinstance(field.dataType, (T.StringType, T.IntegralType)):
            raise TypeError(f"column {field.name!r} is neither text nor a whole number")
    # Whole numbers travel as text: pandas would turn those beside a null into floats.
    texts = [F.col(c).cast("string").alias(c) for c in stream.columns]
    place = F.shiftright(key, PART_BITS)
    rows = stream.select(
        *texts,
        F.col(key).bitwiseAND((1 << PART_BITS) - 1).alias("seen_part"),
        F.shiftright(place, RANGE_BITS).alias("seen_range"),
        place.bitwiseAND((1 << RANGE_BITS) - 1).cast("int").alias("seen_bit"),
    )
    once = rows.groupBy("seen_part", "seen_range").transformWithStateInPandas(
        _Seen(stream.columns), T.StructType([T.StructField(c, T.StringType()) for c in stream.columns]), "append", "None"
    )
    return once.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stream.schema])
