"""Shows how text filters interact: what each one removes in every order of applying them.

A document's outcome depends only on which filters it fails, so documents are
first counted by part of the corpus and set of failed filters (a mask), at most
32 cells a part.  Each cell is then folded along all 120 orders of the five
filters, which gives 600 weighted steps, and the steps of all cells are added
up one by one.

Filters: A, fewer than 200 words; B, fewer than half of the words are
different; C, over 3% of the characters are A-Z; D, holds any of ``#$%&*|``; E,
the same text has a smaller doc_id.

Null texts count as empty, and a null part is the empty string.  A row without
a doc_id is never a copy of another (E) and has no labels.  Rows that share a
doc_id are separate documents, none of them a copy of the other.  Of several
labels of a doc_id the highest counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.worker import ship_by_value

ship_by_value(__name__)

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
_CAPITALS = bytes(range(65, 91))
_SYMBOL = re.compile(rb"[#$%&*|]")
_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_mask(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits from the lowest on."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 3 * len(text.decode()),
        _SYMBOL.search(text) is not None,
    )
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def _masks(docs: DataFrame, part: str) -> DataFrame:
    """doc_id, part, mask (A to D) and digest of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            masks = pa.array([text_mask(t) for t in texts], pa.int32())
            digests = pa.array([sha256(t).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], masks, digests], names)

    names = ["doc_id", "part", "mask", "digest"]
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(part), F.lit("")).alias("part"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, part string, mask int, digest binary")


def mask_cells(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """part, mask (A to E), and the number of documents with it: n, good and toxic.

    Copies of one text are counted before they are brought together, so a text
    that makes up much of the corpus is no larger than others by then.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = _masks(docs, part).join(known, "doc_id", "left").na.fill(0, ["good", "toxic"])
    kind = ["digest", "part", "mask", "good", "toxic"]
    by_id = rows.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    has_id = F.col("doc_id").isNotNull()
    copies = by_id.groupBy(*kind).agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("first"),
        F.min_by("n", "doc_id").alias("n_first"),
        F.coalesce(F.sum(F.when(~has_id, F.col("n"))), F.lit(0)).alias("n_without_id"),
    )
    first = F.min("first").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first") == first, F.col("n_first")).otherwise(0) + F.col("n_without_id")
    split = copies.withColumn("originals", originals).select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct("mask", F.col("originals").alias("n")),
            F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("originals")).alias("n")),
        )).alias("cell")
    )
    n = F.col("cell.n")
    return split.groupBy("part", F.col("cell.mask").alias("mask")).agg(
        F.sum(n).alias("n"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic")
    )


def _steps(order: Column) -> Column:
    """The five steps of one order for the documents of a cell."""

    def step(done: Column, letter: Column) -> Column:
        bit = F.element_at(F.create_map(*[F.lit(x) for i, f in enumerate(FILTERS) for x in (f, 1 << i)]), letter)
        fails = F.col("mask").bitwiseAND(bit) != 0
        gone = done["gone"]
        counts = [
            (~gone & ~fails, "n"), (~gone & fails, "n"), (gone & fails, "n"), (F.col("mask") == bit, "n"),
            (~gone & fails, "good"), (~gone & fails, "toxic"),
        ]
        found = F.struct(
            order.alias("filter_order"),
            (F.size(done["steps"]) + 1).alias("step"),
            letter.alias("filter"),
            *[F.when(holds, F.col(n)).otherwise(F.lit(0).cast("long")).alias(name) for name, (holds, n) in zip(_COUNTS, counts)],
        )
        return F.struct((gone | fails).alias("gone"), F.concat(done["steps"], F.array(found)).alias("steps"))

    counted = ",".join(f"{c}:bigint" for c in _COUNTS)
    none = F.array().cast(f"array<struct<filter_order:string,step:int,filter:string,{counted}>>")
    start = F.struct(F.lit(False).alias("gone"), none.alias("steps"))
    return F.aggregate(F.split(order, ""), start, step, lambda done: done["steps"])


def interactions(cells: DataFrame) -> DataFrame:
    """One row per part, order and step, from the cells that ``mask_cells`` gives.

    kept, removed, redundant (fails the filter, but was removed earlier),
    unique_fails (fails this filter only), good_lost and toxic_lost count
    documents at the step.  shapley adds up what the step's filter removes over
    all orders.
    """
    steps = cells.select("part", F.explode(F.flatten(F.transform(F.lit(ORDERS), _steps))).alias("at"))
    added = steps.groupBy("part", "at.filter_order", "at.step", "at.filter").agg(
        *[F.sum(f"at.{c}").alias(c) for c in _COUNTS]
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return added.withColumn("shapley", shapley).select("part", "filter_order", "step", *_COUNTS, "shapley")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the five filters interact on all documents, per language."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return interactions(mask_cells(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
