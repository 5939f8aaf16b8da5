"""Finds and removes passages of benchmark items in training documents.

Words are lower-cased (A-Z only) runs of ASCII letters, digits and any
non-ASCII characters.  Ten consecutive words of an item form a window; an item
of fewer words is one window.  The windows are broadcast, every document is
scanned once, and a window counts only where all its words are equal.

A benchmark is small next to a corpus, but its size is not taken for granted:
items are dealt into blocks of at most ``max_words`` words, and each block is
one scan that adds to the hits of the scans before.

Nulls and empty texts have no words.  Rows that share a doc_id stay separate
rows; items that share an item_id count as one item.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.worker import ship_by_value

ship_by_value(__name__)

WINDOW_WORDS = 10
#: Separators become spaces, A-Z become a-z, everything else stays.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words(text: bytes | None) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return (text or b"").translate(_FOLD).split()


def _windows(items: Iterable[tuple[str, bytes]], size: int) -> tuple[dict, dict]:
    """Word numbers (from 1), and for each window length the items of each window."""
    numbers: dict[bytes, int] = {}
    by_length: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        ids = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words(text)], np.int32)
        length = min(size, len(ids))
        for i in range(len(ids) - length + 1 if length else 0):
            by_length[length][ids[i : i + length].tobytes()].add(item)
    return numbers, {n: dict(found) for n, found in by_length.items()}


def _find(tokens: list[bytes], numbers: dict, by_length: dict) -> tuple[np.ndarray, set[str]]:
    """Which words lie inside an occurrence of a window, and the items found."""
    ids = np.fromiter(map(numbers.get, tokens, repeat(0)), np.int32, len(tokens))
    hit, items = np.zeros(len(ids), bool), set()
    unknown = np.concatenate([[0], np.cumsum(ids == 0)])
    for length, windows in by_length.items():
        if length > len(ids):
            continue
        for i in np.flatnonzero(unknown[length:] == unknown[:-length]).tolist():
            found = windows.get(ids[i : i + length].tobytes())
            if found:
                hit[i : i + length] = True
                items |= found
    return hit, items


def _blocks(benchmark: DataFrame, size: int, max_words: int) -> Iterator:
    """Broadcast windows of the items, at most about ``max_words`` words at a time."""
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text")
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / 2 / max_words))
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k)
        yield spark.sparkContext.broadcast(_windows(((r[0], bytes(r[1] or b"")) for r in block.collect()), size))


def find_items(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, max_words: int = 5_000_000
) -> DataFrame:
    """Per document: doc_id, n_words, hit (starts and ends of hit word runs) and items (sorted item ids)."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text binary, n_words long, hit array<long>, items array<string>"

    def scan(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers, by_length = index.value
            for batch in batches:
                counts, hits, items = [], [], []
                for text, old, names in zip(*(batch[c].to_pylist() for c in ("text", "hit", "items"))):
                    tokens = words(text)
                    hit, found = _find(tokens, numbers, by_length)
                    for start, end in zip(old[::2], old[1::2]):
                        hit[start:end] = True
                    counts.append(len(tokens))
                    hits.append(np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist())
                    items.append(sorted(found.union(names)))
                columns = [batch["doc_id"], batch["text"], pa.array(counts, pa.int64())]
                columns += [pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "hit", "items"])

        return run

    found = docs.select(
        "doc_id",
        F.col("text").cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("hit"),
        F.array().cast("array<string>").alias("items"),
    )
    for index in _blocks(benchmark, size, max_words):
        found = found.mapInArrow(scan(index), schema)
    return found.drop("text")


def remove_items(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, max_words: int = 5_000_000
) -> DataFrame:
    """The documents without the words inside benchmark windows; a document left without a word is dropped.

    Other columns stay as they are, n_chars follows the text where it exists,
    and documents without a hit are unchanged, empty ones included.
    """
    names = docs.columns

    def clean(index):
        def cut(text: str | None) -> str | None:
            data = (text or "").encode()
            numbers, by_length = index.value
            while True:
                hit, _ = _find(words(data), numbers, by_length)
                if not hit.any():
                    break
                spans = [m.span() for m in _WORD.finditer(data)]
                edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
                kept, at = [], 0
                for first, end in zip(edges[::2], edges[1::2]):
                    kept.append(data[at : spans[first][0]])
                    at = spans[end - 1][1]
                data = b"".join([*kept, data[at:]])
                if not words(data):
                    return None
            return data.decode()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch["text"].to_pylist()
                cleaned = [t if not t else cut(t) for t in texts]
                at = batch.schema.get_field_index("text")
                keep = pa.array([not t or c is not None for t, c in zip(texts, cleaned)], pa.bool_())
                yield batch.set_column(at, batch.schema.field(at), pa.array(cleaned, batch.schema.field(at).type)).filter(keep)

        return run

    for index in _blocks(benchmark, size, max_words):
        docs = docs.mapInArrow(clean(index), docs.schema)
    if "n_chars" in names:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return docs


def _digest(items: DataFrame) -> DataFrame:
    spans = F.aggregate(
        F.transform("hit", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, x: a + x
    )
    return items.select(
        "doc_id",
        "n_words",
        spans.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the words and items of the benchmark found in it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return _digest(find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))
