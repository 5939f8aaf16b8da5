"""Token ids on disk: each document compressed on its own with a shared dictionary.

A token folder holds two Parquet tables, so any store that Spark writes to will
do and a lost executor's part is written again.  ``dictionary`` is one row: the
zstandard dictionary, trained on a bounded sample of serialized id arrays, and
its hash.  ``segments`` has some hundred documents a row: their ids as one
zstandard frame per document behind each other in ``data``, the end of each
frame in ``ends``, and the dictionary's hash.  A reader finds a document by the
segment's first and last doc_id and decompresses its frame alone.

Documents lie in ascending doc_id order, null ids first; rows that share a
doc_id are ordered by text.  Null and empty texts hold the end id alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.encoding import TextEncoder, broadcast_tokenizer, tokenizer_path
from clicktide.session import work_folder
from clicktide.worker import ship_by_value

ship_by_value(__name__)

END = 2
SEGMENT_BYTES = 1 << 20


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def train_dictionary(docs: DataFrame, tokenizer, sample_docs: int = 1_000, pieces: int = 2_000) -> bytes:
    """A dictionary from at most ``pieces`` runs of 1,024 ids of about ``sample_docs`` documents.

    Runs come from all parts of a sampled text.  Too few runs to train on give
    an empty dictionary, which means none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of_worker(tokenizer)
        for batch in batches:
            ids = encoder.encode_column(batch["text"])
            runs = [data[i : i + 4096] for data in ids for i in range(0, len(data), 4096)]
            yield pa.RecordBatch.from_arrays([pa.array(runs, pa.binary())], ["ids"])

    total = docs.count()
    if not total:
        return b""
    sample = docs.select("text").sample(min(1.0, sample_docs / total), 7).mapInArrow(run, "ids binary")
    runs = [bytes(r[0]) for r in sample.orderBy(F.xxhash64("ids")).limit(pieces).collect()]
    try:
        return zstandard.train_dictionary(1 << 16, runs).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END) -> None:
    """Encode every document and write the token folder ``folder``."""
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    data = train_dictionary(docs, tokenizer)
    digest = hashlib.sha256(data).hexdigest()
    spark.createDataFrame([(digest, data)], "hash string, data binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    shared = spark.sparkContext.broadcast(data)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["shard", "tokens_before", "dictionary", "doc_ids", "n_tokens", "ends", "data"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of_worker(tokenizer)
        compressor = zstandard.ZstdCompressor(dict_data=_dictionary(shared.value))
        end = np.array([end_id], "<u4").tobytes()
        shard, before = TaskContext.get().partitionId(), 0
        docs_in, counts, ends, frames, size, doc_type = [], [], [], [], 0, None

        def segment() -> pa.RecordBatch:
            row = [shard, before, digest, docs_in, counts, ends, b"".join(frames)]
            longs = pa.list_(pa.int64())
            types = [pa.int32(), pa.int64(), pa.string(), pa.list_(doc_type), longs, longs, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            doc_type = batch["doc_id"].type
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_column(batch["text"])):
                frames.append(compressor.compress(ids + end))
                size += len(frames[-1])
                docs_in.append(doc)
                counts.append(len(ids) // 4 + 1)
                ends.append(size)
                if size >= SEGMENT_BYTES:
                    yield segment()
                    before += sum(counts)
                    docs_in, counts, ends, frames, size = [], [], [], [], 0
        if frames:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    segments = ordered.mapInArrow(
        run,
        f"shard int, tokens_before long, dictionary string, doc_ids array<{kind}>, "
        "n_tokens array<long>, ends array<long>, data binary",
    )
    bounds = [F.element_at("doc_ids", 1).alias("first_doc"), F.element_at("doc_ids", -1).alias("last_doc")]
    segments.select("*", *bounds).write.parquet(f"{folder}/segments")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and ids."""
    segments = spark.read.parquet(f"{folder}/segments")
    data, digest = (spark.read.parquet(f"{folder}/dictionary").first()[c] for c in ("data", "hash"))
    shared = spark.sparkContext.broadcast(bytes(data))
    totals = segments.groupBy("shard").agg(
        F.max(F.col("tokens_before") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")
    )
    starts, total = {}, 0
    for shard, n in sorted(totals.collect()):  # one row for each task that wrote
        starts[shard] = total
        total += n
    names = ["doc_id", "start", "n_tokens", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(shared.value))
        for batch in batches:
            doc_type = batch["doc_ids"].type.value_type
            for row in batch.to_pylist():
                if row["dictionary"] != digest:
                    raise ValueError(f"segment needs dictionary {row['dictionary']}, found {digest}")
                counts, ends, packed = row["n_tokens"], row["ends"], row["data"]
                first = starts[row["shard"]] + row["tokens_before"]
                before = (np.cumsum(counts) - counts + first).tolist()
                ids = [decompressor.decompress(packed[a:b]) for a, b in zip([0, *ends], ends)]
                columns = zip((row["doc_ids"], before, counts, ids), (doc_type, pa.int64(), pa.int64(), pa.binary()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names)

    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    columns = segments.select("shard", "tokens_before", "dictionary", "doc_ids", "n_tokens", "ends", "data")
    return columns.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, from its own frame; None if there is no such document."""
    segments = spark.read.parquet(f"{folder}/segments").where(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc")))
    place = F.array_position("doc_ids", doc_id).cast("int")
    end = F.element_at("ends", place)
    start = F.coalesce(F.get("ends", place - 2), F.lit(0))
    frame = segments.where(place > 0).select(
        F.substring("data", (start + 1).cast("int"), (end - start).cast("int")).alias("frame")
    ).first()
    if frame is None:
        return None
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first()["data"])
    data = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress(bytes(frame[0]))
    return np.frombuffer(data, "<u4")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and lists what the files hold."""
    folder = work_folder(spark, "tokens")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_tokens(docs, folder, tokenizer_path("byte_bpe_50k.json"))
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
