"""Packs documents, in their order, into training sequences of a fixed length.

Cuts may fall at document ends, sentence ends or, for text without either,
every few dozen tokens.  Dynamic programming chooses the cuts that minimise
padding plus a penalty for each cut inside a document.  As a sequence from cut
i to cut j pads ``length - (p[j] - p[i])`` tokens, the best i is the smallest
``cost[i] + p[i]`` among the cuts at most ``length`` tokens back, which a
monotone queue keeps at its head.

Each partition of the input is packed on its own, with no shuffle, as a stream
of blocks: the cuts of a block are settled but for its last sequence, whose
tokens move on to the next block.  So memory holds one block, whatever the
size of the table.  Null and empty texts are documents of one end token.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.encoding import TextEncoder, broadcast_tokenizer, tokenizer_path
from clicktide.worker import ship_by_value

ship_by_value(__name__)

LENGTH = 4096
END = 2
#: Cost of a cut inside a document, in tokens of padding.
SENTENCE_CUT, WORD_CUT = 8.0, 48.0
WORD_STEP = 64


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int, final: bool) -> list[int]:
    """The chosen places, ascending, from the start (0, not in ``places``) on.

    Gaps between neighbours in ``places`` are at most ``length``.  Unless
    ``final``, the last sequence may end at any place within the last
    ``length`` tokens; otherwise it ends at the last place.
    """
    at = [0, *places.tolist()]
    penalty = [0.0, *penalties.tolist()]
    cost, back = [0.0] * len(at), [0] * len(at)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        least, back[j] = queue[0]
        cost[j] = least + length - here + penalty[j]
        value = cost[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    j = len(at) - 1
    if not final:
        j = min((k for k in range(1, len(at)) if at[k] > at[-1] - length), key=lambda k: (cost[k], -k))
    cuts = []
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def _places(block: list[tuple], sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a block may be cut, and the penalty of each cut."""
    ids = np.concatenate([part for _, part, _, _ in block])
    penalty = np.full(len(ids) + 1, np.inf)
    penalty[WORD_STEP::WORD_STEP] = WORD_CUT
    penalty[1:][sentence_end[ids]] = SENTENCE_CUT
    penalty[np.cumsum([len(part) for _, part, _, _ in block])] = 0
    places = np.flatnonzero(penalty < np.inf)
    places = places[places > 0]
    return places, penalty[places]


def pack(
    docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END, block_sequences: int = 64
) -> DataFrame:
    """One row per piece of a document in a sequence.

    Returns doc_id, start (the document's ids before the piece), doc_tokens
    (with the end id), sequence_id, offset in the sequence, and ids
    (little-endian unsigned 32-bit).
    """
    if length < WORD_STEP:
        raise ValueError(f"length must be at least {WORD_STEP}")
    kind = docs.schema["doc_id"].dataType.simpleString()
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of_worker(tokenizer)
        sentence_end = encoder.ids_ending_in((".", "!", "?", "。"))
        sequence = TaskContext.get().partitionId() << 33
        end = np.array([end_id], "<u4").tobytes()
        block: list[tuple] = []  # doc_id, ids, ids before these, ids of the whole document
        doc_type = None

        def settle(final: bool) -> pa.RecordBatch:
            nonlocal block, sequence
            rows, at, k, used = [], 0, 0, 0
            for cut in best_cuts(*_places(block, sentence_end), length, final):
                offset = 0
                while at < cut:
                    doc, ids, before, total = block[k]
                    n = min(cut - at, len(ids) - used)
                    rows.append((doc, before + used, total, sequence, offset, ids[used : used + n].tobytes()))
                    at, offset, used = at + n, offset + n, used + n
                    if used == len(ids):
                        k, used = k + 1, 0
                sequence += 1
            rest = block[k:]
            if used:
                doc, ids, before, total = rest[0]
                rest[0] = (doc, ids[used:], before + used, total)
            block = rest
            types = [doc_type, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        held = 0
        for batch in batches:
            doc_type = batch["doc_id"].type
            for doc, data in zip(batch["doc_id"].to_pylist(), encoder.encode_column(batch["text"])):
                ids = np.frombuffer(data + end, "<u4")
                block.append((doc, ids, 0, len(ids)))
                held += len(ids)
                if held >= block_sequences * length:
                    yield settle(final=False)
                    held = sum(len(b[1]) for b in block)
        if block:
            yield settle(final=True)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def packed_pieces(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The pieces of ``pack`` with their length and checksum instead of their ids."""
    return pack(docs, tokenizer_file).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    return packed_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
