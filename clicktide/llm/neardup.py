"""Groups near-duplicate documents with Order MinHash.

A text is a sequence of five-word shingles, each labelled with how many equal
ones came before it.  Each of ``TABLES`` hash functions picks the two smallest
labelled shingles and keeps them in text order, so two texts agree in a table
when they share those shingles in the same order.  Texts that agree lie next
to each other after a range sort, which splits large groups over many tasks,
and each is compared with its nearest followers there.  A banded alignment of
the shingles then verifies every candidate: aligned shingles over all shingles
of both texts must be ``SIMILARITY`` or more.  Groups are the connected
components of the verified links.

Where more texts agree than the nearest ones, all are compared with the few
that have the most links, as copies are often alike only through their
original.  Texts that agree and are still in different groups after that are
compared each with each, in blocks that are spread over tasks.  Blocks compare
signatures, then count common shingles, which no alignment can exceed, so texts
that merely share a template or a passage are told apart without becoming rows.

Exact copies are one node from the start.  Null texts and texts of white space
stand alone.  A text of under five words is one shingle.  Rows with a null
doc_id take part and never name a group that has another id.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.decontaminate import words
from clicktide.llm.joins import small_side
from clicktide.session import work_folder
from clicktide.worker import ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TABLES = 12
NEIGHBOURS = 4
#: Texts of a run of equal values that all others in it are compared with, and how often new ones are chosen.
PIVOTS = 4
PIVOT_ROUNDS = 2
#: Texts of a run that one task compares with as many others at a time, and the bytes of their shingles.
BLOCK = 2048
BLOCK_BYTES = 1 << 23
SIGNATURE = 64
#: Candidates whose signatures agree in a smaller share are not aligned: three standard errors below SIMILARITY.
SIGNATURE_SHARE = 0.65

_RANDOM = np.random.default_rng(20)
_WORD_FACTORS = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_TABLE_FACTORS = _RANDOM.integers(1, 1 << 63, TABLES, np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURE_FACTORS = _RANDOM.integers(1, 1 << 63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes) -> np.ndarray:
    """Hashes of the text's five-word shingles in order; a text without letters or digits is one shingle."""
    tokens = words(text) or [text]
    ids = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    n = max(1, len(ids) - SHINGLE_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(_WORD_FACTORS[: len(ids)]):
        total += ids[k : k + n] * factor
    return _mixed(total)


def _labelled(hashes: np.ndarray) -> np.ndarray:
    """Hashes that also tell apart the first, second, ... occurrence of a shingle."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.append(True, ranked[1:] != ranked[:-1])
    if first.all():
        return hashes
    at = np.arange(len(hashes))
    nth = np.empty(len(hashes), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return _mixed(hashes + nth * np.uint64(0x9E3779B97F4A7C15))


def sketch(hashes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The Order MinHash value of each table, and a signature to estimate the similarity with."""
    labelled = _labelled(hashes)
    low = np.full(SIGNATURE, np.iinfo(np.uint64).max)
    for i in range(0, len(labelled), 2048):
        low = np.minimum(low, np.multiply.outer(_SIGNATURE_FACTORS, labelled[i : i + 2048]).min(axis=1))
    pairs = np.zeros((TABLES, 2), np.int64)
    if len(labelled) > 1:
        for t, factor in enumerate(_TABLE_FACTORS):
            pairs[t] = np.sort(np.argpartition(labelled * factor, 1)[:2])
    first, second = labelled[pairs.T]
    values = _mixed(first * np.uint64(3) + second * np.uint64(5) + np.arange(TABLES, dtype=np.uint64))
    return values, (low >> np.uint64(56)).astype(np.uint8).tobytes()


def _aligned(a: list[int], b: list[int], band: int) -> int:
    """Most elements of ``a`` and ``b`` that align in order, each at most ``band`` places off.

    A row of the alignment is one integer whose zero bits mark where the
    longest alignment with a beginning of ``b`` grows, so a step over all
    columns is a few operations.  The row holds the columns of the band and is
    moved along every ``step`` elements; columns left behind never change.
    """
    places: dict[int, list[int]] = {}
    for j, x in enumerate(b):
        places.setdefault(x, []).append(j)
    columns = {}  # of repeated elements: bit j is set where b[j] is the element
    for x, at in places.items():
        if len(at) > 1:
            bits = np.zeros(len(b), np.uint8)
            bits[at] = 1
            columns[x] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    near = (1 << (2 * band + 1)) - 1
    found, low, high, row, step = 0, 0, 0, 0, 256
    for i, x in enumerate(a):
        if i % step == 0:
            passed = min(max(i - band - low, 0), high - low)
            found += passed - (row & ((1 << passed) - 1)).bit_count()
            row, low = row >> passed, low + passed
            reach = max(high, min(len(b), i + step + band))
            row |= ((1 << (reach - high)) - 1) << (high - low)
            high = reach
        at = places.get(x)
        if at is None:
            continue
        if len(at) == 1:
            match = 1 << (at[0] - low) if abs(i - at[0]) <= band else 0
        else:
            start = i - band - low
            match = (columns[x] >> low) & (near << start if start >= 0 else near >> -start)
        match &= row
        if match:
            row = ((row + match) | (row - match)) & ((1 << (high - low)) - 1)
    return found + high - low - row.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles aligned in order over all shingles of both; 0.0 where that is surely below ``least``."""
    total = len(a) + len(b)
    band = int(total * (1 - least) / (1 + least)) + 1  # more unaligned shingles than this fall below least
    if abs(len(a) - len(b)) > band:
        return 0.0
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    a, b, n = a[head:], b[head:], n - head
    differ = np.flatnonzero(a[len(a) - n :][::-1] != b[len(b) - n :][::-1])
    tail = int(differ[0]) if len(differ) else n
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    aligned = head + tail
    aligned += _aligned(a.tolist(), b.tolist(), band)
    return aligned / (total - aligned)


def _node(text: Column) -> Column:
    """Equal for equal texts; null for texts that stand alone."""
    return F.when(F.ltrim(text, F.lit(" \t\n\x0b\f\r")) != "", F.xxhash64(text))


def _sketches(docs: DataFrame) -> DataFrame:
    """One row per different text: node, values (one per table) and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sketch(shingles(text)) for text in batch["text"].to_pylist()]
            values = pa.array([v.astype(np.int64) for v, _ in found], pa.list_(pa.int64()))
            columns = [batch["node"], values, pa.array([s for _, s in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "values", "signature"])

    texts = docs.select(_node(F.col("text")).alias("node"), F.col("text").cast("binary").alias("text"))
    made = texts.where("node is not null").mapInArrow(run, "node long, values array<long>, signature binary")
    return made.dropDuplicates(["node"])


def _tables(sketches: DataFrame) -> DataFrame:
    """One row per text and table: value, next (the next table's value), node and signature."""
    return sketches.select(
        "node", "signature", F.posexplode("values").alias("t", "value"), F.col("values")
    ).select("value", F.get("values", (F.col("t") + 1) % TABLES).alias("next"), "node", "signature")


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SIGNATURE)


def _candidates(sketches: DataFrame) -> DataFrame:
    """Pairs of nodes (a < b) that lie close together in a table and have like signatures.

    Rows with ``run`` instead name a value whose texts were not all compared
    with each other: too many have it, or they may lie in two tasks.
    """

    def rows(a: np.ndarray, b: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
        columns = [np.concatenate([x, np.zeros(len(runs), np.int64)]) for x in (a, b)]
        is_run = np.arange(len(a) + len(runs)) >= len(a)
        run = pa.array(np.concatenate([np.zeros(len(a), np.int64), runs]), mask=~is_run)
        return pa.RecordBatch.from_arrays([*(pa.array(x, mask=is_run) for x in columns), run], ["a", "b", "run"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach, none = NEIGHBOURS + 1, np.empty(0, np.int64)
        values, nodes = none, none
        signatures = np.empty((0, SIGNATURE), np.uint8)
        for batch in batches:
            if not len(batch):
                continue
            at_edge = batch["value"].to_numpy()[:1] if not len(values) else none
            values = np.concatenate([values[-reach:], batch["value"].to_numpy()])
            nodes = np.concatenate([nodes[-reach:], batch["node"].to_numpy()])
            signatures = np.concatenate([signatures[-reach:], _signatures(batch["signature"])])
            pairs = []
            for k in range(1, NEIGHBOURS + 1):
                i = np.flatnonzero(values[k:] == values[:-k])
                like = (signatures[i] == signatures[i + k]).mean(axis=1) >= SIGNATURE_SHARE
                pairs.append(np.sort(np.stack([nodes[i[like]], nodes[i[like] + k]]), axis=0))
            a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
            long = values[reach:][values[reach:] == values[:-reach]]
            yield rows(a[a != b], b[a != b], np.unique(np.concatenate([at_edge, long])))
        yield rows(none, none, values[-1:])

    ordered = _tables(sketches).repartitionByRange("value", "next", "node").sortWithinPartitions("value", "next", "node")
    return ordered.mapInArrow(run, "a long, b long, run long").distinct()


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    folder = work_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _members(sketches: DataFrame, runs: DataFrame) -> DataFrame:
    """value, node, signature and values (of all tables) of the texts in ``runs``."""
    members = sketches.select(F.explode("values").alias("value"), "node", "signature", "values")
    return _written(members.join(runs, "value", "left_semi"), "runs")


def _unsettled(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of runs that hold several groups, with root (the group)."""
    rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = rooted.groupBy("value").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    return rooted.join(small_side(_written(several.select("value"), "several-groups")), "value")


def _pivot_pairs(docs: DataFrame, members: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs (a < b) of the members and the texts with the most links in their run, where groups differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            like = (_signatures(batch["signature"]) == _signatures(batch["other"])).mean(axis=1) >= SIGNATURE_SHARE
            yield batch.select(["a", "b"]).filter(pa.array(like))

    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    pivot = F.struct(F.coalesce("links", F.lit(0)).alias("links"), "node", "root", "signature")
    pivots = members.join(degrees, "node", "left").groupBy("value", F.pmod(F.xxhash64("node"), F.lit(PIVOTS)).alias("nth"))
    pivots = _written(pivots.agg(F.max(pivot).alias("pivot")).select("value", "pivot"), "pivots")
    both = members.join(small_side(pivots), "value").where("root != pivot.root")
    ends = [f("node", "pivot.node").alias(name) for f, name in ((F.least, "a"), (F.greatest, "b"))]
    pairs = both.select(*ends, "signature", F.col("pivot.signature").alias("other"))
    return pairs.mapInArrow(run, "a long, b long").distinct()


class _Side:
    """One block of a run: its texts' nodes, groups, signatures, table values and sorted shingles."""

    def __init__(self, texts: pa.StructArray):
        self.node, self.root = (texts.field(c).to_numpy() for c in ("node", "root"))
        self.signature = _signatures(texts.field("signature"))
        self.values = np.array(texts.field("values").to_pylist(), np.int64)
        shingle_bytes = texts.field("shingles").to_pylist()
        self.length = np.array([len(b) // 4 for b in shingle_bytes])
        self.start = np.cumsum(self.length) - self.length
        self.shingles = np.frombuffer(b"".join(shingle_bytes), np.uint32)

    def alike(self, k: int, other: _Side, near: np.ndarray) -> np.ndarray:
        """Those of the other side's texts ``near`` that share enough shingles with text ``k``."""
        own = self.shingles[self.start[k] : self.start[k] + self.length[k]]
        length = other.length[near]
        first = np.cumsum(length) - length
        theirs = other.shingles[np.repeat(other.start[near] - first, length) + np.arange(length.sum())]
        common = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        shared = np.add.reduceat(common, first, dtype=np.int64)
        return near[shared >= SIMILARITY * (len(own) + length - shared)]


def _block_pairs(docs: DataFrame, members: DataFrame, links: DataFrame) -> DataFrame:
    """All pairs (a < b) of members of a run that are in different groups and share enough shingles."""

    def sorted_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [np.sort((_labelled(shingles(t)) >> np.uint64(32)).astype(np.uint32)).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(made, pa.binary())], ["node", "shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, sides in zip(batch["value"].to_pylist(), batch["sides"]):
                left, right = _Side(sides[0].values), _Side(sides[-1].values)
                table = int(np.flatnonzero(left.values[0] == value)[0])
                equal = np.zeros((len(left.node), len(right.node)), np.uint8)
                for k in range(SIGNATURE):
                    equal += left.signature[:, k, None] == right.signature[None, :, k]
                low, high = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
                for k, node in enumerate(left.node):
                    wanted = (equal[k] >= SIGNATURE_SHARE * SIGNATURE) & (right.root != left.root[k])
                    if len(sides) == 1:
                        wanted[:k] = False
                    # Texts that agree in an earlier table as well are compared there.
                    near = np.flatnonzero(wanted)
                    near = near[~(right.values[near, :table] == left.values[k, :table]).any(axis=1)]
                    if len(near):
                        found = right.node[left.alike(k, right, near)]
                        low.append(np.minimum(found, node))
                        high.append(np.maximum(found, node))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (low, high)], ["a", "b"])

    long = _texts(docs, members.select("node").distinct()).mapInArrow(sorted_shingles, "node long, shingles binary")
    members = _written(members.join(long, "node"), "run-shingles")
    size = F.greatest(F.count("*") / BLOCK, F.sum(F.octet_length("shingles")) / BLOCK_BYTES)
    parts = _written(members.groupBy("value").agg(F.ceil(size).alias("parts")), "run-parts")
    members = members.join(small_side(parts), "value")
    block = F.pmod(F.xxhash64("node"), F.col("parts"))
    blocks = members.groupBy("value", "parts", block.alias("block")).agg(
        F.collect_list(F.struct("node", "root", "signature", "values", "shingles")).alias("side")
    )
    dealt = blocks.select("value", "block", "side", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    met = dealt.groupBy("value", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    sides = met.agg(F.collect_list("side").alias("sides")).select("value", "sides")
    return sides.mapInArrow(run, "a long, b long").distinct()


def _roots(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """node and root (the group) of the texts that agree in a table with a text that is alike, directly or through others."""
    found = _written(_candidates(sketches), "candidates")
    links = _written(_verified(docs, found.where("run is null").select("a", "b")), "verified")
    roots = components(links)
    runs = small_side(found.where("run is not null").select(F.col("run").alias("value")).distinct())
    members = _members(sketches, runs)
    rest, in_vain = None, None
    for find in (_pivot_pairs, _pivot_pairs, _block_pairs):
        if find is in_vain:
            continue
        rest = rest or _written(_unsettled(members, roots), "unsettled")
        new = _written(_verified(docs, _written(find(docs, rest, links), "candidates")), "verified")
        if new.isEmpty():
            in_vain = find
            continue
        links, rest = links.union(new), None
        roots = components(roots.select(F.col("root").alias("a"), F.col("node").alias("b")).union(new))
    return roots


def _texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and text (UTF-8) of the different texts among ``nodes``."""
    texts = docs.select(_node(F.col("text")).alias("node"), F.col("text").cast("binary").alias("text"))
    return texts.join(small_side(nodes), "node", "left_semi").dropDuplicates(["node"])


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose texts align well enough."""
    texts = _written(_texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()), "candidate-texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, left, keep = None, None, []
            for a, x, y in zip(*(batch[c].to_pylist() for c in ("a", "text_a", "text_b"))):
                if a != last:
                    last, left = a, shingles(x)
                keep.append(similarity(left, shingles(y)) >= SIMILARITY)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """node and root (the component's smallest node) for every node with a link.

    Alternates large-star and small-star steps until nothing moves; each step
    is written to the shared folder, so lineage stays short.
    """

    def written(edges: DataFrame) -> DataFrame:
        return _written(edges, "links")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = written(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.union(least.select("u", "m")).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, group_id (the group's smallest doc_id) and node (equal for equal texts)."""
    roots = _roots(docs, _written(_sketches(docs), "sketches"))
    rows = docs.select("doc_id", _node(F.col("text")).alias("node"))
    firsts = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    rooted = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("group_id"))
    named = rooted.join(groups, "root").select("node", "group_id")
    return rows.join(named, "node", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), "node")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: the smallest doc_id of each group stays.

    Rows with a null doc_id stay; so do rows that repeat the doc_id of one that stays.
    """
    gone = near_duplicates(docs).where("doc_id != group_id").select("doc_id").distinct()
    return docs.join(small_side(_written(gone, "near-duplicates")), "doc_id", "left_anti").select(docs.columns)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "group_id")
