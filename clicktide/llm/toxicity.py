"""Scores texts for toxicity with a learned, weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits inside words become the Latin letters they imitate.  The lexicon holds
beginnings of words (a whole word is its own beginning), weighted by how much
likelier they are in toxic than in other texts; Aho-Corasick finds all of them
in one pass over a text.  Hits inside exception phrases, word pairs that only
harmless texts use, do not count.  A text's total weight, alone and by length,
goes through a logistic curve to a score from 0 to 1.

Everything is learned from at most ``max_rows`` labelled rows.  Null labels are
left out, null texts count as empty, and without labelled rows of both kinds
every text scores the share of toxic rows, or 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.worker import ship_by_value

ship_by_value(__name__)

#: Cyrillic and Greek letters, and the Latin letters they look like.
LOOK_ALIKES = str.maketrans("авеіјкмнорѕстухԁɡαεικνορτυχ", "abeijkmhopsctyxdgaeiknoptux")
#: Digits and signs written for letters.
DIGITS = str.maketrans("013457@$", "oieastas")
_SIGNS = re.compile("[013457@$]")
#: Numbers with a unit or an ordinal ending are no disguised words.
_NUMBER = re.compile(r"\W*\d+(?:[^\W\d_]{1,3}\b)?\W*")
_BETWEEN_WORDS = re.compile(r"[\W_]+")

LEAST_PREFIX, LONGEST_PREFIX = 4, 16


def _undisguised(word: str) -> str:
    letters = sum(map(str.isalpha, word))
    return word if letters < 2 or _NUMBER.fullmatch(word) else word.translate(DIGITS)


def fold(text: str | None) -> str:
    """The folded words of a text, each with a space on both sides."""
    text = (text or "").lower().translate(LOOK_ALIKES)
    if _SIGNS.search(text):
        text = " ".join([_undisguised(w) if _SIGNS.search(w) else w for w in text.split()])
    return f" {_BETWEEN_WORDS.sub(' ', text).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """``terms``: weight of each beginning of a word; ``exceptions``: word pairs whose hits do not count.

    ``curve``: intercept and factors of the logistic curve over ``features``.
    """

    terms: dict[str, float]
    exceptions: frozenset[str]
    curve: tuple[float, float, float]


class Matcher:
    """Finds a lexicon's terms in folded texts."""

    def __init__(self, terms: dict[str, float], exceptions: frozenset[str]):
        self.exceptions = exceptions
        self.automaton = ahocorasick.Automaton()
        for term, weight in terms.items():
            self.automaton.add_word(f" {term}", (len(term), weight))
        if terms:
            self.automaton.make_automaton()

    def hits(self, folded: str) -> dict[int, float]:
        """The greatest weight at each word start, exceptions left out."""
        found: dict[int, float] = {}
        if not len(self.automaton):
            return found
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            found[start] = max(weight, found.get(start, weight))
        if self.exceptions:
            return {s: w for s, w in found.items() if self.exceptions.isdisjoint(word_pairs(folded, s))}
        return found


def word_pairs(folded: str, start: int) -> list[str]:
    """The word at ``start`` with the word before it and with the word after it."""
    end = folded.index(" ", start)
    before = folded.rfind(" ", 0, start - 1) + 1 if start > 1 else start
    after = folded.find(" ", end + 1)
    return [folded[before:end]] * (before < start) + [folded[start:after]] * (after > 0)


def features(weights: dict[int, float], folded: str) -> tuple[float, float]:
    """Total weight on a log scale, and per hundred words on a log scale."""
    total = sum(weights.values())
    return math.log1p(total), math.log1p(100 * total / max(1, folded.count(" ") - 1))


def _counted(rows: DataFrame, make, broadcast) -> DataFrame:
    """term, toxic and other: in how many toxic and other texts ``make(folded, value)`` yields each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = broadcast and Matcher(broadcast.value, frozenset())
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                counts[toxic].update(set(make(fold(text), value)))
        terms = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(terms, pa.string())]
        columns += [pa.array([counts[k][t] for t in terms], pa.int64()) for k in (1, 0)]
        yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "other"])

    counted = rows.mapInArrow(run, "term string, toxic long, other long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _terms(words: DataFrame, n_toxic: int, n_other: int, max_terms: int) -> dict[str, float]:
    """Beginnings of words that are surely likelier in toxic texts, without those that a shorter one covers."""
    lengths = F.sequence(F.least(F.length("term"), F.lit(LEAST_PREFIX)), F.least(F.length("term"), F.lit(LONGEST_PREFIX)))
    prefixes = words.select(F.explode(F.transform(lengths, lambda n: F.substring("term", F.lit(1), n))).alias("term"), "toxic", "other")
    share = n_toxic / (n_toxic + n_other)
    t, o = F.col("toxic"), F.col("other")
    surprise = t * F.log(t / ((t + o) * share)) + F.when(o > 0, o * F.log(o / ((t + o) * (1 - share)))).otherwise(0)
    weight = F.log((t + 0.5) / (n_toxic + 1)) - F.log((o + 0.5) / (n_other + 1))
    found = (
        prefixes.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.length("term") >= 3) & (t > 0))
        .select("term", weight.alias("weight"), surprise.alias("surprise"))
        .where("weight > 2 and surprise > 15")
        .orderBy(F.desc("surprise"), "term")
        .limit(max_terms)
    )
    terms: dict[str, float] = {}
    for term, w in sorted((r["term"], r["weight"]) for r in found.collect()):
        shorter = [terms[term[:n]] for n in range(3, len(term)) if term[:n] in terms]
        if not shorter or w > max(shorter) + 0.7:
            terms[term] = w
    return terms


def _fit(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    beta, ridge = np.zeros(x.shape[1]), np.diag([1e-3, 0.1, 0.1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 5_000) -> Lexicon:
    """A lexicon from at most ``max_rows`` rows of ``labels`` (doc_id, toxic) and their texts, equal texts once."""
    spark = docs.sparkSession
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]).select("text", "toxic").persist()
    try:
        sizes = dict(rows.groupBy("toxic").count().collect())
        n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
        if not n_toxic or not n_other:
            return Lexicon({}, frozenset(), (30.0 if n_toxic else -30.0, 0.0, 0.0))
        words = _counted(rows, lambda folded, _: folded.split(), None)
        terms = _terms(words, n_toxic, n_other, max_terms)
        shared = spark.sparkContext.broadcast(terms)
        pairs = _counted(rows, lambda folded, m: [p for s in m.hits(folded) for p in word_pairs(folded, s)], shared)
        harmless = pairs.where("toxic = 0 and other >= 3").orderBy(F.desc("other"), "term").limit(max_terms)
        exceptions = frozenset(r["term"] for r in harmless.collect())
        lexicon = Lexicon(terms, exceptions, (0.0, 0.0, 0.0))
        seen = np.array([tuple(r) for r in _measured(rows, lexicon, "toxic", "int").select("by_total", "by_length", "toxic").collect()])
    finally:
        rows.unpersist()
    return Lexicon(terms, exceptions, tuple(_fit(seen[:, :2], seen[:, 2]).tolist()))


def _measured(rows: DataFrame, lexicon: Lexicon, key: str, kind: str) -> DataFrame:
    """``key``, both features, the score and the number of hits of every row."""
    shared = rows.sparkSession.sparkContext.broadcast((lexicon.terms, lexicon.exceptions, lexicon.curve))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, exceptions, (start, by_total, by_length) = shared.value
        matcher = Matcher(terms, exceptions)
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                folded = fold(text)
                hits = matcher.hits(folded)
                x, y = features(hits, folded)
                z = max(-30.0, min(30.0, start + by_total * x + by_length * y))
                found.append((x, y, 1 / (1 + math.exp(-z)), len(hits)))
            columns = zip(zip(*found) if found else [[]] * 4, [pa.float64()] * 3 + [pa.int64()])
            arrays = [batch[key], *(pa.array(c, t) for c, t in columns)]
            yield pa.RecordBatch.from_arrays(arrays, [key, "by_total", "by_length", "score", "n_hits"])

    schema = f"{key} {kind}, by_total double, by_length double, score double, n_hits long"
    return rows.select(key, "text").mapInArrow(run, schema)


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, score and n_hits of every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _measured(docs, lexicon, "doc_id", kind).select("doc_id", "score", "n_hits")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score(docs, learn(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_hits"
    )
