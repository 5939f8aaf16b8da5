"""Quality rules for documents, evaluated as a short-circuit cascade.

Each rule is a boolean column over the text.  ``order_rules`` measures every
rule's cost and the share of rows it rejects on a sample, and the cascade asks
the rule with the most rejections per second first; a document that fails one
rule is not shown to the next.  The order changes the cost only: a document is
kept when it passes every rule.

Nulls count as empty texts.  Empty texts have no words and are rejected.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = " \\t-\\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also inside lambda functions."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{WHITE}]+"), "")


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE}]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur at least twice in the text, the first time included.

    Windows are compared by a 64-bit hash.  Sorting (hash, position) pairs
    keeps texts of any length at n log n.
    """

    def covered(positions: Column) -> Column:
        reach = F.transform(
            positions,
            lambda p, i: F.least(F.coalesce(F.get(positions, i + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(reach, F.lit(0), lambda a, x: a + x)

    def repeats(pairs: Column) -> Column:
        def twin(pair: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(pairs, i - 1)["h"])
            return F.coalesce(before == pair["h"], F.lit(False)) | F.coalesce(
                F.get(pairs, i + 1)["h"] == pair["h"], F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(pairs, twin), lambda pair: pair["i"]))

    def among(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(_let(pairs, repeats), covered)
        )

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - (WINDOW_WORDS - 1))
        return F.when(F.size(w) <= WINDOW_WORDS, 0).otherwise(
            _let(F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, WINDOW_WORDS))), among)
        )

    return _let(words, windows)


#: What the rules look at: measures of a non-null text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_chars": lambda t, w: F.char_length(t),
    "n_words": lambda t, w: F.size(w),
    "word_chars": lambda t, w: F.char_length(F.array_join(w, "")),
    "n_symbols": lambda t, w: symbol_count(t),
    "n_upper": lambda t, w: F.regexp_count(t, F.lit("\\p{Lu}")),
    "n_dup_lines": lambda t, w: duplicate_lines(t),
    "n_lines": lambda t, w: F.size(F.split(t, "\n")),
    "n_repeat_words": lambda t, w: repeated_words(w),
}


@dataclass(frozen=True)
class Rule:
    """``rejects`` maps a text's measures, by name, to true for a text to drop."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)

STYLE_RULES = (
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("word_length", lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"])),
    Rule("upper_case", lambda m: 10 * m["n_upper"] > 4 * m["word_chars"]),
    Rule("duplicate_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
)


class _OfText(dict):
    """Measures of a text that are built when a rule asks for them, so a cascade computes no more than it needs."""

    def __init__(self, text: Column, words: Column, known: Mapping[str, Column] | None = None):
        super().__init__(known or {})
        self._text, self._words = text, words

    def __missing__(self, name: str) -> Column:
        return MEASURES[name](self._text, self._words).cast("long")


def order_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2_000, seed: int = 7
) -> list[Rule]:
    """``rules`` by falling rejections per second, measured on about ``sample_rows`` rows of the whole table.

    An empty table leaves the order as it is.
    """
    total = docs.count()
    if not total:
        return list(rules)
    share = min(1.0, sample_rows / total)
    words = words_of(F.coalesce("text", F.lit("")))
    sample = docs.select(F.coalesce("text", F.lit("")).alias("text"), words.alias("words")).sample(share, seed).persist()

    def run(rejects: Column) -> tuple[int, float]:
        """Rows rejected, and seconds: the shorter of two runs, as the first one also compiles."""
        seconds = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = sample.select(F.count_if(rejects)).first()[0]
            seconds.append(time.perf_counter() - began)
        return rejected, min(seconds)

    try:
        idle = run(F.col("text").isNull())[1]
        rate = {}
        for rule in rules:
            rejected, seconds = run(rule.rejects(_OfText(F.col("text"), F.col("words"))))
            rate[rule.name] = rejected / max(seconds - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -rate[rule.name])


def failed_rule(measures: Mapping[str, Column], rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects the text, null for a text to keep."""
    first, *rest = rules
    cascade = F.when(first.rejects(measures), F.lit(first.name))
    for rule in rest:
        cascade = cascade.when(rule.rejects(measures), F.lit(rule.name))
    return cascade


def keep_good(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The documents that pass every rule, all columns unchanged."""
    text, ordered = F.coalesce(docs["text"], F.lit("")), order_rules(docs, rules)
    return docs.where(_let(words_of(text), lambda words: failed_rule(_OfText(text, words), ordered)).isNull())


def judge(docs: DataFrame, rules: Sequence[Rule] = STYLE_RULES) -> DataFrame:
    """Per document the base measures, whether they fail, and the cascade's verdict.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and failed_rule (null when kept).
    """
    rules = order_rules(docs, rules)
    of_words = ("n_words", "word_chars", "n_repeat_words")
    text = F.coalesce("text", F.lit(""))
    counted = _let(words_of(text), lambda words: F.struct(*(MEASURES[m](text, words).cast("long").alias(m) for m in of_words)))
    measured = docs.select(
        "doc_id", text.alias("text"), counted.alias("w"), symbol_count(text).alias("n_symbols"), duplicate_lines(text).alias("n_dup_lines")
    )
    known = {m: F.col(f"w.{m}") for m in of_words} | {m: F.col(m).cast("long") for m in ("n_symbols", "n_dup_lines")}
    measures = _OfText(F.col("text"), words_of(F.col("text")), known)
    base = failed_rule(measures, BASE_RULES)
    reason = F.coalesce(base, failed_rule(measures, rules))
    reported = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select(
        "doc_id",
        *(measures[m].cast("long").alias(m) for m in reported),
        base.isNotNull().alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("failed_rule"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
