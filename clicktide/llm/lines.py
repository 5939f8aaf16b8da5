"""Removes passages of several lines that other documents hold too.

A chunk is a run of lines whose bounds its own content sets: it starts at a
line and ends at the first line where it holds ``min_words`` words, or the
same backwards from its last line.  Text before a passage therefore never
shifts the chunks inside it, and every passage of at least ``min_words`` words
is covered by whole chunks.  Each chunk has a hash over its lines' hashes.
Chunks whose hash occurs in several documents are compared byte by byte with
the first of them (smallest doc_id, then position); the first one stays, equal
ones elsewhere go.

Lines without a word neither count nor separate.  Passages repeated inside one
document only, and shorter ones, stay.  A document that loses all its words is
dropped; null and empty texts stay as they are.  Rows that share a doc_id count
as one document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.joins import small_side
from clicktide.session import work_folder

MIN_WORDS = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also inside lambda functions."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _lines(text: Column) -> Column:
    """Lines with a word: hash and number of words (runs without white space)."""

    def line(x: Column) -> Column:
        return F.struct(F.xxhash64(x).alias("h"), F.regexp_count(x, F.lit("[^ \\t-\\r]+")).alias("w"))

    return F.filter(F.transform(F.split(text, "\n"), line), lambda s: s["w"] > 0)


def _line_texts(text: Column) -> Column:
    """The same lines: text and index among all lines."""
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(x.alias("t"), i.alias("i")))
    return F.filter(lines, lambda s: s["t"].rlike("[^ \\t-\\r]"))


def _chunk_codes(lines: Column, min_words: int) -> Column:
    """Each chunk once, as (first line * (min_words + 1) + number of lines)."""
    base = min_words + 1

    def n_lines(of: Column, k: Column) -> Column:
        """Lines from the k-th (from 0) on until ``min_words`` words are reached, or 0; each has one at least."""
        start = F.struct(F.lit(0).alias("w"), F.lit(0).alias("n"))
        ran = F.aggregate(
            F.slice(of, k + 1, min_words),
            start,
            lambda a, s: F.when(a["w"] >= min_words, a).otherwise(
                F.struct((a["w"] + s["w"]).alias("w"), (a["n"] + 1).alias("n"))
            ),
            lambda a: F.when(a["w"] >= min_words, a["n"]).otherwise(0),
        )
        return F.when(F.get(of, k)["w"] >= min_words, 1).otherwise(ran)

    def forward(x: Column) -> Column:
        return F.transform(x, lambda _, k: _let(n_lines(x, k), lambda n: F.when(n > 0, k.cast("long") * base + n)))

    def backward(x: Column) -> Column:
        return F.transform(
            x, lambda _, k: _let(n_lines(x, k), lambda n: F.when(n > 0, (F.size(x) - k - n).cast("long") * base + n))
        )

    return F.array_compact(F.array_distinct(F.concat(_let(lines, forward), _let(F.reverse(lines), backward))))


def _of_code(lines: Column, code: Column, min_words: int) -> Column:
    """The lines of a chunk."""
    base = min_words + 1
    return F.slice(lines, (F.floor(code / base) + 1).cast("int"), (code % base).cast("int"))


def _chunk_text(lines: Column, code: Column, min_words: int) -> Column:
    """The text of a chunk, from ``_line_texts``."""
    return F.array_join(F.transform(_of_code(lines, code, min_words), lambda s: s["t"]), "\n")


def repeated_chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document with chunks of an earlier one: doc_id and repeated (code and text of each chunk)."""
    text = docs.select("doc_id", "text").where(F.length("text") > 0)
    folder = work_folder(docs.sparkSession, "line-chunks")
    hashes = _let(
        _lines(F.col("text")),
        lambda x: F.transform(
            _chunk_codes(x, min_words),
            lambda c: F.struct(c.alias("code"), F.xxhash64(F.transform(_of_code(x, c, min_words), lambda s: s["h"])).alias("h")),
        ),
    )
    text.select("doc_id", F.inline(hashes)).write.parquet(folder)
    chunks = docs.sparkSession.read.parquet(folder)

    place = F.struct("doc_id", "code")
    shared = chunks.groupBy("h").agg(F.min(place).alias("first"), F.max("doc_id").alias("last"))
    shared = shared.where(~F.col("first.doc_id").eqNullSafe(F.col("last")) & F.col("last").isNotNull())
    firsts = shared.groupBy(F.col("first.doc_id").alias("first_doc")).agg(
        F.collect_list(F.struct("h", F.col("first.code").alias("code"))).alias("chunks")
    )
    firsts_folder = work_folder(docs.sparkSession, "first-chunks")
    firsts.write.parquet(firsts_folder)
    firsts = docs.sparkSession.read.parquet(firsts_folder)

    def texts(lines: Column) -> Column:
        return F.transform("chunks", lambda c: F.struct(c["h"].alias("h"), _chunk_text(lines, c["code"], min_words).alias("chunk")))

    is_first = F.col("first_doc").eqNullSafe(F.col("doc_id"))
    originals = (
        firsts.join(text.join(small_side(firsts.select("first_doc")), is_first, "left_semi"), is_first)
        .select("first_doc", F.inline(_let(_line_texts(F.col("text")), texts)))
    )
    return (
        chunks.join(originals, "h")
        .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("code", "chunk")).alias("repeated"))
    )


def remove_repeated(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without chunks that an earlier document holds.

    All other columns stay; n_chars follows the text where it exists.
    """
    repeated = repeated_chunks(docs, min_words).select(F.col("doc_id").alias("in_doc"), "repeated")
    text = F.col("doc.text")

    def cut(lines: Column) -> Column:
        equal = F.filter("repeated", lambda r: _chunk_text(lines, r["code"], min_words) == r["chunk"])
        gone = F.flatten(F.transform(equal, lambda r: F.transform(_of_code(lines, r["code"], min_words), lambda s: s["i"])))
        every = F.split(text, "\n")
        left = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), gone)
        return F.array_join(_let(every, lambda x: F.transform(left, lambda i: F.get(x, i))), "\n")

    joined = docs.select(F.struct("*").alias("doc")).join(
        repeated, F.col("doc.doc_id").eqNullSafe(F.col("in_doc")), "left"
    )
    cleaned = joined.select("doc", "repeated", F.when(F.col("repeated").isNull(), text).otherwise(_let(_line_texts(text), cut)).alias("left"))
    kept = cleaned.where(F.col("repeated").isNull() | F.col("left").rlike("[^ \\t-\\r]") | (F.coalesce(F.length(text), F.lit(0)) == 0))
    columns = {c: F.col(f"doc.`{c}`") for c in docs.columns} | {"text": F.col("left")}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("left").cast(docs.schema["n_chars"].dataType)
    return kept.select(*(c.alias(name) for name, c in columns.items()))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 50 words or more that an earlier document holds."""
    return remove_repeated(spark.read.parquet(f"{data_dir}/documents.parquet"))
