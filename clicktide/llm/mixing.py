"""Mixes sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but no more
than ``max_epochs`` times its own size.  What capped sources leave over goes to
the others by weight, until none is above its cap.  Only the common level of
all shares (words per unit of weight) passes through the driver.

A source whose share is 2.3 times its size has all documents twice.  The rest
of the share goes to its documents in a seeded random order, one further
repetition each, until it is used up; the document where that happens is
repeated in part.  So each source gets its share to the word, and the same rows
and seed give the same mix.

A document's size is its number of words between ASCII white space; null and
empty texts have size 0 and are never repeated.  A null source is a source of
its own, the last in order.  Sources without a weight, or with one that is null
or not above zero, get nothing.  Repeated rows are mixed one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.llm.joins import small_side
from clicktide.operators.rolling import Running, running
from clicktide.session import work_folder

#: Documents of a source are ordered by a 64-bit hash, in chunks of this many hash values (65,536 chunks).
_CHUNK = 1 << 48


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    folder = work_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def words_in(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_sizes(sizes: DataFrame) -> DataFrame:
    """source and source_size per source of ``sizes`` (source, size)."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """source and weight: ``weights`` over and over, along the sources by code point, null last.

    Sources are ranked within ranges and the ranges' sizes added up, so that no
    task sorts all of them.
    """
    order = [F.col("source").isNull(), F.col("source")]
    ranges = sources.select("source").distinct().repartitionByRange(*order)
    ranges = _written(ranges.select("source", F.spark_partition_id().alias("range")), "sources")
    before = ranges.groupBy("range").agg(F.count("*").alias("n")).select(
        "range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before")
    )
    nth = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    ranked = ranges.withColumn("nth", nth).join(F.broadcast(before), "range")
    turn = F.pmod(F.col("nth") + F.col("before"), F.lit(len(weights)))
    return ranked.select("source", F.get(F.lit([float(w) for w in weights]), turn.cast("int")).alias("weight"))


def targets(sources: DataFrame, max_epochs: float = 3.0, words: float | None = None) -> DataFrame:
    """``sources`` (source, source_size, weight) with target, the words each gives to a mix of ``words``.

    By default the mix is as large as all sources together.  Where the caps add
    up to less than ``words``, every source is at its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    if words is None:
        words = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        above = cap <= weight * F.lit(level)
        count, full, free = sources.agg(
            F.count_if(above), F.sum(F.when(above & (weight > 0), cap)), F.sum(F.when(~above, weight))
        ).first()
        if count == capped or not free:
            break
        capped, level = count, max(level, (words - (full or 0.0)) / free)
    return sources.withColumn("target", F.least(cap, weight * F.lit(level)))


def mix(
    docs: DataFrame,
    weights: DataFrame | tuple[float, ...],
    max_epochs: float = 3.0,
    words: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, size, source_size, target and taken.

    ``weights`` has the columns source and weight, or is a tuple of weights that
    repeats along the sorted sources.  ``taken`` counts the words that the mix
    takes from the document, repetitions included; ``repeated`` makes the texts.
    """
    sizes = _written(docs.select("doc_id", "source", words_in(F.col("text")).alias("size")), "document-sizes")
    sources = source_sizes(sizes)
    if not isinstance(weights, DataFrame):
        weights = repeating_weights(sources, weights)
    weights = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    share = targets(_written(sources, "source-weights"), max_epochs, words)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    share = share.select(F.col("source").alias("named"), "source_size", "target", whole.alias("whole"))
    share = share.withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))

    shuffled = sizes.withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size"))
    placed = running(shuffled, ["source"], "place", [Running("upto", F.col("size"), "sum")], chunk_rows=_CHUNK)
    mixed = placed.join(small_side(share), F.col("source").eqNullSafe(F.col("named")))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("upto") + F.col("size")))
    taken = (F.col("whole") * F.col("size") + part).cast("long")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def repeated(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of the mix: ``docs`` (unique doc_id), once per repetition, a last partial one cut to its first words."""
    plan = mixed.where("taken > 0").select(F.col("doc_id").alias("mixed_id"), F.col("size").alias("mixed_size"), "taken")
    last = F.ceil(F.col("taken") / F.col("mixed_size")).cast("int") - 1
    copies = plan.select("mixed_id", "mixed_size", "taken", F.explode(F.sequence(F.lit(0), last)).alias("copy"))
    length = F.least(F.col("mixed_size"), F.col("taken") - F.col("copy") * F.col("mixed_size"))
    copies = copies.select("mixed_id", "mixed_size", length.alias("mixed_words"))
    joined = docs.join(copies, docs["doc_id"] == F.col("mixed_id"))
    first = F.concat(F.lit("^[ \\t-\\r]*(?:[^ \\t-\\r]++[ \\t-\\r]*+){"), F.col("mixed_words"), F.lit("}"))
    text = F.when(F.col("mixed_words") == F.col("mixed_size"), docs["text"]).otherwise(
        F.regexp_substr(docs["text"], first)
    )
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed with the weights 1, 2 and 3 in turn, each source at most three times."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"), (1.0, 2.0, 3.0))
