"""Small record jobs: color tags, persons and the two typed counter feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators import transforms
from clicktide.sources.tables import read_table

# Copies per exact color value; every other value is dropped.
COLOR_COPIES = {"white": 3, "blue": 2}


def replicate_by_value_of(df: DataFrame, copies: dict[str, int] = COLOR_COPIES) -> DataFrame:
    """Each tag repeated by its exact value's copy count: value."""
    return transforms.replicate_by_value(df, "value", copies)


def replicate_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return replicate_by_value_of(read_table(spark, data_dir, "color_tags"))


def filter_minors_of(df: DataFrame, max_age: int = 15) -> DataFrame:
    """Persons aged ``max_age`` or less, with ``{name} age : {age}``: name, age, line."""
    kept = transforms.keep_at_most(df, "age", max_age)
    return kept.select(
        "name",
        "age",
        F.concat(F.col("name"), F.lit(" age : "), F.col("age").cast("string")).alias("line"),
    )


def filter_minors(spark: SparkSession, data_dir: str, max_age: int = 15) -> DataFrame:
    return filter_minors_of(read_table(spark, data_dir, "persons"), max_age)


def typed_feed_merge_of(ints: DataFrame, longs: DataFrame) -> DataFrame:
    """``Integer: {v}`` per int reading and ``Long: {v}`` per long reading: value."""
    return transforms.merge_mapped(
        ints,
        F.concat(F.lit("Integer: "), F.col("value").cast("string")),
        longs,
        F.concat(F.lit("Long: "), F.col("value").cast("string")),
    )


def typed_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_feed_merge_of(
        read_table(spark, data_dir, "int_readings"), read_table(spark, data_dir, "long_readings")
    )


def sequence_scan(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Integers ``first..last``, both ends included: id."""
    return spark.range(first, last + 1)
