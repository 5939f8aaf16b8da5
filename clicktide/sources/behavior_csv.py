"""Parsing raw, headerless behaviour CSV lines by field position.

A line is ``user_id,item_id,category_id,behavior,epoch_seconds`` with
optional extra fields.  It is good when, split at every comma with trailing
empty fields dropped, it has at least five fields and the fifth is an
optional minus sign followed by ASCII digits that fit in 64 bits.  Nothing
is trimmed or unquoted: fields one to four are kept exactly as written.

Bad lines are never lost silently: ``parse_lines`` marks every line with a
``reason`` (null for good lines) and the callers split the marked lines into
records and a quarantine, or fail on the first bad line.  All of it is
column expressions, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.text import java_split

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"

# Largest magnitude of epoch seconds a Spark timestamp can hold.
_MAX_TS_SECONDS = 9_223_372_036_854


def _fields(line: Column) -> Column:
    return java_split(line, ",")


def parse_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add parsed fields, ``ts`` and ``reason`` to a DataFrame of raw lines.

    ``reason`` is ``too_few_fields``, ``bad_time`` or null for a good line.
    ``ts`` is null for bad lines (and for good lines whose seconds lie beyond
    the timestamp range).

    A good line's fifth field is non-empty, so dropping trailing empty fields
    never reaches it: splitting into at most six pieces (five fields and the
    rest) decides every good line.  The exact field count, which needs the
    trailing empties removed, is only computed to name the reason of a bad
    line.
    """
    line = F.col(line_col)
    p = F.split(line, ",", 6)
    fifth = F.get(p, 4)
    seconds = F.when(fifth.rlike(r"\A-?[0-9]+\z"), fifth.try_cast("long"))
    reason = (
        F.when(seconds.isNotNull(), F.lit(None).cast("string"))
        .when(F.size(_fields(line)) < 5, F.lit(TOO_FEW_FIELDS))
        .otherwise(F.lit(BAD_TIME))
    )
    with_parts = df.withColumn("_csv_parts", p)
    p = F.col("_csv_parts")
    ts = F.when(
        seconds.between(-_MAX_TS_SECONDS, _MAX_TS_SECONDS), F.timestamp_seconds(seconds)
    )
    return (
        with_parts.withColumn("user_id", F.get(p, 0))
        .withColumn("item_id", F.get(p, 1))
        .withColumn("category_id", F.get(p, 2))
        .withColumn("behavior", F.get(p, 3))
        .withColumn("epoch_seconds", seconds)
        .withColumn("ts", ts)
        .withColumn("reason", reason)
        .drop("_csv_parts")
    )


RECORD_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "category_id", "behavior", "ts"]


def good_records(df: DataFrame, on_bad: str = "skip") -> DataFrame:
    """Typed records of the good lines of a ``file_name, line_no, line`` DataFrame.

    ``on_bad="skip"`` drops bad lines (see ``rejects`` for the quarantine);
    ``on_bad="fail"`` raises an error at the first bad line instead.  The
    good-line test is one pattern and one cast on the fifth field, so the
    filter Spark pushes below the projection stays cheap.
    """
    if on_bad not in ("skip", "fail"):
        raise ValueError("on_bad must be 'skip' or 'fail'")
    p = F.split(F.col("line"), ",", 6)
    fields = df.select(
        "file_name",
        "line_no",
        F.get(p, 0).alias("user_id"),
        F.get(p, 1).alias("item_id"),
        F.get(p, 2).alias("category_id"),
        F.get(p, 3).alias("behavior"),
        F.get(p, 4).alias("_f5"),
        *(["line"] if on_bad == "fail" else []),
    )
    good = F.col("_f5").rlike(r"\A-?[0-9]+\z") & F.col("_f5").try_cast("long").isNotNull()
    if on_bad == "fail":
        fields = fields.where(
            F.when(
                ~F.coalesce(good, F.lit(False)),
                F.raise_error(
                    F.format_string(
                        "bad behaviour line %s:%s (%s)",
                        F.col("file_name"),
                        F.col("line_no"),
                        _reason(F.col("line"), F.col("_f5")),
                    )
                ),
            ).otherwise(F.lit(True))
        )
    else:
        fields = fields.where(good)
    seconds = F.col("_f5").try_cast("long")
    ts = F.when(seconds.between(-_MAX_TS_SECONDS, _MAX_TS_SECONDS), F.timestamp_seconds(seconds))
    return fields.select(
        "file_name", "line_no", "user_id", "item_id", "category_id", "behavior", ts.alias("ts")
    )


def _reason(line: Column, fifth: Column) -> Column:
    seconds = F.when(fifth.rlike(r"\A-?[0-9]+\z"), fifth.try_cast("long"))
    return (
        F.when(seconds.isNotNull(), F.lit(None).cast("string"))
        .when(F.size(_fields(line)) < 5, F.lit(TOO_FEW_FIELDS))
        .otherwise(F.lit(BAD_TIME))
    )


def rejects(df: DataFrame) -> DataFrame:
    """Quarantine rows of the bad lines: file_name, line_no, line, reason."""
    parsed = parse_lines(df)
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
