"""Splitting text the way line-oriented log code splits it.

``java_split`` reproduces the classic ``String.split(sep)`` rule: every
occurrence of the separator splits, leading and inner empty fields are
kept, trailing empty fields are dropped, an empty string gives one empty
field and a string made only of separators gives none.  Spark's ``split``
keeps trailing empty fields, so the trailing run of separators is removed
first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(value, sep: str) -> Column:
    """Split ``value`` at every single-character ``sep``; trailing empties dropped."""
    v = _col(value)
    esc = re.escape(sep)
    stripped = F.regexp_replace(v, f"(?:{esc})+\\z", "")
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc))
    )


def split_tokens(value) -> Column:
    """Tokens of a text line split at U+0020 only (tabs stay inside tokens)."""
    return java_split(value, " ")
