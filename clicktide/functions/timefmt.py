"""Time expressions that do not depend on the session time zone.

Days and printed times are always UTC.  Both are computed from epoch
microseconds with plain arithmetic, so a session configured with another
zone gives the same text and the same day keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_text(ts) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss.f`` in UTC.

    The fraction of a second drops trailing zeros but keeps at least one
    digit: ``2026-03-02 01:00:00.0``, ``2026-03-02 01:00:00.25``.  Null stays
    null.
    """
    us = F.unix_micros(_col(ts))
    day = F.date_from_unix_date(F.floor(us / F.lit(_US_PER_DAY)).cast("int"))
    tod = F.pmod(us, F.lit(_US_PER_DAY))
    frac = F.regexp_replace(
        F.lpad(F.pmod(tod, F.lit(1_000_000)).cast("string"), 6, "0"), "0+$", ""
    )
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    text = F.format_string(
        "%s %02d:%02d:%02d.%s",
        day.cast("string"),
        F.floor(tod / F.lit(3_600_000_000)),
        F.pmod(F.floor(tod / F.lit(60_000_000)), F.lit(60)),
        F.pmod(F.floor(tod / F.lit(1_000_000)), F.lit(60)),
        frac,
    )
    return F.when(us.isNotNull(), text)


def utc_day(ts_ms) -> Column:
    """UTC calendar day of an epoch-millisecond column, as a date."""
    return F.date_from_unix_date(F.floor(_col(ts_ms) / F.lit(_MS_PER_DAY)).cast("int"))


def hour_bucket(ts_ms) -> Column:
    """UTC hour of an epoch-millisecond column, named ``yyyy-MM-dd--HH``."""
    ms = _col(ts_ms)
    return F.format_string(
        "%s--%02d",
        utc_day(ms).cast("string"),
        F.floor(F.pmod(ms, F.lit(_MS_PER_DAY)) / F.lit(3_600_000)),
    )
