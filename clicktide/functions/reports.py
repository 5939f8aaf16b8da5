"""Text renderings of results, in the layouts the jobs print.

Lines are built with ``format_string``/``concat`` on the executors.  A
leaderboard gathers only the ranked rows of one window (at most n), never a
window's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.timefmt import ts_text

RULE = "=" * 25  # the line that opens and closes a leaderboard report


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_text(c) -> Column:
    """Column as text, with null printed as ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def click_line(user_name="user_name", url="url", ts_ms="ts_ms") -> Column:
    """``Event {user} url = {url} timestamp= {ms}``."""
    return F.concat(
        F.lit("Event "),
        null_text(user_name),
        F.lit(" url = "),
        null_text(url),
        F.lit(" timestamp= "),
        null_text(ts_ms),
    )


def visit_sentence(user_name="user_name", url="url") -> Column:
    """``{user} visited {url}``."""
    return F.concat(null_text(user_name), F.lit(" visited "), null_text(url))


def leaderboard(
    ranked: DataFrame,
    window_col: str,
    header: str,
    row_format: str,
    row_cols: list[str],
    rank_col: str = "rank",
) -> DataFrame:
    """One multi-line report per window from ranked rows.

    ``header`` is the text before the window end (``"time: "``);
    ``row_format`` is a ``format_string`` pattern applied to ``rank_col``
    followed by ``row_cols``.  The report is a rule line, the header line,
    one line per rank in order and a closing rule line, each ending with a
    line feed.  Columns: ``window_col``, report.
    """
    line = F.format_string(row_format, F.col(rank_col), *[F.col(c) for c in row_cols])
    per_window = ranked.groupBy(window_col).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank_col), line.alias("line")))).alias(
            "_rows"
        )
    )
    body = F.array_join(F.transform("_rows", lambda r: F.concat(r["line"], F.lit("\n"))), "")
    report = F.concat(
        F.lit(RULE + "\n" + header),
        ts_text(window_col),
        F.lit("\n"),
        body,
        F.lit(RULE + "\n"),
    )
    return per_window.select(window_col, report.alias("report"))


def hot_items_board(ranked: DataFrame) -> DataFrame:
    """Hot-items report: ``time: {end}`` then ``No. {r} : ItemId: {item} Count: {n}``."""
    return leaderboard(
        ranked,
        "window_end",
        "time: ",
        "No. %d : ItemId: %s Count: %d",
        ["item_id", "view_count"],
    )


def top_urls_board(ranked: DataFrame) -> DataFrame:
    """Top-URL report: ``Window End time: {end}`` then ``No. {r} Url: {url} ViewCount: {n} ``."""
    return leaderboard(
        ranked,
        "window_end",
        "Window End time: ",
        "No. %d Url: %s ViewCount: %d ",
        ["url", "view_count"],
    )
