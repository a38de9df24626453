"""Build index membership intervals from a change log, and expand them into daily constituents.

An interval covers a day when ``entry_date <= day < exit_date``; a null exit date is open-ended.
Events are ordered by date and ``seq``, with a row's addition before its removal. A ticker is a
member after an addition and not after a removal, so the previous event alone determines the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from asknown.functions.dates import parse_event_date
from asknown.functions.text import clean_ticker
from asknown.operators.calendar import Calendar

# A ticker's events are sorted within runs, each covering one day and this many consecutive values
# of the unique ``seq``. This bounds the window partition size, and the per-ticker window only
# processes one summary row per run.
RUN_LENGTH = 1 << 16


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Parse ``date_text`` into ``date``, clean both ticker columns, and drop undated rows."""
    cleaned = changes.withColumns(
        {
            "date_text": parse_event_date("date_text"),
            "ticker_added": clean_ticker("ticker_added"),
            "ticker_removed": clean_ticker("ticker_removed"),
        }
    )
    return cleaned.withColumnRenamed("date_text", "date").where("date IS NOT NULL")


def index_events(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot each normalized change into one row per ticker, with ``action`` add or remove."""
    unpivot_expr = (
        "stack(2, 'add', ticker_added, 'remove', ticker_removed) AS (action, ticker)"
    )
    return changes.selectExpr(*by, "seq", "date", unpivot_expr).where(
        "ticker IS NOT NULL"
    )


def membership_timeline(
    events: DataFrame, by: Sequence[str] = (), run_length: int = RUN_LENGTH
) -> DataFrame:
    """Build membership intervals from ``index_events``, separately for each ``by`` group.

    Adding an existing member or removing a non-member has no effect. Intervals that open and
    close on the same day are kept, although they cover no dates.
    """
    runs = _summarize_runs(_order_within_runs(events, by, run_length), by)
    n_opened = "reopenings + int(starts_with_add AND NOT member_before)"
    # Only the last interval opened in a run can extend past it. The others are empty and may be
    # numerous, so repartition a ticker's runs before the explode to avoid skew.
    return (
        runs.selectExpr("*", f"{n_opened} AS n_opened")
        .where("n_opened > 0")
        .repartition(*by, "ticker", "date", "run")
        .selectExpr("*", "explode(sequence(1, n_opened)) AS spell_no")
        .selectExpr(
            *by,
            "ticker",
            "date AS entry_date",
            "if(spell_no = n_opened AND ends_with_add, next_removal, date) AS exit_date",
        )
    )


def find_ignored_events(events: DataFrame, run_length: int = RUN_LENGTH) -> DataFrame:
    """Return the no-op events, each with a ``reason``. They indicate gaps in the change log."""
    ordered_events = _order_within_runs(events, (), run_length)
    candidates = ordered_events.where("nvl(follows_add = is_add, true)")
    reason_expr = """CASE WHEN is_add THEN 'already_member'
                     WHEN added_in_run OR added_before THEN 'already_removed'
                     ELSE 'never_added' END AS reason"""
    return (
        candidates.join(_summarize_runs(ordered_events, ()), ["ticker", "date", "run"])
        .where("nvl(follows_add, member_before) = is_add")
        .selectExpr("seq", "action", "date", "ticker", reason_expr)
    )


def timeline_with_initial_members(
    events: DataFrame, constituents: DataFrame
) -> DataFrame:
    """Build the timeline including members that predate the change log, flagged as ``seeded``.

    Initial members are on the earliest constituent list and have no event on or before its date.
    Each gets a synthetic addition on that date, so that a later removal has an interval to close.
    """
    first_list = constituents.where(
        col("list_date") == constituents.agg(F.min("list_date")).scalar()
    )
    first_events = events.groupBy("ticker").agg(expr("min(date) AS first_event"))
    initial_members = (
        first_list.join(first_events, "ticker", "left")
        .where("first_event IS NULL OR first_event > list_date")
        .selectExpr("ticker", "list_date AS entry_date", "true AS seeded")
    )
    seed_events = initial_members.selectExpr(
        "0L AS seq", "entry_date AS date", "'add' AS action", "ticker"
    )
    intervals = membership_timeline(events.unionByName(seed_events))
    return intervals.join(initial_members, ["ticker", "entry_date"], "left").fillna(
        {"seeded": False}
    )


def constituents_on(timeline: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each member's interval per calendar ``as_of_date``, including those later removed."""
    return calendar.expand(timeline, "entry_date", "exit_date")


def all_time_members(timeline: DataFrame) -> DataFrame:
    """Return one row per ticker that was ever in the index, with a summary of its intervals."""
    return timeline.groupBy("ticker").agg(
        expr("count(*) AS n_spells"),
        expr("min(entry_date) AS first_entry_date"),
        expr("max(exit_date) AS last_exit_date"),
        expr("any(exit_date IS NULL) AS still_member"),
    )


def _order_within_runs(
    events: DataFrame, by: Sequence[str], run_length: int
) -> DataFrame:
    run_window = (
        f"PARTITION BY {', '.join([*by, 'ticker'])}, date, run ORDER BY seq, action"
    )
    return events.selectExpr(
        "*", f"seq DIV {run_length} AS run", "action = 'add' AS is_add"
    ).selectExpr(
        "*",
        f"lag(is_add) OVER ({run_window}) AS follows_add",
        f"lead(is_add) OVER ({run_window}) IS NULL AS is_last",
        f"max(is_add) OVER ({run_window} ROWS UNBOUNDED PRECEDING) AS added_in_run",
    )


def _summarize_runs(ordered_events: DataFrame, by: Sequence[str]) -> DataFrame:
    runs = ordered_events.groupBy(*by, "ticker", "date", "run").agg(
        expr("any(is_add AND follows_add IS NULL) AS starts_with_add"),
        expr("any(is_add AND is_last) AS ends_with_add"),
        expr("count_if(is_add AND NOT follows_add) AS reopenings"),
        expr("any(is_add) AS has_add"),
        expr("any(NOT is_add) AS has_removal"),
    )
    ticker_window = f"PARTITION BY {', '.join([*by, 'ticker'])} ORDER BY date, run"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return runs.selectExpr(
        "*",
        f"lag(ends_with_add, 1, false) OVER ({ticker_window}) AS member_before",
        f"max(has_add) OVER ({ticker_window} {preceding_frame}) AS added_before",
        f"lead(if(has_removal, date, NULL)) IGNORE NULLS OVER ({ticker_window}) AS next_removal",
    )
