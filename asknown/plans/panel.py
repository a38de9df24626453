"""The daily panel: index member snapshots for every trading day, for daily-rebalance backtests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from asknown.functions.dates import month_label
from asknown.operators.calendar import Calendar
from asknown.operators.snapshots import Lookup
from asknown.storage.store import DraftRelease, TableLayout, Release

PANEL = TableLayout("daily_panel", "month", ("as_of_date", "ticker"))
PANEL_COLUMNS = (
    "as_of_date",
    "ticker",
    "close",
    "is_trading_day",
    "is_delisted",
    "latest_filing_adsh",
    "shares_outstanding",
    "revenue_ttm",
    "eps_basic_ttm",
    "stockholders_equity",
    "market_cap",
    "pe_ratio",
    "pb_ratio",
)


def write_daily_panel(draft: DraftRelease, lookup: Lookup) -> None:
    """Write a snapshot of every index member for each day on which any ticker traded."""
    if not lookup.strict:
        raise ValueError("a backtest panel must come from a strict lookup")
    panel = lookup.universe(Calendar.of(lookup.lapses, "session")).select(
        *PANEL_COLUMNS
    )
    draft.replace(PANEL, panel.withColumn("month", month_label("as_of_date")))


def read_daily_panel(
    release: Release, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read the panel from ``start`` through ``end``, pruning month partitions outside the range."""
    return release.read_days(PANEL.name, "as_of_date", start, end).select(
        *PANEL_COLUMNS
    )
