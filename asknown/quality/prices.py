"""Audits of clean bars against the trading calendar and the split log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asknown.operators.asof import History, carry_forward
from asknown.operators.bars import BY_TICKER
from asknown.operators.calendar import Calendar
from asknown.operators.splits import aggregate_daily_splits

# A price move within 5% of one of these ratios suggests a split missing from the log.
COMMON_SPLIT_RATIOS = (2, 3, 4, 5, 10)

RATIO_TOLERANCE = 1e-6


def find_missing_sessions(bars: DataFrame) -> DataFrame:
    """Find ranges of missing sessions within each ticker's history: halts or data to backfill.

    A session is a day on which any ticker has a bar, so holidays are not reported as missing.
    """
    sessions = Calendar.of(bars, "date")
    annotated_bars = sessions.annotate(
        bars, "day_no", "previous_date", "next_date", on="date"
    )
    return annotated_bars.selectExpr(
        "ticker",
        f"lag(next_date) OVER ({BY_TICKER}) AS first_missing",
        "previous_date AS last_missing",
        f"day_no - lag(day_no) OVER ({BY_TICKER}) - 1L AS n_sessions",
    ).where("n_sessions > 0")


def reconcile_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Reconcile the split log (adjusts prices) with ``stock_splits`` (suppresses gap flags)."""
    bar_splits = bars.selectExpr(
        "ticker", "date", "nullif(stock_splits, 0) bar_ratio", "true has_bar"
    )
    logged_splits = aggregate_daily_splits(splits).withColumnRenamed(
        "split_ratio", "logged_ratio"
    )
    status_sql = f"""CASE
        WHEN has_bar IS NULL THEN 'no_bar'
        WHEN n_logged IS NULL THEN 'bar_only'
        WHEN bar_ratio IS NULL THEN 'log_only'
        WHEN abs(bar_ratio - logged_ratio) <= {RATIO_TOLERANCE} * logged_ratio THEN 'agree'
        ELSE 'differ' END AS status"""
    return (
        bar_splits.join(logged_splits, ["ticker", "date"], "full")
        .where("n_logged IS NOT NULL OR bar_ratio IS NOT NULL")
        .selectExpr(
            "ticker",
            "date",
            "nvl(n_logged, 0) AS n_logged",
            "logged_ratio",
            "bar_ratio",
            status_sql,
        )
    )


def classify_price_gaps(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Label each flagged price gap with its most likely ``cause``.

    In order of precedence: a ``logged_split`` since the previous bar, a ``spike`` that reverts to
    within 10% of the previous close on the next bar, the ``rebound`` from a spike, a
    ``missed_split``, or otherwise ``unexplained``.
    """
    window_sql = f"OVER ({BY_TICKER})"
    gaps = bars.selectExpr(
        "ticker",
        "date AS as_of_date",
        "close",
        "price_gap_flag",
        f"lag(date) {window_sql} AS previous_date",
        f"lag(close) {window_sql} AS previous_close",
        f"lead(close) {window_sql} / lag(close) {window_sql} AS across_this",
        f"if(lag(price_gap_flag) {window_sql}, close / lag(close, 2) {window_sql}, NULL) AS across_previous",
    ).where("price_gap_flag")
    gap_ratio = "greatest(close, previous_close) / least(close, previous_close)"
    matches_split_ratio = " OR ".join(
        f"{gap_ratio} / {n} BETWEEN 0.95D AND 1.05D" for n in COMMON_SPLIT_RATIOS
    )
    cause_sql = f"""CASE
        WHEN split.date > previous_date THEN 'logged_split'
        WHEN across_this BETWEEN 0.9D AND 1.1D THEN 'spike'
        WHEN across_previous BETWEEN 0.9D AND 1.1D THEN 'rebound'
        WHEN {matches_split_ratio} THEN 'missed_split'
        ELSE 'unexplained' END AS cause"""
    gaps_with_splits = carry_forward(
        gaps,
        "ticker",
        History("split", aggregate_daily_splits(splits), "date", ["date"]),
    )
    return gaps_with_splits.selectExpr(
        "ticker", "as_of_date AS date", "close", "previous_close", cause_sql
    )
