"""Normalize the price provider's bars, splits and dividends and assign exchange dates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asknown.functions.dates import exchange_date
from asknown.functions.numbers import finite_or_null

_AMOUNT_COLUMNS = ("open", "high", "low", "close", "dividends", "stock_splits")


def normalize_bars(raw_bars: DataFrame) -> DataFrame:
    """Add the exchange ``date`` to each bar and replace NaN and infinite values with null."""
    amount_exprs = {name: finite_or_null(name) for name in _AMOUNT_COLUMNS}
    return raw_bars.withColumns({"date": exchange_date("ts"), **amount_exprs})


def normalize_splits(raw_splits: DataFrame) -> DataFrame:
    """Return ``date``, ``split_ratio`` and ``ticker`` for valid splits; 4.0 means 4-for-1."""
    return _normalize_corporate_actions(raw_splits, "split_ratio")


def normalize_dividends(raw_dividends: DataFrame) -> DataFrame:
    """Return ``date``, ``dividend_amount`` and ``ticker`` for valid cash dividends."""
    return _normalize_corporate_actions(raw_dividends, "dividend_amount")


def _normalize_corporate_actions(actions: DataFrame, amount_column: str) -> DataFrame:
    is_valid = f"ts IS NOT NULL AND {amount_column} > 0 AND {amount_column} < double('infinity')"
    return actions.where(is_valid).select(
        exchange_date("ts").alias("date"), amount_column, "ticker"
    )
