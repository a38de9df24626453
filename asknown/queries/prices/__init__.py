"""Queries on bars, splits and dividends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from asknown.operators import bars, splits
from asknown.operators.asof import known_as_of
from asknown.plans.inputs import RawInputs
from asknown.plans.prices import compact_prices, rebuild_prices
from asknown.quality import prices as audits
from asknown.queries import RUN_DATE, create_scratch_store
from asknown.storage.prices import read_prices
from asknown.storage.store import Store

_BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume")
_FLAG_COLUMNS = ("volume_zero", "price_gap_flag")


def scan_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all downloaded bars, including invalid ones, with exchange-local dates."""
    return RawInputs(spark, data_dir).bars.select(
        *_BAR_COLUMNS, "dividends", "stock_splits"
    )


def scan_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid events from the split log."""
    return RawInputs(spark, data_dir).splits


def scan_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid events from the dividend log."""
    return RawInputs(spark, data_dir).dividends


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently downloaded valid bar per ticker and date, with quality flags."""
    return RawInputs(spark, data_dir).clean_bars.select(
        *_BAR_COLUMNS, "stock_splits", *_FLAG_COLUMNS
    )


def process_prices(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the price table partitioned by date and read it back."""
    return read_prices(_build_price_store(spark, data_dir, run_date).open())


def compact_price_store(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compact a date-partitioned price table and return row and file counts per month."""
    return compact_prices(_build_price_store(spark, data_dir, run_date))


def split_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative split factors as of each rebalance date."""
    inputs = RawInputs(spark, data_dir)
    return splits.split_factors(inputs.splits, inputs.rebalance_dates)


def adjust_close(
    spark: SparkSession, data_dir: str, day: date = date(2023, 12, 29)
) -> DataFrame:
    """Return each ticker's split-adjusted price history as of ``day``."""
    inputs = RawInputs(spark, data_dir)
    history = bars.clean_bars(known_as_of(inputs.bars, "date", day))
    return splits.adjust_close(history, inputs.splits, day).selectExpr(
        "ticker", "date", "close AS close_unadj", "factor", "close_adj"
    )


def latest_bar(
    spark: SparkSession, data_dir: str, day: date = date(2024, 6, 30)
) -> DataFrame:
    """Return the latest bar for each ticker as of ``day``."""
    return bars.latest_bar(RawInputs(spark, data_dir).bars, day).select(
        *_BAR_COLUMNS, *_FLAG_COLUMNS, "age_days"
    )


def price_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history date range for each priced or requested ticker."""
    inputs = RawInputs(spark, data_dir)
    return bars.price_date_range(inputs.clean_bars, also=inputs["probes"])


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days missing within each ticker's history."""
    return audits.find_missing_sessions(RawInputs(spark, data_dir).clean_bars)


def split_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each split between the split log and the bars."""
    inputs = RawInputs(spark, data_dir)
    return audits.reconcile_splits(inputs.clean_bars, inputs.splits)


def classify_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each flagged price gap by its most likely cause."""
    inputs = RawInputs(spark, data_dir)
    return audits.classify_price_gaps(inputs.clean_bars, inputs.splits)


def _build_price_store(spark: SparkSession, data_dir: str, run_date: date) -> Store:
    inputs = RawInputs(spark, data_dir)
    store = create_scratch_store(spark)
    with store.update() as draft:
        rebuild_prices(draft, inputs.bars, inputs.splits, run_date)
    return store
