"""Returns, signals, backtests and models on the rebalance dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from asknown.operators import returns
from asknown.operators.bars import latest_bars_for_calendar
from asknown.operators.calendar import Calendar
from asknown.operators.membership import constituents_on
from asknown.plans.inputs import RawInputs
from asknown.research import models, portfolios

END_OF_2023 = date(2023, 12, 31)


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tradable ticker's gross return from one rebalance date to the next."""
    return _compute_returns(RawInputs(spark, data_dir))


def total_return_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily gross return, split-adjusted and with dividends reinvested."""
    inputs = RawInputs(spark, data_dir)
    return returns.total_return_series(
        inputs.clean_bars, inputs.splits, inputs.dividends
    )


def trailing_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum, volatility and liquidity on each rebalance date."""
    return _compute_signals(RawInputs(spark, data_dir))


def filing_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns over one and five bars after each filing date."""
    inputs = RawInputs(spark, data_dir)
    tables = inputs.filings, inputs["ticker_map"], inputs.clean_bars, inputs.splits
    return returns.filing_event_returns(*tables)


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much using current index members overstates each period's return."""
    inputs = RawInputs(spark, data_dir)
    return portfolios.compute_survivorship_bias(
        _compute_returns(inputs), inputs.timeline, inputs.rebalance_dates
    )


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the index price level from point-in-time membership and market caps."""
    inputs = RawInputs(spark, data_dir)
    calendar = inputs.rebalance_dates
    return portfolios.compute_cap_weighted_index(
        *_build_universe_and_returns(inputs, calendar), calendar
    )


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute index members' market-cap weights, capped at three times the equal weight."""
    inputs = RawInputs(spark, data_dir).without("raw_splits")
    return portfolios.compute_capped_index_weights(_build_index_universe(inputs))


def value_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-period gross return of each price-to-book quintile of the index."""
    inputs = RawInputs(spark, data_dir)
    return portfolios.compute_value_quintile_returns(
        *_build_universe_and_returns(inputs, inputs.rebalance_dates)
    )


def low_pe_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings and portfolio value from buying the lowest-P/E members every January."""
    inputs = RawInputs(spark, data_dir)
    trade_dates = portfolios.get_january_trade_dates(inputs.rebalance_dates)
    return portfolios.run_low_pe_backtest(
        *_build_universe_and_returns(inputs, trade_dates)
    )


def approx_valuation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide P/E, price-to-book and market cap quantiles on each rebalance date."""
    inputs = RawInputs(spark, data_dir).without("raw_splits", "index_changes")
    universe = inputs.strict_lookup().universe(inputs.rebalance_dates, "all")
    return portfolios.approx_valuation_quantiles(universe)


def return_forecast(
    spark: SparkSession, data_dir: str, split: date = END_OF_2023
) -> DataFrame:
    """Predict next-period gross returns from ``split`` onward, training on earlier periods."""
    inputs = RawInputs(spark, data_dir)
    universe = inputs.strict_lookup().universe(inputs.rebalance_dates, "all")
    return models.forecast_returns(
        _compute_returns(inputs), universe, _compute_signals(inputs), split
    ).predictions


def index_exit_risk(
    spark: SparkSession,
    data_dir: str,
    train_through: date = date(2021, 12, 31),
    test_through: date = END_OF_2023,
) -> DataFrame:
    """Predict each member's probability of index exit within a year, on later holdout dates."""
    inputs = RawInputs(spark, data_dir)
    calendar = inputs.rebalance_dates.through(test_through)
    tables = (
        constituents_on(inputs.timeline, calendar),
        _build_index_universe(inputs, calendar),
        _compute_signals(inputs, calendar),
    )
    return models.forecast_exits(*tables, train_through, test_through).predictions


def peer_clusters(
    spark: SparkSession, data_dir: str, day: date = END_OF_2023
) -> DataFrame:
    """Cluster companies into eight groups by size, profitability and leverage as of ``day``."""
    inputs = RawInputs(spark, data_dir).without("raw_splits", "index_changes")
    return models.cluster_peers(inputs.strict_lookup().universe(day, "all"))


def _build_index_universe(
    inputs: RawInputs, calendar: Calendar | None = None
) -> DataFrame:
    return inputs.strict_lookup().universe(calendar or inputs.rebalance_dates)


def _compute_returns(inputs: RawInputs, calendar: Calendar | None = None) -> DataFrame:
    calendar = calendar or inputs.rebalance_dates
    return returns.forward_returns(
        latest_bars_for_calendar(inputs.bars, calendar), inputs.splits, calendar
    )


def _build_universe_and_returns(
    inputs: RawInputs, calendar: Calendar
) -> tuple[DataFrame, DataFrame]:
    closing_inputs = inputs.closing_on(calendar)
    return _build_index_universe(closing_inputs, calendar), _compute_returns(
        closing_inputs, calendar
    )


def _compute_signals(inputs: RawInputs, calendar: Calendar | None = None) -> DataFrame:
    calendar = calendar or inputs.rebalance_dates
    return returns.trailing_signals(inputs.clean_bars, inputs.splits, calendar)
