"""Point-in-time lookups for the requests in ``probes`` and the dates in ``rebalance_dates``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from asknown.operators import lookups
from asknown.plans import audit
from asknown.plans.inputs import RawInputs
from asknown.plans.panel import read_daily_panel, write_daily_panel
from asknown.queries import RUN_DATE, create_scratch_store


def snapshots(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return price, fundamentals, membership and valuation for each request."""
    inputs = RawInputs(spark, data_dir)
    return inputs.lookup(run_date).snapshots(inputs["probes"])


def snapshots_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots that use no data dated after the request date."""
    inputs = RawInputs(spark, data_dir)
    return inputs.strict_lookup().snapshots(inputs["probes"])


def index_universe(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return snapshots of index members on each rebalance date, including those later removed."""
    inputs = RawInputs(spark, data_dir)
    return inputs.lookup(run_date).universe(inputs["rebalance_dates"], "sp500")


def index_universe_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookahead-free snapshots of index members on each rebalance date, for backtesting."""
    inputs = RawInputs(spark, data_dir)
    return inputs.strict_lookup().universe(inputs["rebalance_dates"], "sp500")


def index_universe_on_day(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 6, 30),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return snapshots of index members on a single rebalance date."""
    return RawInputs(spark, data_dir).lookup(run_date).universe(day)


def full_universe(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return snapshots on each rebalance date for every ticker with a price at any time."""
    inputs = RawInputs(spark, data_dir)
    return inputs.lookup(run_date).universe(inputs["rebalance_dates"], "all")


def full_universe_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookahead-free snapshots of every ticker that had traded by each rebalance date."""
    inputs = RawInputs(spark, data_dir)
    return inputs.strict_lookup().universe(inputs["rebalance_dates"], "all")


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back lookahead-free index snapshots per trading day, partitioned by month."""
    store = create_scratch_store(spark)
    with store.update() as draft:
        write_daily_panel(draft, RawInputs(spark, data_dir).strict_lookup())
    return read_daily_panel(store.open())


def no_lookahead_audit(
    spark: SparkSession,
    data_dir: str,
    cut: date = date(2022, 12, 31),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Count the index snapshots up to ``cut`` that change when all later data is removed."""
    return audit.run_lookahead_audit(RawInputs(spark, data_dir), cut, run_date)


def asof_price(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the latest bar on or before each request date."""
    inputs = RawInputs(spark, data_dir)
    return lookups.asof_price(inputs["probes"], inputs.prices(run_date))


def delisting_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested ticker's delisting status, with and without lookahead."""
    inputs = RawInputs(spark, data_dir)
    return lookups.delisting_status(inputs["probes"], inputs.clean_bars)


def membership_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index membership status and membership interval for each request."""
    inputs = RawInputs(spark, data_dir)
    return lookups.asof_membership(inputs["probes"], inputs.timeline)


def was_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose ticker was in the index on the request date."""
    inputs = RawInputs(spark, data_dir)
    return lookups.filter_index_members(inputs["probes"], inputs.timeline)


def asof_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest filing that was public on each request date."""
    inputs = RawInputs(spark, data_dir)
    return lookups.asof_filing(inputs["probes"], inputs["ticker_map"], inputs.filings)


def asof_filing_at_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest filing that was public by market close on each request date."""
    inputs = RawInputs(spark, data_dir)
    return lookups.asof_filing_at_close(
        inputs["probes"], inputs["ticker_map"], inputs.filings
    )


def asof_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest filed share count as of each request date."""
    inputs = RawInputs(spark, data_dir)
    return lookups.asof_shares(inputs["probes"], inputs["ticker_map"], inputs.figures)


def split_adjusted_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market cap per request, adjusting the filed share count for subsequent splits."""
    inputs = RawInputs(spark, data_dir)
    tables = inputs.clean_bars, inputs.splits, inputs["ticker_map"], inputs.figures
    return lookups.split_adjusted_market_cap(inputs["probes"], *tables)
