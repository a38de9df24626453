"""Queries on the store as a whole."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from asknown.operators.facts import DEFAULT_FORMS
from asknown.operators.filings import distinct_filings
from asknown.plans import bootstrap
from asknown.plans.inputs import RawInputs
from asknown.quality import summary
from asknown.queries import RUN_DATE, create_scratch_store
from asknown.storage.prices import replace_prices
from asknown.storage.store import Release
from asknown.storage.tables import CIK_MAP, write_facts, write_membership
from asknown.storage.views import StoreViews, open_lookup

# Many members may share a CIK, so facts are counted per company and date, then summed in descending
# date order from the query date. Each member joins to the running total at its own entry date.
ACTIVITY_SINCE_ENTRY_SQL = """
WITH members AS (
  SELECT ticker, entry_date, cik
  FROM membership
  LEFT JOIN (SELECT ticker, min_by(cik, seq) AS cik FROM cik_map GROUP BY ticker) USING (ticker)
  WHERE entry_date <= :day AND (exit_date IS NULL OR exit_date > :day)
), trading AS (
  SELECT ticker, count(*) AS n_bars, avg(volume) AS avg_volume
  FROM members JOIN prices USING (ticker)
  WHERE date >= entry_date AND date <= :day
  GROUP BY ticker
), company_days AS (
  SELECT cik, entry_date, 0 AS n FROM members
  UNION ALL
  SELECT cik, filed_date, 1 FROM fundamentals WHERE filed_date <= :day
), reporting AS (
  SELECT cik, entry_date, sum(sum(n)) OVER (PARTITION BY cik ORDER BY entry_date DESC) AS n_facts
  FROM company_days
  GROUP BY cik, entry_date
)
SELECT ticker, entry_date, nvl(n_bars, 0) AS n_bars, avg_volume, nvl(n_facts, 0) AS n_facts
FROM members LEFT JOIN trading USING (ticker) LEFT JOIN reporting USING (cik, entry_date)
"""


def build_store(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Bootstrap a store, then read back and summarize its four tables."""
    return summary.summarize_store(
        _build_and_open_store(RawInputs(spark, data_dir), run_date)
    )


def store_summary(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the expected counts for a store of all tickers, for validating a load."""
    inputs = RawInputs(spark, data_dir)
    prices = inputs.prices(run_date)
    filings = inputs.per_filing(distinct_filings, dated_only=False)
    return summary.summarize_tables(
        prices, filings, inputs.timeline, inputs["ticker_map"]
    )


def store_sql(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2023, 12, 29),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Query a store in SQL for trading and filing activity since entry for members on ``day``."""
    inputs = RawInputs(spark, data_dir)
    store = create_scratch_store(spark)
    with store.update() as draft:
        replace_prices(draft, inputs.prices(run_date), partition_by="month")
        write_facts(draft, inputs.facts)
        write_membership(draft, inputs.timeline)
        draft.replace(CIK_MAP, inputs["ticker_map"])
    return StoreViews(store).sql(ACTIVITY_SINCE_ENTRY_SQL, day=day)


def stored_snapshots(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a snapshot per request from a persisted store, allowing share counts from 8-Ks."""
    inputs = RawInputs(spark, data_dir, forms=(*DEFAULT_FORMS, "8-K"))
    return open_lookup(_build_and_open_store(inputs, run_date)).snapshots(
        inputs["probes"]
    )


def stored_universe_on_day(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2022, 8, 26),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the index members on ``day`` in each ``mode``, reading one month of stored prices."""
    release = _build_and_open_store(RawInputs(spark, data_dir), run_date)
    default_universe, strict_universe = (
        open_lookup(release, mode == "strict")
        .universe(day)
        .selectExpr(f"'{mode}' AS mode", "*")
        for mode in ("default", "strict")
    )
    return default_universe.unionByName(strict_universe)


def _build_and_open_store(inputs: RawInputs, run_date: date) -> Release:
    store = create_scratch_store(inputs.spark)
    bootstrap.build_store(store, inputs, run_date)
    return store.open()
