"""Queries on the ticker-to-company (CIK) mapping."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from asknown.operators import identity, lookups
from asknown.plans.documents import load_company_lists
from asknown.plans.inputs import RawInputs
from asknown.queries import RUN_DATE, create_scratch_store
from asknown.sources.company_lists import filter_valid_listings, parse_company_entries


def load_cik_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the downloaded company lists, write them to a scratch store and read them back."""
    with create_scratch_store(spark).update() as draft:
        return load_company_lists(draft, RawInputs(spark, data_dir)["fetched_docs"])


def ticker_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ticker-to-company validity intervals from successive company list downloads."""
    return identity.ticker_identity_history(_load_listings(spark, data_dir))


def ticker_map_from_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ``ticker_map`` from the company lists, giving precedence to the latest download."""
    return identity.build_cik_map(_load_listings(spark, data_dir))


def resolve_cik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested ticker to its company's CIK."""
    inputs = RawInputs(spark, data_dir)
    resolved = identity.resolve_cik(inputs["probes"], inputs["ticker_map"])
    return resolved.select("probe_id", "ticker", "cik", "title", "n_companies")


def asof_cik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested ticker to a CIK using the latest company list before the request."""
    identity_history = identity.ticker_identity_history(_load_listings(spark, data_dir))
    return lookups.asof_cik(RawInputs(spark, data_dir)["probes"], identity_history)


def snapshots_dated_map(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return snapshots using the ticker-to-company mapping in effect on each request date."""
    inputs = RawInputs(spark, data_dir).without("ticker_map")
    identity_history = identity.ticker_identity_history(_load_listings(spark, data_dir))
    return (
        inputs.lookup(run_date)
        .with_dated_map(identity_history)
        .snapshots(inputs["probes"])
    )


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers and companies linked by share classes, renames and reused symbols."""
    return identity.identity_groups(RawInputs(spark, data_dir)["ticker_map"])


def match_unmapped_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match index members missing from the ticker map to companies by name."""
    inputs = RawInputs(spark, data_dir)
    tables = inputs.changes, inputs["ticker_map"], inputs["filing_subs"]
    return identity.match_unmapped_members(*tables)


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_listings(
        parse_company_entries(RawInputs(spark, data_dir)["fetched_docs"])
    )
