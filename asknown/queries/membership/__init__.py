"""Queries on index membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asknown.operators import membership
from asknown.operators.bars import latest_bars_for_calendar
from asknown.plans.documents import load_page_timelines
from asknown.plans.inputs import RawInputs
from asknown.quality import membership as audits
from asknown.queries import create_scratch_store
from asknown.sources import change_pages
from asknown.sources.constituents import (
    explode_member_lists,
    read_member_lists,
    write_member_lists,
)
from asknown.storage.scratch import create_scratch_folder
from asknown.storage.tables import read_membership, write_membership


def extract_change_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the index change table rows from each downloaded page."""
    return change_pages.extract_change_tables(
        RawInputs(spark, data_dir)["fetched_docs"]
    )


def membership_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store one membership timeline per downloaded page."""
    with create_scratch_store(spark).update() as draft:
        return load_page_timelines(draft, RawInputs(spark, data_dir)["fetched_docs"])


def scan_constituent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the constituent lists as CSV and read them back as one row per date and ticker."""
    path = f"{create_scratch_folder(spark)}/member_lists"
    write_member_lists(RawInputs(spark, data_dir)["member_lists"], path)
    return explode_member_lists(read_member_lists(spark, path))


def normalize_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log with parsed dates and normalized tickers."""
    return RawInputs(spark, data_dir).changes.drop("reason")


def membership_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the membership intervals to a scratch store and read them back."""
    store = create_scratch_store(spark)
    with store.update() as draft:
        write_membership(draft, RawInputs(spark, data_dir).timeline)
    return read_membership(store.open())


def membership_with_founders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build membership intervals, seeding members that predate the log from the earliest list."""
    inputs = RawInputs(spark, data_dir)
    return membership.timeline_with_initial_members(
        inputs.events, explode_member_lists(inputs["member_lists"])
    )


def ignored_index_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions and removals excluded from the timeline, with the reason for each."""
    return membership.find_ignored_events(RawInputs(spark, data_dir).events)


def constituents_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index members on each rebalance date."""
    inputs = RawInputs(spark, data_dir)
    members = membership.constituents_on(inputs.timeline, inputs.rebalance_dates)
    return members.select("as_of_date", "ticker", "entry_date")


def ever_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all past and present index tickers, for use as the price download list."""
    return membership.all_time_members(RawInputs(spark, data_dir).timeline)


def members_without_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past and present index members with no price history."""
    inputs = RawInputs(spark, data_dir)
    return audits.find_members_without_prices(inputs.timeline, inputs.clean_bars)


def membership_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the change log and the constituent lists."""
    inputs = RawInputs(spark, data_dir)
    return audits.reconcile_membership(
        inputs.timeline, explode_member_lists(inputs["member_lists"])
    )


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute index size, turnover and data coverage on each rebalance date."""
    inputs = RawInputs(spark, data_dir)
    bars = latest_bars_for_calendar(inputs.bars, inputs.rebalance_dates)
    tables = inputs.timeline, bars, inputs["ticker_map"], inputs.filings
    return audits.compute_universe_coverage(*tables, inputs.rebalance_dates)
