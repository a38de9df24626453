"""Layouts, writers and readers for the stored tables other than prices."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from asknown.operators.facts import FACT_COLUMNS, FACT_SCHEMA
from asknown.storage.prices import read_prices
from asknown.storage.store import DraftRelease, TableLayout, Release

FUNDAMENTALS = TableLayout("fundamentals", "quarter", ("cik", "filed_date", "adsh"))
MEMBERSHIP = TableLayout("membership", sort_by=("ticker", "entry_date"))
CIK_MAP = TableLayout("cik_map", sort_by=("ticker",))
SPLITS = TableLayout("splits", sort_by=("ticker", "date"))
UNPRICED_MEMBERS = TableLayout("unpriced_members", sort_by=("ticker",))
REJECTED_DOWNLOADS = TableLayout("rejected_downloads")


class StoredTables(NamedTuple):
    """The four tables used by lookups."""

    prices: DataFrame
    fundamentals: DataFrame
    membership: DataFrame
    cik_map: DataFrame


def read_tables(release: Release) -> StoredTables:
    """Read all four tables from a release. Missing tables are returned as empty DataFrames."""
    return StoredTables(
        read_prices(release),
        read_facts(release),
        read_membership(release),
        read_cik_map(release),
    )


def write_facts(draft: DraftRelease, facts: DataFrame, rebalance: bool = True) -> None:
    """Overwrite only the quarter partitions present in ``facts``."""
    draft.replace_partitions(
        replace(FUNDAMENTALS, rebalance=rebalance), _with_folder(facts)
    )


def append_facts(draft: DraftRelease, facts: DataFrame) -> None:
    """Append facts to their quarter partitions without rewriting existing files."""
    draft.append(FUNDAMENTALS, _with_folder(facts))


def read_facts(
    release: Release,
    quarters: Iterable[str] | None = None,
    include_folder: bool = False,
) -> DataFrame:
    """Read the stored facts. ``include_folder`` adds each row's landing ``folder``, if any."""
    facts = release.read(
        FUNDAMENTALS.name, quarters, or_empty=f"folder string, {FACT_SCHEMA}"
    )
    return facts if include_folder else facts.drop("folder")


def list_stored_quarters(release: Release) -> set[str]:
    """Return the quarters that have facts in the store."""
    return set(release.partitions(FUNDAMENTALS.name))


def write_membership(draft: DraftRelease, timeline: DataFrame) -> None:
    """Overwrite the membership table with ``timeline``."""
    date_exprs = (f"date({name}) AS {name}" for name in ("entry_date", "exit_date"))
    draft.replace(MEMBERSHIP, timeline.selectExpr("ticker", *date_exprs))


def read_membership(release: Release) -> DataFrame:
    return release.read(
        MEMBERSHIP.name, or_empty="ticker string, entry_date date, exit_date date"
    )


def read_cik_map(release: Release) -> DataFrame:
    schema = "seq bigint, cik bigint, ticker string, title string"
    return release.read(CIK_MAP.name, or_empty=schema)


def read_splits(release: Release) -> DataFrame:
    """Read the split log. ``applied`` marks splits reflected in the stored ``close_adj``."""
    schema = "date date, split_ratio double, ticker string, applied boolean"
    return release.read(SPLITS.name, or_empty=schema)


def _with_folder(facts: DataFrame) -> DataFrame:
    folder_expr = "folder" if "folder" in facts.columns else "string(NULL) AS folder"
    return facts.selectExpr(folder_expr, *FACT_COLUMNS)
