"""Materialize ``filing_figures`` alongside the facts, so lookups avoid scanning the largest table.

The store records the source fact folders for each quarter's figures. If a quarter's facts have
since changed, its figures are recomputed on read, which is slower but never returns stale data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from asknown.operators.facts import filter_dated_facts
from asknown.operators.filings import FILING_COLUMNS
from asknown.operators.statements import filing_figures
from asknown.storage.store import DraftRelease, TableLayout, Release
from asknown.storage.tables import FUNDAMENTALS, read_facts, list_stored_quarters

FIGURES = TableLayout("filing_figures", "quarter", ("cik", "filed_date"))

_SOURCES_KEY = "figure_sources"


def refresh_figures(draft: DraftRelease) -> None:
    """Recompute and store the figures for quarters whose facts are new or have changed."""
    if stale_quarters := _find_stale_quarters(draft):
        draft.replace_partitions(
            FIGURES, _derive_figures(draft, stale_quarters), stale_quarters
        )
        source_folders = {
            quarter: draft.folders(FUNDAMENTALS.name, [quarter])
            for quarter in stale_quarters
        }
        draft.marks.setdefault(_SOURCES_KEY, {}).update(source_folders)


def read_figures(release: Release) -> DataFrame:
    """Return the figures for every dated filing in the stored facts."""
    stale_quarters = _find_stale_quarters(release)
    fresh_quarters = list_stored_quarters(release) - stale_quarters
    if not fresh_quarters:
        return _derive_figures(release, stale_quarters)
    stored_df = release.read(FIGURES.name, fresh_quarters)
    return (
        stored_df.unionByName(_derive_figures(release, stale_quarters))
        if stale_quarters
        else stored_df
    )


def _find_stale_quarters(release: Release) -> set[str]:
    recorded_folders = release.marks.get(_SOURCES_KEY, {})
    fact_partitions = release.partitions(FUNDAMENTALS.name)
    return {
        quarter
        for quarter, folders in fact_partitions.items()
        if recorded_folders.get(quarter) != folders
    }


def _derive_figures(release: Release, quarters: set[str]) -> DataFrame:
    return filing_figures(
        filter_dated_facts(read_facts(release, quarters)),
        by=(*FILING_COLUMNS, "quarter"),
    )
