"""Materialize ``month_ends`` alongside the prices, so lookups and merges read few price partitions.

The store records a digest of each month's source price folders. If a month's prices have since
changed, its rows are recomputed on read, which is slower but never returns stale data.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from itertools import groupby

from pyspark.sql import DataFrame

from asknown.operators.months import MonthlyPrices, month_ends
from asknown.storage.prices import (
    PRICES,
    apply_late_splits,
    read_price_periods,
    read_whole_months,
)
from asknown.storage.store import DraftRelease, TableLayout, Release

MONTH_ENDS = TableLayout("month_ends", "month", ("ticker",))

_SOURCES_KEY = "month_end_sources"


def refresh_month_ends(draft: DraftRelease) -> None:
    """Recompute and store the month-end rows for months whose prices are new or have changed."""
    source_digests = _compute_source_digests(draft)
    if stale_months := source_digests.keys() - _find_up_to_date_months(draft):
        draft.replace_partitions(
            MONTH_ENDS, month_ends(read_whole_months(draft, stale_months)), stale_months
        )
        draft.marks[_SOURCES_KEY] = source_digests


def read_month_ends(release: Release) -> DataFrame:
    """Return the ``month_ends`` rows for all stored prices."""
    fresh_months = _find_up_to_date_months(release)
    stale_months = _compute_source_digests(release).keys() - fresh_months
    if not fresh_months:
        return month_ends(read_whole_months(release, stale_months))
    stored_df = apply_late_splits(release, release.read(MONTH_ENDS.name, fresh_months))
    return (
        stored_df.unionByName(month_ends(read_whole_months(release, stale_months)))
        if stale_months
        else stored_df
    )


def read_monthly_prices(release: Release) -> MonthlyPrices:
    return MonthlyPrices(read_month_ends(release), partial(read_price_periods, release))


def _compute_source_digests(release: Release) -> dict[str, str]:
    """Compute a digest of each month's price folder paths."""
    partitions_by_month = groupby(
        sorted(release.partitions(PRICES)),
        lambda partition: partition[: len("2022-03")],
    )
    return {
        month: sha256(
            " ".join(release.folders(PRICES, partitions)).encode()
        ).hexdigest()[:16]
        for month, partitions in partitions_by_month
    }


def _find_up_to_date_months(release: Release) -> set[str]:
    recorded_digests = release.marks.get(_SOURCES_KEY, {})
    return {
        month
        for month, digest in _compute_source_digests(release).items()
        if recorded_digests.get(month) == digest
    }
