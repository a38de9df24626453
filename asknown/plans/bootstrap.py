"""Full build of a store from raw inputs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from asknown.operators.bars import distinct_tickers
from asknown.plans.deliveries import (
    LAST_RUN,
    MERGED_DAYS,
    MERGED_MONTHS,
    compute_month_fingerprints,
)
from asknown.plans.inputs import RawInputs
from asknown.plans.prices import rebuild_prices
from asknown.plans.quarters import isolate_failures, load_quarters
from asknown.quality.membership import find_members_without_prices
from asknown.reporting import log_findings
from asknown.storage.figures import refresh_figures
from asknown.storage.month_ends import read_month_ends
from asknown.storage.store import DraftRelease, Store
from asknown.storage.tables import (
    CIK_MAP,
    REJECTED_DOWNLOADS,
    UNPRICED_MEMBERS,
    read_membership,
    list_stored_quarters,
    write_membership,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildReport:
    """Load failures from a build: the error per failed quarter, and members without prices."""

    failed_quarters: dict[str, str]
    members_without_prices: DataFrame | None


def build_store(
    store: Store,
    inputs: RawInputs,
    run_date: date,
    *,
    first_quarter: str | None = None,
    last_quarter: str | None = None,
    max_tickers: int | None = None,
    skip_filings: bool = False,
    skip_prices: bool = False,
    partition_prices_by: str = "date",
    quarters_per_release: int = 20,
) -> BuildReport:
    """Build the fundamentals, membership, prices and CIK map, or resume an interrupted build.

    Quarters are published in batches as they finish, and those already stored are skipped, so a
    restart loses at most one batch. The other tables are published together at the end. Prices
    are kept for every ticker that was ever in the index; ``max_tickers`` limits a trial run to the
    first N tickers. An existing CIK map is not overwritten.

    Missing data is listed in full in the ``unpriced_members`` and ``rejected_downloads`` tables.
    """
    failures = {}
    if not skip_filings:
        quarters = [
            q
            for q in inputs.quarters
            if (first_quarter or q) <= q <= (last_quarter or q)
        ]
        failures = _load_quarters_in_batches(
            store, inputs, quarters, quarters_per_release
        )

    unpriced = None
    with store.update() as draft:
        refresh_figures(draft)
        write_membership(draft, inputs.timeline)
        if not skip_prices:
            members = distinct_tickers(read_membership(draft))
            if max_tickers is not None:
                log.warning(
                    "keeping %d tickers only: not a store to backtest on", max_tickers
                )
                members = members.orderBy("ticker").limit(max_tickers)
            bars, splits = inputs.bars, inputs.splits
            rebuild_prices(draft, bars, splits, run_date, members, partition_prices_by)
            draft.marks[MERGED_DAYS] = inputs.day_fingerprints
            draft.replace(MERGED_MONTHS, compute_month_fingerprints(bars))
            unpriced = record_unpriced_members(draft)
        if inputs.rejected is not None:
            draft.replace(REJECTED_DOWNLOADS, inputs.rejected)
        if not draft.has(CIK_MAP.name):
            draft.replace(CIK_MAP, inputs["ticker_map"])
        draft.marks.setdefault(LAST_RUN, str(run_date))
    return BuildReport(failures, unpriced)


def record_unpriced_members(draft: DraftRelease) -> DataFrame:
    """Write, log and return the past and present index members that have no stored prices."""
    unpriced = find_members_without_prices(
        read_membership(draft), read_month_ends(draft)
    )
    draft.replace(UNPRICED_MEMBERS, unpriced)
    stored = draft.read(UNPRICED_MEMBERS.name)
    log_findings(
        log, "past or present member(s) have no prices", stored.select("ticker")
    )
    return stored


def _load_quarters_in_batches(
    store: Store, inputs: RawInputs, quarters: Sequence[str], batch_size: int
) -> dict[str, str]:
    def load_batch(batch: Sequence[str]) -> None:
        with store.update() as draft:
            load_quarters(draft, inputs, batch)

    pending = sorted(set(quarters) - list_stored_quarters(store.open()))
    failures = {}
    for start in range(0, len(pending), batch_size):
        failures |= isolate_failures(pending[start : start + batch_size], load_batch)
    for quarter, reason in failures.items():
        log.error("could not load quarter %s: %s", quarter, reason)
    if failures and len(failures) == len(quarters):
        raise RuntimeError(f"every quarter failed to load: {', '.join(failures)}")
    return failures
