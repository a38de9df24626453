"""Incremental end-of-day update of an existing store, and backfill of new index members."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, lit

from asknown.frames import constant_frame
from asknown.functions.dates import month_label
from asknown.operators.bars import distinct_tickers
from asknown.operators.calendar import broadcast_daily
from asknown.operators.joins import broadcast_if_small
from asknown.plans.bootstrap import record_unpriced_members
from asknown.plans.deliveries import (
    LAST_RUN,
    LOADED_QUARTERS,
    MERGED_DAYS,
    consume_changed_months,
    find_changed_periods,
)
from asknown.plans.inputs import RawInputs
from asknown.plans.prices import upsert_prices
from asknown.plans.quarters import load_quarters, quarter_of
from asknown.storage.figures import refresh_figures
from asknown.storage.month_ends import read_month_ends
from asknown.storage.prices import PRICES, read_prices
from asknown.storage.scratch import materialize
from asknown.storage.store import DraftRelease, Store
from asknown.storage.tables import (
    read_membership,
    list_stored_quarters,
    write_membership,
)

log = logging.getLogger(__name__)


def daily_update(store: Store, inputs: RawInputs, run_date: date) -> None:
    """Upsert the stored tickers' bars, reload the open filing quarter and rebuild the membership.

    All three are published atomically in one release, so readers see the old store until the new
    one is complete. Late-arriving data is always picked up: the update processes every day whose
    raw bars, and every quarter whose submissions or numbers, differ from those already ingested.

    Raises ``EmptyDownloadError``, and publishes nothing, if stored splits or the stored facts of
    a quarter would be overwritten with empty data.
    """
    with store.update() as draft:
        _upsert_changed_bars(draft, inputs, run_date)
        load_quarters(draft, inputs, _get_quarters_to_load(draft, inputs, run_date))
        refresh_figures(draft)
        write_membership(draft, inputs.timeline)
        record_unpriced_members(draft)
        draft.marks[LAST_RUN] = str(run_date)


def backfill_members(store: Store, inputs: RawInputs, run_date: date) -> DataFrame:
    """Load the full price history of every past or present member that has no stored prices.

    Returns each member's ``status`` (``present``, ``backfilled`` or ``no_data``) with summary
    statistics of its stored bars. Members without data are retried on the next run.
    """
    with store.update() as draft:
        members = distinct_tickers(read_membership(draft))
        unpriced = materialize(
            members.join(read_month_ends(draft), "ticker", "left_anti")
        )
        bars = inputs.bars.join(broadcast_if_small(unpriced), "ticker", "left_semi")
        upsert_prices(draft, bars, inputs.splits, run_date, admit_new_tickers=True)
        record_unpriced_members(draft)

    bar_stats = (
        read_prices(store.open())
        .groupBy("ticker")
        .agg(
            expr("count(*) AS n_bars"),
            expr("count_if(price_gap_flag) AS n_gap_flags"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("sum(close_adj) AS sum_close_adj"),
        )
    )
    status_sql = (
        "nvl2(was_unpriced, nvl2(n_bars, 'backfilled', 'no_data'), 'present') AS status"
    )
    return (
        members.join(unpriced.withColumn("was_unpriced", lit(True)), "ticker", "left")
        .join(bar_stats, "ticker", "left")
        .selectExpr("ticker", status_sql, *bar_stats.columns[1:])
        .fillna(0, ["n_bars", "n_gap_flags"])
    )


def _upsert_changed_bars(
    draft: DraftRelease, inputs: RawInputs, run_date: date
) -> None:
    days = find_changed_periods(draft, MERGED_DAYS, inputs.day_fingerprints)
    dates = constant_frame(inputs.spark, zip(days), "day string").selectExpr(
        "date(day) AS date"
    )
    bars = inputs.bars
    if draft.partitions(PRICES):
        months = dates.agg(collect_set(month_label("date"))).first()[0]
        bars = consume_changed_months(draft, bars, months)
        draft.marks.setdefault(MERGED_DAYS, {}).update(inputs.day_fingerprints)
    upsert_prices(
        draft,
        bars.join(broadcast_daily(dates), "date", "left_semi"),
        inputs.splits,
        run_date,
    )


def _get_quarters_to_load(
    draft: DraftRelease, inputs: RawInputs, run_date: date
) -> list[str]:
    """Return the quarters open at any time since the last run, plus those whose data changed."""
    last_run = date.fromisoformat(draft.marks.get(LAST_RUN, str(run_date)))
    first = quarter_of(min(last_run, run_date))
    current = quarter_of(run_date)
    known = set(inputs.quarters) | (list_stored_quarters(draft) & {current})
    if current not in known:
        log.warning("there is no download of quarter %s yet", current)
    changed = find_changed_periods(
        draft, LOADED_QUARTERS, inputs.quarter_fingerprints(inputs.quarters)
    )
    return sorted(
        quarter
        for quarter in known
        if first <= quarter <= current or quarter in changed
    )
