from __future__ import annotations

import pytest

from asknown import Lookup
from asknown.storage.scratch import materialize
from tests.comparison import assert_same_rows
from tests.examples import day

RUN_DATE = day("2024-12-31")


def collect_snapshots(lookup, make_df, *as_of_dates):
    requests_df = make_df(
        [("ASH", day(as_of)) for as_of in as_of_dates], "ticker string, as_of_date date"
    )
    return lookup.snapshots(requests_df).orderBy("as_of_date").collect()


@pytest.mark.parametrize("cut", ["2021-12-31", "2023-01-30"])
def test_strict_snapshots_do_not_depend_on_future_data(messy, cut):
    requests_df = messy["probes"].where(f"as_of_date <= DATE '{cut}'")
    assert_same_rows(
        messy.known_on(day(cut)).strict_lookup().snapshots(requests_df),
        messy.strict_lookup().snapshots(requests_df),
    )


@pytest.mark.parametrize("strict", [False, True])
def test_universe_from_stored_tables_matches_snapshots_from_raw_tables(messy, strict):
    tables = messy.prices(RUN_DATE), messy.facts, messy.timeline, messy["ticker_map"]
    stored_lookup = Lookup.of(*tables, splits=messy.splits, strict=strict)
    prepared_lookup = stored_lookup.prepared()
    raw_lookup = messy.lookup(RUN_DATE, strict).prepared()
    for dates, universe_name in [
        (day("2022-12-30"), "all"),
        (messy["rebalance_dates"], "sp500"),
    ]:
        universe_df = materialize(stored_lookup.universe(dates, universe_name))
        assert not universe_df.isEmpty()
        assert_same_rows(universe_df, prepared_lookup.universe(dates, universe_name))
        assert_same_rows(
            universe_df,
            raw_lookup.snapshots(universe_df.select("ticker", "as_of_date")),
        )
