"""Boundary tests for price, index and return rules, with hand-computed expected results."""

from __future__ import annotations

import math

from asknown.operators.splits import restore_as_traded
from asknown.queries import lookups, membership, prices, research
from tests.examples import make_bar, collect_sorted, day, make_inputs, noon

ASSETS = {("Assets", 0): 1.0}


def make_daily_bars(ticker: str, *closes: float | None) -> list[tuple]:
    """Build one bar per closing price on consecutive days, starting on 2023-03-01."""
    return [
        make_bar(ticker, f"2023-03-{n:02}", close)
        for n, close in enumerate(closes, start=1)
    ]


def make_index_additions(*tickers: str) -> list[tuple]:
    return [("2020-01-02", ticker, None) for ticker in tickers]


def test_missing_sessions_are_grouped_by_consecutive_trading_days(answer):
    bars = [make_bar("ALL", f"2023-03-{n:02}", 1.0) for n in (1, 2, 3, 6, 7, 8, 9, 10)]
    bars += [
        make_bar("ASH", f"2023-03-{n:02}", 0.0 if n == 8 else 1.0) for n in (2, 7, 8, 9)
    ]
    assert answer(prices.missing_sessions, bars=bars) == [
        ("ASH", "2023-03-03", "2023-03-06", 2),
        ("ASH", "2023-03-08", "2023-03-08", 1),
    ]


def test_split_reconciliation_tolerance_is_one_part_per_million(answer):
    bar_ratios = {
        "AGREE": 4.000003,
        "BAR": 2.0,
        "DIFFER": 4.000005,
        "LOG": 0.0,
        "QUIET": 0.0,
    }
    actual = answer(
        prices.split_reconciliation,
        *"ticker n_logged logged_ratio status".split(),
        bars=[
            make_bar(ticker, "2023-03-01", 1.0, split=ratio)
            for ticker, ratio in bar_ratios.items()
        ],
        splits=[
            (ticker, "2023-03-01", 2.0) for ticker in ("AGREE", "DIFFER", "LOG", "NONE")
        ]
        * 2,
    )
    assert actual == [
        ("AGREE", 2, 4.0, "agree"),
        ("BAR", 0, None, "bar_only"),
        ("DIFFER", 2, 4.0, "differ"),
        ("LOG", 2, 4.0, "log_only"),
        ("NONE", 2, 4.0, "no_bar"),
    ]


def test_price_gap_is_spike_if_price_reverts_to_within_ten_percent(answer):
    next_closes = {"A": 90.0, "B": 110.0, "C": 89.0, "D": 111.0}
    bars = [
        row
        for ticker, close in next_closes.items()
        for row in make_daily_bars(ticker, 100.0, 700.0, close)
    ]
    bars += [
        *make_daily_bars("E", 100.0, 190.0),
        *make_daily_bars("F", 100.0, 189.0),
        *make_daily_bars("G", 100.0, 25.0),
    ]
    splits = [("G", "2023-03-02", 4.0), ("F", "2023-03-01", 2.0)]
    assert answer(
        prices.classify_price_gaps, "ticker", "cause", bars=bars, splits=splits
    ) == [
        *((ticker, cause) for ticker in "AB" for cause in ("rebound", "spike")),
        *((ticker, "unexplained") for ticker in "CCDD"),
        ("E", "missed_split"),
        ("F", "unexplained"),
        ("G", "logged_split"),
    ]


def test_restore_as_traded_reverses_only_splits_effective_by_fetch_date(spark, frame):
    adjusted_df = frame(
        [
            (
                "ASH",
                day("2023-03-01"),
                day("2023-03-02"),
                10.0,
                10.0,
                10.0,
                10.0,
                400.4,
            ),
            ("ASH", day("2023-03-02"), day("2023-03-05"), 10.0, 10.0, 10.0, 10.0, None),
        ],
        "ticker string, date date, fetched_on date, open double, high double, low double, "
        "close double, volume double",
    )
    split_rows = [("ASH", "2023-03-02", 4.0), ("ASH", "2023-03-06", 9.0)]
    splits_df = make_inputs(spark, splits=split_rows).splits
    assert collect_sorted(
        restore_as_traded(adjusted_df, splits_df),
        "date",
        "factor",
        "low",
        "close",
        "volume",
    ) == [
        ("2023-03-01", 4.0, 40.0, 40.0, 100.0),
        ("2023-03-02", 1.0, 10.0, 10.0, None),
    ]


MEMBERSHIP_INPUTS = {
    "changes": [
        ("2021-01-04", "ASH", "OAK"),
        ("2021-06-01", "ELM", "ASH"),
        ("2021-07-01", "FIR", "ELM"),
    ],
    "member_lists": [("2021-01-04", "ASH, elm,OAK"), ("2021-07-01", "ELM,YEW")],
}


def test_membership_includes_entry_date_and_excludes_exit_date(answer):
    probes = [
        ("ASH", as_of_date)
        for as_of_date in ("2021-01-03", "2021-01-04", "2021-05-31", "2021-06-01")
    ]
    actual = answer(
        lookups.was_member, **MEMBERSHIP_INPUTS, probes=[*probes, ("ash", "2021-05-31")]
    )
    assert actual == [(1, "ASH", "2021-01-04"), (2, "ASH", "2021-05-31")]


def test_initial_members_are_first_snapshot_tickers_not_yet_in_change_log(answer):
    assert answer(membership.membership_with_founders, **MEMBERSHIP_INPUTS) == [
        ("ASH", "2021-01-04", "2021-06-01", False),
        ("ELM", "2021-01-04", "2021-07-01", True),
        ("FIR", "2021-07-01", None, False),
    ]


def test_member_lists_are_reconciled_with_change_log_on_snapshot_dates(answer):
    assert answer(membership.membership_cross_check, **MEMBERSHIP_INPUTS) == [
        ("2021-01-04", "ELM", "list_only", True),
        ("2021-01-04", "OAK", "list_only", False),
        ("2021-07-01", "ELM", "list_only", True),
        ("2021-07-01", "FIR", "log_only", True),
        ("2021-07-01", "YEW", "list_only", False),
    ]


def test_splits_and_dividends_during_trading_halt_apply_to_next_bar(answer):
    actual = answer(
        research.total_return_series,
        *"date price_growth total_growth total_index".split(),
        bars=make_daily_bars("ASH", 100.0, None, None, None, None, 55.0, 44.0),
        splits=[("ASH", "2023-03-01", 9.0), ("ASH", "2023-03-03", 2.0)],
        raw_dividends=[
            ("ASH", noon(ex_date), 2.5)
            for ex_date in ("2023-03-02", "2023-03-06", "2023-03-08")
        ],
    )
    assert actual == [
        ("2023-03-01", None, None, 1.0),
        ("2023-03-06", 1.1, 1.2, 1.2),
        ("2023-03-07", 0.8, 0.8, 0.96),
    ]


def test_trailing_signals_use_exclusive_91_and_365_day_lookbacks(answer):
    closes = {
        "2022-12-30": 1.0,
        "2022-12-31": 5.0,
        "2023-01-01": 10.0,
        "2023-10-01": 30.0,
    }
    closes |= {"2023-10-02": 60.0, "2023-12-31": 30.0, "2024-01-01": 99.0}
    bars = [
        make_bar("ASH", bar_date, close, volume=2) for bar_date, close in closes.items()
    ]
    volatility = round(math.sqrt(2) * math.log(2), 9)
    actual = answer(research.trailing_signals, bars=bars, dates=["2023-12-31"])
    assert actual == [("2023-12-31", "ASH", 2, 6.0, volatility, 90.0)]
