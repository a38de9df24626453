from __future__ import annotations

import math

import pytest

from asknown import Calendar
from asknown.operators.bars import latest_bars_for_calendar
from asknown.operators.returns import forward_returns
from asknown.operators.splits import adjust_close, split_factors
from tests.comparison import assert_same_rows
from tests.examples import make_bar, collect_sorted, day, make_inputs


def test_price_gap_flag_uses_previous_valid_close(spark):
    closes = [80.0, 120.0, math.nan, -1.0, 181.0]
    bars = [
        make_bar("ASH", f"2023-05-0{n}", close) for n, close in enumerate(closes, 1)
    ]
    bars += [
        make_bar("ELM", "2023-05-01", 80.0, volume=0),
        make_bar("ELM", "2023-05-02", 20.0, None, 4.0),
    ]

    cleaned_df = make_inputs(spark, bars).clean_bars

    assert collect_sorted(
        cleaned_df, "ticker", "close", "price_gap_flag", "volume_zero"
    ) == [
        ("ASH", 80.0, False, False),
        ("ASH", 120.0, False, False),
        ("ASH", 181.0, True, False),
        ("ELM", 20.0, False, False),
        ("ELM", 80.0, False, True),
    ]


def test_deduplication_keeps_latest_valid_bar(spark):
    downloads = [(9.0, "2023-05-01"), (8.0, "2023-05-02"), (0.0, "2023-05-03")]
    bars = [
        make_bar("ASH", "2023-05-01", close, fetched=fetched)
        for close, fetched in downloads
    ]
    assert collect_sorted(make_inputs(spark, bars).clean_bars, "close") == [8.0]


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        ("2019-12-31", [60, 60, 60]),
        ("2022-05-31", [20, 60, 60]),
        ("2022-06-01", [4, 12, 60]),
    ],
)
def test_split_adjusts_earlier_bars_once_effective(spark, as_of, expected):
    inputs = make_inputs(
        spark,
        [
            make_bar("ASH", bar_date, 60.0)
            for bar_date in ("2019-01-02", "2020-03-02", "2022-06-01")
        ],
        [
            ("ASH", "2020-03-02", 3.0),
            ("ASH", "2022-06-01", 5.0),
            ("ELM", "2019-06-03", 2.0),
        ],
    )
    adjusted_df = adjust_close(inputs.clean_bars, inputs.splits, day(as_of))
    assert collect_sorted(adjusted_df, "close_adj") == expected


def test_same_day_splits_combine_into_one_factor(spark):
    splits = [
        ("ASH", "2020-03-02", 3.0),
        ("ASH", "2020-03-02", 3.0),
        ("ASH", "2022-06-01", 5.0),
    ]
    calendar = Calendar(spark, [day("2023-01-01")])
    factors_df = split_factors(make_inputs(spark, splits=splits).splits, calendar)
    assert collect_sorted(factors_df, "split_date", "factor") == [
        ("2020-03-02", 45.0),
        ("2022-06-01", 5.0),
    ]


def test_forward_returns_from_latest_bars_match_full_history(messy):
    calendar = messy.rebalance_dates
    assert_same_rows(
        forward_returns(
            latest_bars_for_calendar(messy.bars, calendar), messy.splits, calendar
        ),
        forward_returns(messy.clean_bars, messy.splits, calendar),
    )
