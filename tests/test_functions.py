from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest

from asknown.functions import dates, numbers, text, valuation


@pytest.fixture
def check(frame):
    def assert_outputs(function, data_type: str, expected: dict) -> None:
        input_df = frame([(value,) for value in expected], f"x {data_type}")
        results = [row[0] for row in input_df.select(function("x")).collect()]
        assert dict(zip(expected, results)) == expected

    return assert_outputs


def test_yyyymmdd_requires_valid_eight_digit_date(check):
    invalid = [None, 0, 240229, 20230229, 20231301, 20230100, -20230101, 2**62]
    valid = {20240229: date(2024, 2, 29), 99991231: date.max}
    check(dates.yyyymmdd_to_date, "bigint", valid | dict.fromkeys(invalid))


def test_parse_event_date_accepts_only_iso_and_long_formats(check):
    valid = ["2022-03-05", "March 5, 2022", "\xa0mARCH 05, 2022\t"]
    invalid = [
        "Mar 5, 2022",
        "March  5, 2022",
        "2022-03-05[1]",
        "2022-3-5",
        "June 31, 2022",
        "",
    ]
    expected = dict.fromkeys(valid, date(2022, 3, 5)) | dict.fromkeys(
        [*invalid, "0000-01-01"]
    )
    check(dates.parse_event_date, "string", expected)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_exchange_date_handles_dst_in_any_session_time_zone(check, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    expected = {
        datetime(2024, 1, 10, 4, 30, tzinfo=UTC): date(2024, 1, 9),
        datetime(2024, 7, 10, 4, 30, tzinfo=UTC): date(2024, 7, 10),
        datetime(1965, 1, 5, 17, 0, tzinfo=UTC): date(1965, 1, 5),
        None: None,
    }
    check(dates.exchange_date, "timestamp", expected)


def test_clean_ticker_strips_markup_and_null_markers(check):
    cleaned = {
        "bcd.b |": "BCD.B",
        "\xa0XY-A[2]": "XY-A",
        "NANO": "NANO",
        "none.a": "NONE.A",
    }
    missing = [None, "", " n/a ", "NaN", "None", "<NA>", "—", "-", "123"]
    check(text.clean_ticker, "string", cleaned | dict.fromkeys(missing))


def test_company_name_key_keeps_accents_and_strips_punctuation_and_legal_suffixes(
    check,
):
    expected = {
        "Ash & Ash Holdings, Inc.": "ASH ASH",
        "éclair-3": "ÉCLAIR 3",
        "Co., Ltd": None,
    }
    check(text.company_name_key, "string", expected)


def test_numeric_strings_are_parsed_strictly(check):
    invalid_integers = dict.fromkeys(["1.0", "1e2", "9" * 19, "٣", "\t1", ""])
    check(numbers.parse_integer, "string", {" +07 ": 7, "-3": -3} | invalid_integers)
    invalid_decimals = dict.fromkeys(["1,204", "NaN", "inf", "1e999", "1d", "."])
    check(
        numbers.parse_decimal,
        "string",
        {".5": 0.5, " -1.E3": -1000.0} | invalid_decimals,
    )


def test_whole_part_truncates_toward_zero_and_returns_null_on_overflow(check):
    expected = {2.9: 2, -2.9: -2, -(2.0**63): -(2**63), 2.0**63: None, math.inf: None}
    check(numbers.whole_part, "double", expected)


def test_zero_is_treated_as_null_for_ratios_but_not_for_cash_flow(check):
    check(lambda eps: valuation.pe_ratio("12D", eps), "double", {0.0: None, -3.0: -4.0})
    check(
        lambda shares: valuation.market_cap("2D", shares), "bigint", {0: None, 5: 10.0}
    )
    fcf_by_capex = {-20.0: 60.0, 20.0: 60.0, 0.0: 80.0, None: None}
    check(lambda capex: valuation.free_cash_flow("80D", capex), "double", fcf_by_capex)
