"""Test that approximate queries stay within their error bounds of the exact results."""

from __future__ import annotations

import math

import pytest

from asknown.queries import filings, research
from asknown.queries.definitions import load_sql_definitions
from tests.comparison import connect_duckdb


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_root, messy_dir) -> str:
    return str(messy_dir if request.param == "messy" else data_root / "sf0.01")


def query_exact_values(folder: str, definition_name: str, query: str) -> dict:
    """Query a SQL definition as the ``rows`` view and key the results by the first two columns."""
    with connect_duckdb(folder) as connection:
        connection.execute(
            f"CREATE VIEW rows AS {load_sql_definitions()[definition_name]}"
        )
        return {row[:2]: row[2:] for row in connection.sql(query).fetchall()}


def assert_near_quantile(
    estimate: float, values: list, quantile: float, slack: float
) -> None:
    ordered, n = sorted(values), len(values)
    min_rank = math.floor((quantile - slack) * n)
    max_rank = math.ceil((quantile + slack) * n) + 1
    assert (
        ordered[max(min_rank, 1) - 1] - 1e-9
        <= estimate
        <= ordered[min(max_rank, n) - 1] + 1e-9
    )


def test_tag_coverage(spark, folder):
    expected = query_exact_values(
        folder,
        "build_facts",
        """SELECT tag, coalesce(quarter, 'all'), count(*), count(DISTINCT adsh), count(DISTINCT cik)
           FROM rows GROUP BY tag, ROLLUP (quarter)""",
    )
    rows = filings.approx_tag_coverage(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        n_facts, *distinct_counts = expected[row[:2]]
        assert row.n_facts == n_facts
        assert [row.approx_filings, row.approx_companies] == pytest.approx(
            distinct_counts, 0.05, 2
        )


def test_filing_lag(spark, folder):
    expected = query_exact_values(
        folder,
        "distinct_filings",
        """SELECT form, year(filed_date), list(filed_date - period_date)
           FROM rows WHERE period_date IS NOT NULL GROUP BY ALL""",
    )
    rows = filings.approx_filing_lag(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        (lags,) = expected[row[:2]]
        assert (row.n_filings, row.max_lag) == (len(lags), max(lags))
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert_near_quantile(estimate, lags, quantile, slack=0.005)


def test_valuation_quantiles(spark, folder):
    expected = query_exact_values(
        folder,
        "full_universe_strict",
        """SELECT as_of_date, measure, list(value)
           FROM rows UNPIVOT (value FOR measure IN (pe_ratio, pb_ratio, market_cap))
           WHERE NOT is_delisted GROUP BY ALL""",
    )
    rows = research.approx_valuation_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        (values,) = expected[row[:2]]
        assert row.n_values == len(values)
        for estimate, quantile in [(row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)]:
            assert_near_quantile(estimate, values, quantile, slack=0.01)
