from __future__ import annotations

from dataclasses import replace

import pytest

from asknown.operators.filings import restatement_history, stated_values
from asknown.operators.statements import build_company_history
from tests.comparison import assert_same_rows
from tests.examples import make_inputs

PERIOD_END_DATES = ["2023-03-31", "2023-06-30", "2023-09-30", "2023-12-31"]
FILING_DATES = ["2023-05-01", "2023-08-01", "2023-11-01", "2024-02-01"]
SHARES = ("CommonStockSharesOutstanding", 0)


@pytest.fixture
def latest(spark):
    def get_latest_record(filings, strict=False):
        history_df = build_company_history(
            make_inputs(spark, filings=filings).figures, strict
        )
        return history_df.where("next_filed_date IS NULL").first()

    return get_latest_record


def test_restatement_history_is_unchanged_by_splitting_skewed_filers(messy, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    stated_df = messy.per_filing(stated_values)
    filings_df = messy["filing_subs"]
    assert_same_rows(
        restatement_history(stated_df, filings_df, max_filings=40),
        restatement_history(stated_df, filings_df),
    )
