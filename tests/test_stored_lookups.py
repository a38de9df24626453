"""Tests for lookup results and file pruning on a persisted store."""

from __future__ import annotations

import json
import re
from dataclasses import replace

import pytest

from asknown import build_store
from asknown.plans.prices import upsert_prices
from asknown.queries import identity, store
from tests.examples import day

RUN_DATE = day("2022-12-31")
ASKED = day("2022-08-26")
SHARES = ("CommonStockSharesOutstanding", 0)
REPORT = {("Assets", 0): 100.0, ("Revenues", 4): 40.0, SHARES: 10.0}
UPDATED_REPORT = dict.fromkeys(REPORT, 20.0)


def get_scanned_price_partitions(df) -> set[str]:
    return set(re.findall(r"/prices/[^/]+/date=([^/]+)", " ".join(df.inputFiles())))


def test_prepared_lookup_does_not_rescan_raw_bars(messy):
    snapshots_df = (
        messy.lookup(RUN_DATE).prepared().snapshots(messy["probes"], selective=True)
    )
    assert not any("raw_bars" in file for file in snapshots_df.inputFiles())


def company_list(doc_id: int, fetch_date: str, ticker: str, cik: int) -> tuple:
    company = {"cik_str": cik, "ticker": ticker, "title": fetch_date}
    return doc_id, "company_map", day(fetch_date), json.dumps({"0": company})


COMPANY_MAP_DOCS = [
    company_list(1, "2022-01-01", "ASH", 1),
    company_list(2, "2022-02-01", "ASH", 1),
    company_list(3, "2022-02-01", "ASH", 9),
    company_list(4, "2022-03-01", "ELM", 3),
    company_list(5, "2022-04-01", "ASH", 2),
]
LOOKUP_REQUESTS = [
    ("ASH", as_of) for as_of in ("2021-12-31", "2022-02-28", "2022-03-01", "2022-04-01")
]


def test_ticker_mapping_is_valid_until_changed_or_removed(answer):
    columns = "ticker", "valid_from", "valid_to", "cik", "title"
    assert answer(
        identity.ticker_identity_history, *columns, fetched_docs=COMPANY_MAP_DOCS
    ) == [
        ("ASH", "2022-01-01", "2022-03-01", 1, "2022-02-01"),
        ("ASH", "2022-04-01", None, 2, "2022-04-01"),
        ("ELM", "2022-03-01", "2022-04-01", 3, "2022-03-01"),
    ]
    resolved_ciks = answer(
        identity.asof_cik,
        "probe_id",
        "cik",
        fetched_docs=COMPANY_MAP_DOCS,
        probes=LOOKUP_REQUESTS,
    )
    assert resolved_ciks == [(0, None), (1, 1), (2, None), (3, 2)]
