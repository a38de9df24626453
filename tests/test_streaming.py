"""Test that streaming jobs match their batch equivalents after restarts and a replayed batch."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from asknown import Store
from asknown.operators.bars import latest_bar
from asknown.operators.facts import FACT_COLUMNS
from asknown.operators.statements import build_company_history
from asknown.storage.prices import PRICE_TYPES, read_prices
from asknown.storage.tables import read_facts, read_membership
from asknown.streaming import filings, membership, prices, requests
from asknown.streaming.batches import BucketedTable, read_raw_stream, run_available_now
from tests.comparison import assert_same_rows
from tests.examples import day

RUN_DATE = day("2024-12-31")


class FlakyStore(Store):
    """Store that fails once before publishing release 1 and once after publishing release 2."""

    failed_before = False

    def publish(self, draft):
        if not self.failed_before:
            self.failed_before = True
            raise ConnectionError("lost before publishing")
        super().publish(draft)
        if draft.number == 2:
            raise ConnectionError("lost after publishing")


@pytest.fixture
def store(spark, tmp_path):
    return FlakyStore(spark, str(tmp_path / "store"))


@pytest.fixture
def run(spark, messy, store, tmp_path: Path):
    def run_with_restarts(tables, job):
        for table in tables:
            for batch_df in messy[table].randomSplit([1.0] * 3, seed=8):
                batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / table))
        streams = [
            read_raw_stream(spark, str(tmp_path / table), table, max_files=1)
            for table in tables
        ]
        for failure_point in ("before", "after"):
            with pytest.raises(StreamingQueryException, match=f"lost {failure_point}"):
                run_available_now(job(*streams))
        run_available_now(job(*streams))
        assert store.open().number == 3
        return store.open()

    return run_with_restarts


def test_price_upserts(run, messy, store):
    release = run(
        ["raw_bars"],
        lambda bars_df: prices.stream_price_upserts(
            bars_df, store, messy.splits, RUN_DATE, "month"
        ),
    )
    assert_same_rows(read_prices(release), messy.prices(RUN_DATE).select(*PRICE_TYPES))


def test_latest_bars(run, messy, store):
    latest = run(
        ["raw_bars"], lambda bars_df: prices.stream_latest_bars(bars_df, store)
    )
    latest = latest.read("latest_bars")
    columns = ("ticker", "date", "close", "volume")
    expected_df = latest_bar(messy.bars, day("2030-01-01"))
    assert_same_rows(
        latest.dropna(subset="date").select(*columns), expected_df.select(*columns)
    )
    assert latest.agg(F.sum("n_received")).first()[0] == messy["raw_bars"].count()


def test_filing_facts(run, messy, store):
    release = run(
        ["filing_subs", "filing_nums"],
        lambda submissions_df, numbers_df: filings.stream_filing_facts(
            submissions_df, numbers_df, store
        ),
    )
    assert_same_rows(read_facts(release), messy.facts.select(*FACT_COLUMNS))
    unmatched_df = release.read("waiting_numbers")
    assert not unmatched_df.isEmpty()
    assert unmatched_df.join(messy["filing_subs"], ["adsh", "quarter"]).isEmpty()


def test_company_states(run, messy, store):
    release = run(
        ["filing_subs"],
        lambda submissions_df: filings.stream_company_states(
            submissions_df, messy["filing_nums"], store
        ),
    )
    current_df = build_company_history(messy.figures).where("next_filed_date IS NULL")
    assert_same_rows(
        release.read("company_states"), current_df.select(*filings.STATE_COLUMNS)
    )


def test_membership(run, messy, store):
    release = run(
        ["index_changes"],
        lambda changes_df: membership.stream_membership(changes_df, store),
    )
    assert_same_rows(read_membership(release), messy.timeline)


def test_snapshot_requests(run, messy, store):
    lookup = messy.lookup(RUN_DATE).prepared()
    release = run(
        ["probes"],
        lambda requests_df: requests.stream_snapshots(requests_df, lookup, store),
    )
    assert_same_rows(release.read("answers"), lookup.snapshots(messy["probes"]))


def test_single_key_merge_leaves_other_buckets_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path / "plain"))
    table = BucketedTable("states", "id")
    with store.update() as draft:
        table.merge(draft, spark.range(200).selectExpr("id", "'old' AS state"))
    folders_before = set(store.open().folders(table.name))

    with store.update() as draft:
        batch_df = spark.range(1).selectExpr("id", "'new' AS state")
        assert len(table.read_buckets_of(draft, batch_df).inputFiles()) == 1
        table.merge(draft, batch_df)

    assert (
        len(folders_before) == 16
        and len(folders_before - set(store.open().folders(table.name))) == 1
    )
    expected_df = spark.range(200).selectExpr("id", "if(id = 0, 'new', 'old') AS state")
    assert_same_rows(store.open().read(table.name), expected_df)
