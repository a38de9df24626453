from __future__ import annotations

import pytest

from asknown.plans import prices as jobs
from asknown.plans.deliveries import EmptyDownloadError
from asknown.storage.prices import (
    LATE_SPLITS,
    PRICE_TYPES,
    PRICES,
    read_prices,
    replace_prices,
)
from asknown.storage.store import Release
from tests.comparison import assert_same_rows
from tests.examples import make_bar, collect_sorted, day, list_store_files, make_inputs

MAY, JULY = day("2023-05-31"), day("2023-07-31")
HISTORICAL_BARS = [
    make_bar("ASH", "2023-01-03", 10.0),
    make_bar("ASH", "2023-05-02", 10.0),
    make_bar("ASH", "2023-05-04", 10.0),
    make_bar("ELM", "2023-01-03", 7.0),
]
SPLITS = [("ASH", "2023-06-15", 2.0)]


@pytest.fixture(params=["date", "month"])
def priced(request, spark, store):
    inputs = make_inputs(spark, HISTORICAL_BARS, SPLITS)
    with store.update() as draft:
        jobs.rebuild_prices(
            draft, inputs.bars, inputs.splits, MAY, partition_by=request.param
        )
    return store


def merge(store, bars, run_date=MAY, splits=SPLITS):
    inputs = make_inputs(store.spark, bars, splits)
    with store.update() as draft:
        jobs.upsert_prices(draft, inputs.bars, inputs.splits, run_date)
    return read_prices(store.open())


def recompute_prices(spark, bars, run_date=MAY, splits=SPLITS):
    return (
        make_inputs(spark, HISTORICAL_BARS + bars, splits)
        .prices(run_date)
        .select(*PRICE_TYPES)
    )


def test_upsert_appends_new_date_and_flags_gaps_against_last_stored_close(
    spark, priced
):
    bars = [make_bar("ASH", "2023-05-05", 30.0), make_bar("ELM", "2023-05-05", 30.0)]
    folders_before = priced.open().folders(PRICES)

    merged_df = merge(priced, [*bars, make_bar("NEW", "2023-05-05", 1.0)])

    assert_same_rows(merged_df, recompute_prices(spark, bars))
    assert collect_sorted(merged_df.where("price_gap_flag"), "ticker") == ["ASH", "ELM"]
    assert set(folders_before) < set(priced.open().folders(PRICES))


def test_backfills_and_corrections_match_rebuild_and_are_idempotent(spark, priced):
    bars = [
        make_bar("ASH", "2023-05-03", 30.0),
        make_bar("ASH", "2023-05-02", 99.0, fetched="2023-05-02"),
        make_bar("ELM", "2023-01-03", 6.0, fetched="2024-06-01"),
    ]
    merged_df = merge(priced, bars)
    assert_same_rows(merged_df, recompute_prices(spark, bars))
    assert collect_sorted(merged_df.where("price_gap_flag"), "date") == [
        "2023-05-03",
        "2023-05-04",
    ]

    files_before = list_store_files(priced)
    merge(priced, bars)
    merge(priced, [])
    assert list_store_files(priced) == files_before


def test_applying_or_withdrawing_split_does_not_rewrite_prices(spark, priced):
    files_before = list_store_files(priced)
    assert collect_sorted(merge(priced, [], JULY), "close_adj") == [5.0, 5.0, 5.0, 7.0]
    revised_splits = [("FIR", "2020-01-02", 3.0)]
    assert_same_rows(
        merge(priced, [], JULY, revised_splits),
        recompute_prices(spark, [], JULY, revised_splits),
    )
    assert not any(
        PRICES in file.parts for file in list_store_files(priced) - files_before
    )


def test_compaction_applies_late_splits_to_prices(spark, priced):
    bars = [make_bar("ASH", "2023-06-15", 5.0, split=2.0)]
    assert_same_rows(merge(priced, bars, JULY), recompute_prices(spark, bars, JULY))
    assert priced.open().has(LATE_SPLITS.name)

    jobs.compact_prices(priced)

    assert not priced.open().has(LATE_SPLITS.name)
    assert_same_rows(read_prices(priced.open()), recompute_prices(spark, bars, JULY))


def test_empty_split_log_raises_without_publishing(priced):
    with pytest.raises(EmptyDownloadError, match="split log"):
        merge(priced, [make_bar("ASH", "2023-05-05", 9.0)], JULY, splits=[])
    assert priced.open().number == 1


def test_historical_correction_scans_only_affected_months(spark, store, monkeypatch):
    history = [
        make_bar("ASH", f"2023-0{month}-{d}", 10.0)
        for month in range(1, 6)
        for d in (10, 20)
    ]
    inputs = make_inputs(spark, history, SPLITS)
    scanned_dates = set()
    original_scan = Release._scan
    with store.update() as draft:
        jobs.rebuild_prices(draft, inputs.bars, inputs.splits, MAY)

    def scan_spy(release, table, folders):
        scanned_dates.update(
            folder.rpartition("=")[2] for folder in folders if table == PRICES
        )
        return original_scan(release, table, folders)

    correction = make_inputs(
        spark, [make_bar("ASH", "2023-02-20", 30.0, fetched="2024-06-01")]
    )
    with monkeypatch.context() as patch, store.update() as draft:
        patch.setattr(Release, "_scan", scan_spy)
        jobs.upsert_prices(draft, correction.bars, inputs.splits, MAY)

    assert scanned_dates == {"2023-02-10", "2023-02-20", "2023-03-10", "2023-03-20"}
    flagged_df = read_prices(store.open()).where("price_gap_flag")
    assert collect_sorted(flagged_df, "date") == ["2023-02-20", "2023-03-10"]


def test_empty_store_has_no_tickers_to_update(store, caplog):
    assert merge(store, HISTORICAL_BARS).isEmpty()
    assert "no tickers" in caplog.text


def test_compaction_preserves_rows_and_reduces_file_count(store, messy):
    with store.update() as draft:
        jobs.rebuild_prices(draft, messy.bars, messy.splits, JULY)
    before_df = read_prices(store.open(), downloads=True)

    monthly_stats = jobs.compact_prices(store).toPandas()

    after_df = read_prices(store.open(), downloads=True)
    assert (
        after_df.exceptAll(before_df).isEmpty()
        and before_df.exceptAll(after_df).isEmpty()
    )
    assert monthly_stats.n_rows.sum() == before_df.count()
    assert (
        monthly_stats.n_files_before.sum()
        == len(before_df.inputFiles())
        == monthly_stats.n_dates.sum()
    )
    assert set(monthly_stats.n_files_after) == {1}


def test_compaction_that_changes_data_is_not_published(priced, monkeypatch):
    def write_corrupted_prices(draft, df, partition_by):
        replace_prices(draft, df.withColumn("open", df.open + 1), partition_by)

    monkeypatch.setattr(jobs, "replace_prices", write_corrupted_prices)
    with pytest.raises(RuntimeError, match="differ"):
        jobs.compact_prices(priced)
    assert priced.open().number == 1
