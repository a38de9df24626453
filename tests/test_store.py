from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from asknown import StoreViews
from asknown.storage.prices import (
    PRICE_TYPES,
    PriceSchemaError,
    read_prices,
    write_prices,
)
from asknown.storage.scratch import get_shared_folder
from asknown.storage.store import TableLayout
from asknown.storage.tables import MEMBERSHIP
from tests.comparison import assert_same_rows
from tests.examples import make_bar, collect_sorted, day, make_inputs

ITEMS_LAYOUT = TableLayout("items", partition_by="shelf")


@pytest.fixture
def items(frame):
    return lambda *rows: frame(rows, "shelf string, key int, value string")


@pytest.fixture
def prices(spark):
    dates = ("2023-05-31", "2023-06-01", "2023-06-02")
    bars = [
        make_bar(ticker, bar_date, 5.0)
        for ticker in ("ASH", "ELM")
        for bar_date in dates
    ]
    return make_inputs(spark, bars).prices(day("2024-01-01")).select(*PRICE_TYPES)


def test_failed_update_publishes_nothing_and_old_releases_stay_readable(store, items):
    with store.update() as draft:
        draft.replace(ITEMS_LAYOUT, items(("a", 1, "old")))
    old_release = store.open()
    with pytest.raises(InterruptedError), store.update() as draft:
        draft.replace(ITEMS_LAYOUT, items(("a", 1, "lost")))
        raise InterruptedError
    assert collect_sorted(store.open().read("items"), "value") == ["old"]

    with store.update() as draft:
        draft.replace(ITEMS_LAYOUT, items(("b", 1, "new")))
        assert collect_sorted(store.open().read("items"), "value") == ["old"]

    assert collect_sorted(store.open().read("items"), "value") == ["new"]
    assert collect_sorted(old_release.read("items"), "value") == ["old"]
    assert [len(store.obsolete_folders(keep_releases=n)) for n in (1, 2)] == [2, 1]


def test_concurrent_reader_sees_only_complete_releases(store, items):
    def publish(value):
        with store.update() as draft:
            for partition in "abc":
                draft.replace_partitions(ITEMS_LAYOUT, items((partition, 1, value)))

    publish("0")
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(lambda: [publish(value) for value in "123"])
        while not write_future.done():
            values = collect_sorted(store.open().read("items"), "value")
            assert values == values[:1] * 3
        write_future.result()


def test_write_conflict_rejects_second_commit_and_preserves_first(store, items):
    with pytest.raises(FileExistsError), store.update() as slow_draft:
        slow_draft.replace(ITEMS_LAYOUT, items(("a", 1, "slow")))
        with store.update() as quick_draft:
            quick_draft.replace(ITEMS_LAYOUT, items(("a", 1, "quick")))
    assert collect_sorted(store.open().read("items"), "value") == ["quick"]


def test_merge_rewrites_only_folders_with_updated_rows(store, items):
    special_chars = "a/b c=*%é"
    with store.update() as draft:
        draft.append(
            ITEMS_LAYOUT, items((special_chars, 1, "old"), (special_chars, 2, "kept"))
        )
        draft.append(
            ITEMS_LAYOUT,
            items(
                (special_chars, 3, "apart"), ("007", 1, "apart"), (None, None, "old")
            ),
        )
    folders_before = set(store.open().folders("items"))
    with store.update() as draft:
        batch_df = items(
            (special_chars, 1, "new"), ("007", 2, "new"), (None, None, "new")
        )
        draft.merge(ITEMS_LAYOUT, batch_df, ["shelf", "key"])
        assert store.obsolete_folders(keep_releases=1) == []

    assert collect_sorted(store.open().read("items")) == [
        (None, None, "new"),
        *[("007", 1, "apart"), ("007", 2, "new")],
        *[
            (special_chars, 1, "new"),
            (special_chars, 2, "kept"),
            (special_chars, 3, "apart"),
        ],
    ]
    assert len(folders_before & set(store.open().folders("items"))) == 2
    assert len(store.obsolete_folders(keep_releases=1)) == 2


def test_append_rejects_schema_mismatch(store, items):
    with pytest.raises(ValueError, match="schema"), store.update() as draft:
        draft.append(ITEMS_LAYOUT, items(("a", 1, "x")))
        draft.append(ITEMS_LAYOUT, items(("a", 1, "x")).drop("value"))


@pytest.mark.parametrize("partition_by", ["date", "month"])
def test_price_writes_are_idempotent_and_preserve_other_batches(
    store, prices, partition_by
):
    for ticker in ("ASH", "ELM", "ASH"):
        with store.update() as draft:
            write_prices(draft, prices.where(prices.ticker == ticker), partition_by)

    assert_same_rows(read_prices(store.open()), prices)
    single_day_df = read_prices(store.open(), day("2023-06-01"), day("2023-06-01"))
    assert collect_sorted(single_day_df, "date") == ["2023-06-01"] * 2
    assert len(single_day_df.inputFiles()) == 2


def test_write_prices_casts_to_canonical_schema(store, prices):
    string_df = prices.selectExpr(
        *(f"string({name}) AS {name}" for name in reversed(PRICE_TYPES))
    )
    with store.update() as draft:
        write_prices(draft, string_df)
    assert_same_rows(read_prices(store.open()), prices)


@pytest.mark.parametrize(
    ("columns", "culprit", "n_bad_cells"),
    [
        (["* EXCEPT (low)"], "low", 0),
        (["*", "1 AS note"], "note", 0),
        (["*", "'mine' AS download"], "download", 0),
        (["* EXCEPT (open)", "if(ticker = 'ASH', 'n/a', NULL) AS open"], "open", 3),
        (["* EXCEPT (high)", "array(1) AS high"], "high", 6),
    ],
)
def test_price_schema_error_leaves_no_files(
    store, prices, columns, culprit, n_bad_cells
):
    with pytest.raises(
        PriceSchemaError, match=culprit
    ) as exc_info, store.update() as draft:
        write_prices(draft, prices.selectExpr(*columns))
    assert exc_info.value.n_bad_cells == n_bad_cells
    assert not store.root.exists()


def test_views_show_new_writes_only_after_refresh(spark, store, prices):
    views = StoreViews(store)
    assert views.exists("prices") and not views.exists("membership")
    with store.update() as draft:
        write_prices(draft, prices)
        draft.replace(MEMBERSHIP, make_inputs(spark).timeline)
    query = "SELECT count(*) AS n FROM prices WHERE date <= :last"

    assert collect_sorted(views.sql(query, last=day("2023-06-01"))) == [0]
    views.refresh()
    assert collect_sorted(views.sql(query, last=day("2023-06-01"))) == [4]
    assert views.exists("membership")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
