"""Check that jobs minimize shuffles of large tables and keep task sizes bounded as inputs grow."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, struct, to_json

from asknown import RawInputs
from asknown.operators import filings, joins, months, returns, snapshots, statements
from asknown.operators.bars import clean_bars, latest_bars_for_calendar
from asknown.operators.partitioning import TASK_BYTES_SETTING
from asknown.plans import daily
from asknown.plans import prices as price_jobs
from asknown.plans.bootstrap import build_store
from asknown.plans.prices import rebuild_prices, upsert_prices
from asknown.quality.filings import find_fact_conflicts
from asknown.quality.summary import summarize_store
from asknown.queries import research
from asknown.research import models
from asknown.storage import month_ends
from asknown.storage import store as storage
from asknown.storage.files import source_bytes
from asknown.storage.prices import PRICE_TYPES, read_prices
from asknown.storage.store import DraftRelease, TableLayout
from asknown.storage.tables import read_facts
from asknown.streaming.batches import read_raw_stream, run_available_now
from asknown.streaming.requests import ANSWERS, stream_snapshots
from tests.comparison import assert_same_rows
from tests.examples import make_bar, collect_sorted, day, make_inputs
from tests.test_plans import get_query_plan

RUN_DATE = day("2024-12-31")


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def inputs(spark, messy_dir) -> RawInputs:
    return RawInputs(spark, str(messy_dir))


@pytest.fixture
def calls(monkeypatch):
    """Provide a spy: ``calls(target, name)`` returns a list that records each later call's positional args."""

    def spy_on(target, name: str) -> list[tuple]:
        call_args, original = [], getattr(target, name)

        def wrapper(*args, **kwargs):
            call_args.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return call_args

    return spy_on


@pytest.fixture
def written(spark, monkeypatch) -> list:
    """Return a list that records each DataFrame whose ``write`` property is accessed."""
    written_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def write_spy(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return written_dfs


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_clean_bars_shuffles_once_before_sorting(inputs):
    operators = get_plan_operators(clean_bars(inputs.bars))
    assert [op for op in operators if op in ("Exchange", "Sort")] == [
        "Exchange",
        "Sort",
    ]


def test_skewed_tickers_are_deduplicated_by_date_first(inputs, configure):
    bars_df = inputs.bars.selectExpr("*", "explode(sequence(1, 50)) AS copy").drop(
        "copy"
    )
    expected_df = clean_bars(inputs.bars)
    configure(TASK_BYTES_SETTING, source_bytes(bars_df) // 20)

    assert get_plan_operators(clean_bars(bars_df)).count("Exchange") == 2
    assert_same_rows(clean_bars(bars_df), expected_df)


@pytest.mark.parametrize("tasks", [20, 40])
def test_total_return_partition_count_scales_with_input_size(inputs, configure, tasks):
    tables = inputs.clean_bars, inputs.splits, inputs.dividends
    expected_df = returns.total_return_series(*tables)
    configure(TASK_BYTES_SETTING, sum(map(source_bytes, tables)) // tasks)

    series_df = returns.total_return_series(*tables)

    assert series_df.rdd.getNumPartitions() == tasks
    assert_same_rows(series_df, expected_df)


def test_trailing_signals_partition_count_scales_with_input_size(inputs, configure):
    tables = (inputs.clean_bars, inputs.splits)
    calendar = inputs.rebalance_dates
    configure(TASK_BYTES_SETTING, sum(map(source_bytes, tables)) // 20)
    assert returns.trailing_signals(*tables, calendar).rdd.getNumPartitions() == 20


def test_facts_join_to_filings_without_sort(inputs):
    assert "Sort" not in get_plan_operators(inputs.facts)


def test_fact_conflicts_partition_count_scales_with_input_size(inputs, configure):
    configure(TASK_BYTES_SETTING, source_bytes(inputs.facts) // 20)
    conflicts_df = find_fact_conflicts(inputs.facts)

    assert get_plan_operators(conflicts_df).count("Sort") == 1
    assert conflicts_df.rdd.getNumPartitions() == 20


def test_stated_values_and_restatements_are_partitioned_by_input_size(
    inputs, configure
):
    configure(TASK_BYTES_SETTING, source_bytes(inputs.facts) // 20)
    stated_df = inputs.per_filing(filings.stated_values)

    assert get_plan_operators(stated_df).index("Exchange") < get_plan_operators(
        stated_df
    ).index("HashAggregate")
    assert (
        filings.restatement_history(
            stated_df, inputs["filing_subs"]
        ).rdd.getNumPartitions()
        == 20
    )


@pytest.mark.parametrize("tasks", [20, 40])
def test_filing_figures_partition_count_scales_with_input_size(
    inputs, configure, tasks
):
    row_json = to_json(struct("*")).alias("row")
    expected_df = inputs.per_filing(statements.filing_figures).select(row_json)
    configure(TASK_BYTES_SETTING, source_bytes(inputs["filing_nums"]) // tasks)

    assert get_plan_operators(inputs.figures).count("Exchange") == 3
    assert inputs.figures.rdd.getNumPartitions() == tasks
    assert_same_rows(inputs.figures.select(row_json), expected_df)


@pytest.mark.parametrize("tasks", [20, 40])
def test_company_history_partition_count_scales_with_input_size(
    inputs, configure, tasks
):
    expected_df = statements.build_company_history(inputs.figures, strict=True)
    configure(TASK_BYTES_SETTING, source_bytes(inputs.figures) // tasks)

    history_df = statements.build_company_history(inputs.figures, strict=True)

    assert history_df.rdd.getNumPartitions() == tasks
    assert_same_rows(history_df, expected_df)


@pytest.mark.parametrize(("words", "at_most"), [(1, 5000), (1024, 110)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, at_most):
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.where("key IS NULL OR key % 50 = 0")

    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        df, keys_df.union(keys_df), ["key"], words
    )

    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert keys_df.exceptAll(candidates_df).isEmpty()
    assert candidates_df.count() <= at_most


@pytest.mark.parametrize("selective", [False, True])
def test_lookup_sorts_only_month_ends_and_matching_bars(spark, calls, selective):
    bar_dates = [day("2023-01-02") + timedelta(n) for n in range(0, 88, 2)]
    as_of_dates = [
        "2023-01-01",
        "2023-01-02",
        "2023-01-11",
        "2023-01-31",
        "2023-02-14",
        "2023-06-01",
    ]
    bars = [
        make_bar("ASH", str(bar_date), 100.0 * bar_date.month + bar_date.day)
        for bar_date in bar_dates
    ]
    raw_inputs = make_inputs(
        spark, bars, probes=[("ASH", as_of) for as_of in as_of_dates]
    )
    lookup = raw_inputs.lookup(RUN_DATE).prepared()
    carry_forward_calls = calls(snapshots, "carry_forward")

    snapshots_df = lookup.snapshots(raw_inputs["probes"], selective)

    expected_closes = [None, 102.0, 110.0, 130.0, 213.0, 329.0]
    assert collect_sorted(snapshots_df, "as_of_date", "close") == list(
        zip(as_of_dates, expected_closes)
    )
    assert carry_forward_calls[0][2].rows.count() == 6


def test_daily_update_skips_unchanged_tickers_on_corrected_date(spark, store, calls):
    tickers = ("ASH", "ELM", "OAK")
    bars = [make_bar(ticker, "2023-05-02", 10.0) for ticker in tickers]
    changes = [("2020-01-02", ticker, None) for ticker in tickers]
    build_store(
        store, make_inputs(spark, bars, changes=changes), RUN_DATE, skip_filings=True
    )
    bars.append(make_bar("ELM", "2023-05-02", 11.0, fetched="2024-06-01"))
    upsert_calls = calls(daily, "upsert_prices")

    daily.daily_update(store, make_inputs(spark, bars, changes=changes), RUN_DATE)

    assert collect_sorted(upsert_calls[0][1], "ticker") == ["ELM", "ELM"]
    stored_rows = collect_sorted(read_prices(store.open()), "ticker", "close_unadj")
    assert stored_rows == [("ASH", 10.0), ("ELM", 11.0), ("OAK", 10.0)]


def test_large_batch_upsert_looks_up_only_replaced_bars(spark, store, calls):
    old_bars = [make_bar("ASH", f"2023-05-{d}", 10.0) for d in (10, 12, 14)]
    new_bars = [
        make_bar("ASH", "2023-05-11", 10.0),
        make_bar("ASH", "2023-05-13", 30.0),
    ]
    merge_calls = calls(DraftRelease, "merge")
    for batch in (make_inputs(spark, old_bars), make_inputs(spark, new_bars)):
        with store.update() as draft:
            upsert_prices(draft, batch.bars, batch.splits, RUN_DATE, True, "month")

    assert [collect_sorted(updates_df, "date") for *_, updates_df in merge_calls] == [
        [],
        ["2023-05-14"],
    ]
    rebuilt_df = (
        make_inputs(spark, old_bars + new_bars).prices(RUN_DATE).select(*PRICE_TYPES)
    )
    assert_same_rows(read_prices(store.open()), rebuilt_df)


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_large_merge_copies_unchanged_rows_without_shuffle(
    spark, store, calls, monkeypatch, partition_by
):
    monkeypatch.setattr(storage, "MAX_REARRANGED_ROWS", 10)
    layout = TableLayout("numbers", partition_by, ("key",))
    df = spark.range(100).selectExpr(
        "nullif(id, 0) AS key", "id AS value", "id % 2 AS part"
    )
    updates_df = df.where("value < 2").selectExpr("key", "-1L AS value", "part")
    write_calls = calls(DraftRelease, "_write")
    with store.update() as draft:
        draft.replace(layout, df)
        draft.merge(layout, updates_df, ["key"])

    assert_same_rows(write_calls[-1][2], updates_df)
    assert_same_rows(
        store.open().read(layout.name), df.where("value >= 2").union(updates_df)
    )


def test_replayed_batch_copies_no_rows_from_replaced_folders(spark, store, calls):
    layout = TableLayout("numbers", "part")
    write_calls = calls(DraftRelease, "_write")
    df = spark.range(20).selectExpr("id AS key", "id % 2 AS part")
    for batch_filter in ("key < 10", "key >= 10", "key < 10"):
        with store.update() as draft:
            draft.merge(layout, df.where(batch_filter), ["key"])

    assert write_calls[-1][2].inputFiles() == []
    assert_same_rows(store.open().read(layout.name), df)


def test_prices_use_zstd_compression(spark, store):
    raw_inputs = make_inputs(spark, [make_bar("ASH", "2023-05-02", 10.0)])
    with store.update() as draft:
        rebuild_prices(draft, raw_inputs.bars, raw_inputs.splits, RUN_DATE)
    assert [file.split(".")[-2] for file in read_prices(store.open()).inputFiles()] == [
        "zstd"
    ]


def test_trading_days_are_computed_without_shuffling_bars(inputs):
    lookup = inputs.strict_lookup()
    assert "hashpartitioning" not in get_query_plan(lookup.lapses)
    assert collect_sorted(lookup.lapses, "session") == collect_sorted(
        lookup.prices.select("date").distinct()
    )


@pytest.fixture
def two_months(spark) -> RawInputs:
    bar_dates = [f"2023-0{month}-1{d}" for month in (5, 6) for d in range(6)]
    bars = [
        make_bar(ticker, bar_date, 10.0)
        for ticker in ("ASH", "ELM")
        for bar_date in bar_dates
    ]
    changes = [("2020-01-02", "ASH", None)]
    return make_inputs(spark, bars, [("ASH", "2024-06-03", 2.0)], changes=changes)


def test_month_end_tasks_each_read_one_month(two_months, store, calls, configure):
    configure(TASK_BYTES_SETTING, 1000)
    month_end_calls = calls(month_ends, "month_ends")
    with store.update() as draft:
        rebuild_prices(draft, two_months.bars, two_months.splits, RUN_DATE)

    partitions_df = month_end_calls[0][0].select(
        F.month("date").alias("month"), spark_partition_id()
    )
    assert collect_sorted(partitions_df.distinct(), "month") == [5, 5, 6, 6]
    assert_same_rows(month_end_calls[0][0], read_prices(store.open()))


def test_late_split_is_applied_on_read_without_shuffle(two_months, store):
    with store.update() as draft:
        rebuild_prices(draft, two_months.bars, two_months.splits, day("2024-01-31"))
        upsert_prices(draft, two_months.bars.limit(0), two_months.splits, RUN_DATE)

    prices_df = read_prices(store.open())
    assert "Exchange" not in get_plan_operators(prices_df)
    assert set(collect_sorted(prices_df, "ticker", "close_adj")) == {
        ("ASH", 5.0),
        ("ELM", 10.0),
    }


def test_latest_bars_prefilters_large_inputs_before_sorting(inputs, configure):
    expected_df = latest_bars_for_calendar(inputs.bars, inputs.rebalance_dates)
    configure(TASK_BYTES_SETTING, source_bytes(inputs.bars) // 20)

    latest_df = latest_bars_for_calendar(inputs.bars, inputs.rebalance_dates)

    operators = get_plan_operators(latest_df)
    assert operators[: operators.index("Sort")].count("Scan") == 2
    assert_same_rows(latest_df, expected_df)


def test_daily_growth_shuffles_bars_once_without_hash_aggregate(two_months):
    bars_df = two_months.clean_bars
    splits_df = two_months.splits.withColumn("date", lit(day("2023-05-20")))

    growth_df = returns.daily_growth(bars_df, splits_df)

    plan_nodes = get_query_plan(growth_df).split("\n\n")
    bar_operators = [
        node.split()[1]
        for node in plan_nodes
        if node.startswith("(") and "volume" in node
    ]
    assert bar_operators.count("Exchange") == 1 and "HashAggregate" not in bar_operators
    price_changes = collect_sorted(
        growth_df.where("price_growth != 1"), "ticker", "date", "price_growth"
    )
    assert price_changes == [("ASH", "2023-06-10", 2.0)]


def test_facts_are_written_without_shuffle_after_join(inputs, store, written):
    build_store(store, inputs, RUN_DATE, skip_prices=True)

    assert get_plan_operators(written[0]).count("Exchange") == 2
    stored_df = read_facts(store.open())
    assert_same_rows(stored_df, inputs.facts.select(stored_df.columns))


@pytest.mark.parametrize("key", ["id DIV 4", "least(id, 300)"])
def test_clustered_join_splits_large_partitions_and_handles_key_skew(
    spark, monkeypatch, key
):
    monkeypatch.setattr(joins, "CLUSTER_ROWS", 100)
    partition_expr = (
        "CASE WHEN id < 40 THEN 'small' WHEN id >= 48 THEN 'large' END AS part"
    )
    df = spark.range(600).selectExpr(f"{key} AS key", partition_expr, "id")
    join_keys = ["key", "part"]
    lookup_df = df.where("id % 8 < 2").withColumnRenamed("id", "other")

    joined_df = joins.clustered_join(df, lookup_df, join_keys, "part")

    assert_same_rows(joined_df, df.join(lookup_df, join_keys))
    if key.startswith("least"):
        assert "REBALANCE" in get_query_plan(joined_df)
    else:
        partitions_df = joined_df.select(
            "part", spark_partition_id().alias("task")
        ).distinct()
        assert collect_sorted(partitions_df, "task", "part") == [
            *((n, "large") for n in range(7)),
            (7, "small"),
        ]


def test_price_summary_computes_distinct_counts_without_expand(two_months, store):
    with store.update() as draft:
        rebuild_prices(draft, two_months.bars, two_months.splits, RUN_DATE)

    summary_df = summarize_store(store.open())

    assert "Expand" not in get_plan_operators(summary_df)
    counts = collect_sorted(
        summary_df, "slice", "n_rows", "n_keys", "n_dates", "sum_close_adj"
    )
    assert counts == [("2023-05", 12, 2, 6, 90.0), ("2023-06", 12, 2, 6, 90.0)]


def test_materialize_by_month_adds_no_shuffle(two_months, written):
    prices_df = two_months.prices(RUN_DATE)
    materialized_df = months.materialize_by_month(prices_df).drop("month")

    assert get_plan_operators(written[0]).count("Exchange") == get_plan_operators(
        prices_df
    ).count("Exchange")
    assert_same_rows(materialized_df, prices_df.select(materialized_df.columns))


def test_streamed_snapshots_are_written_without_rebalance(
    spark, store, written, tmp_path
):
    raw_inputs = make_inputs(
        spark, [make_bar("ASH", "2023-05-02", 10.0)], probes=[("ASH", "2023-05-03")]
    )
    raw_inputs["probes"].write.parquet(str(tmp_path / "probes"))
    requests_df = read_raw_stream(spark, str(tmp_path / "probes"), "probes")

    run_available_now(stream_snapshots(requests_df, raw_inputs.lookup(RUN_DATE), store))

    assert "REBALANCE" not in get_query_plan(written[-1])
    assert collect_sorted(store.open().read(ANSWERS.name), "close") == [10.0]


def test_build_store_filters_out_non_members_before_cleaning_bars(
    two_months, store, calls
):
    process_calls = calls(price_jobs, "process_prices")
    build_store(store, two_months, RUN_DATE, skip_filings=True)

    assert collect_sorted(process_calls[0][0], "ticker") == ["ASH"] * 12
    assert collect_sorted(read_prices(store.open()), "ticker") == ["ASH"] * 12


def test_exit_risk_features_shuffle_bars_once(spark, messy_dir, monkeypatch):
    def fake_forecast_exits(members_df, universe_df, signals_df, *dates):
        return models.Forecast(signals_df, None)

    monkeypatch.setattr(models, "forecast_exits", fake_forecast_exits)
    assert (
        get_query_plan(research.index_exit_risk(spark, str(messy_dir))).count(
            "REPARTITION_BY"
        )
        == 1
    )


def test_merge_shuffles_only_keys_to_find_matches(spark, store, calls):
    layout = TableLayout("numbers", "part")
    count_calls = calls(DraftRelease, "_count_by_folder")
    df = spark.range(20).selectExpr("nullif(id, 0) AS key", "id % 2 AS part")
    with store.update() as draft:
        draft.replace(layout, df)
        draft.merge(layout, df, ["key"], replacing=df)

    assert not re.search(r"_route|struct\(", get_query_plan(count_calls[0][2]))
    assert_same_rows(store.open().read(layout.name), df)
