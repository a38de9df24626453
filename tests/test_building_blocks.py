"""Test the generic operators against brute-force implementations in plain Python."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from asknown import Calendar
from asknown.operators.asof import History, asof_join, span_join
from asknown.operators.components import find_component_roots
from asknown.operators.ordered import RangePartitionedWindow, top_n_per_group
from tests.examples import collect_sorted

DAYS = [date(2022, 12, 1) + timedelta(n) for n in range(0, 120, 3)]


def test_asof_join_takes_all_fields_from_latest_record(frame):
    rng = random.Random(1)
    entries = {
        (rng.choice("ab"), rng.choice(DAYS)): rng.choice([None, n]) for n in range(25)
    }
    entries |= {(None, DAYS[0]): -1, ("a", None): -2}
    requests = [
        (n, rng.choice([*"abc", None]), rng.choice([*DAYS, None])) for n in range(300)
    ]
    history_df = frame(
        [(*key, v) for key, v in entries.items()], "key string, since date, v int"
    )

    result_df = asof_join(
        frame(requests, "n int, key string, as_of_date date"),
        "key",
        History("entry", history_df, "since", ["since", "v"]),
    )

    def get_latest_entry(key, as_of_date):
        eligible_dates = [
            day
            for entry_key, day in entries
            if key and as_of_date and entry_key == key and day and day <= as_of_date
        ]
        return (
            (str(max(eligible_dates)), entries[key, max(eligible_dates)])
            if eligible_dates
            else (None, None)
        )

    assert collect_sorted(result_df.select("n", "entry.*")) == [
        (n, *get_latest_entry(*request)) for n, *request in requests
    ]


def test_span_join_matches_asof_join_for_extreme_dates(frame):
    rng = random.Random(1)
    days = [*DAYS, date(1950, 1, 1), date(2990, 6, 1), date(2995, 1, 1), date.max]
    entries_df = frame(
        {(rng.choice("ab"), rng.choice(days)) for _ in range(40)}, "key string, d date"
    )
    intervals_df = entries_df.selectExpr(
        "*", "lead(d) OVER (PARTITION BY key ORDER BY d) AS until"
    )
    requests = [(key, day) for key in [*"abc", None] for day in [*days, None]]
    requests_df = frame(requests, "key string, as_of_date date")
    history = History("entry", intervals_df, "d", ["d"])

    assert collect_sorted(
        span_join(requests_df, "key", history, "until")
    ) == collect_sorted(asof_join(requests_df, "key", history).drop("entry_ends"))


@pytest.mark.parametrize("days", [[], DAYS[5:6], DAYS[3:30:4]])
def test_calendar_expands_half_open_intervals_and_assigns_due_dates(spark, frame, days):
    rng = random.Random(2)
    intervals = [
        (n, rng.choice([*DAYS, None]), rng.choice([*DAYS, *[None] * 9]))
        for n in range(200)
    ]
    df = frame(intervals, "n int, since date, until date")
    calendar = Calendar(spark, days * 2)

    assert collect_sorted(calendar.expand(df, "since", "until"), "n", "as_of_date") == [
        (n, str(day))
        for n, since, until in intervals
        for day in days
        if since and since <= day < (until or date.max)
    ]
    assert collect_sorted(
        calendar.with_due_date(df.dropna(subset="since"), "since"), "n", "due"
    ) == [
        (n, next((str(day) for day in days if day >= since), None))
        for n, since, _ in intervals
        if since
    ]


def test_range_partitioned_window_matches_native_window_across_partitions(
    frame, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(3)
    df = frame(
        [
            (rng.choice([*"aaabc", None, None]), n, rng.choice([None, n, 1]))
            for n in range(400)
        ],
        "key string, n int, x int",
    )
    window = RangePartitionedWindow.of(df, ["key"], ["n"])
    assert window.sliced.where("key = 'a'").select("_slice").distinct().count() > 2

    scanned = window.scan(
        sums={"total": "x"}, lags={"before": "x"}, leads={"after": "x"}
    )
    over = "OVER (PARTITION BY key ORDER BY n)"
    expected_df = df.selectExpr(
        "*", f"nvl(sum(x) {over}, 0)", f"lag(x) {over}", f"lead(x) {over}"
    )
    assert collect_sorted(scanned.rows) == collect_sorted(
        expected_df.toDF(*scanned.rows.columns)
    )

    predicate = "n < 20 OR n > 380"
    renumbered_df = window.where(predicate).scan(sums={"place": lit(1)}).rows
    assert collect_sorted(renumbered_df) == collect_sorted(
        df.where(predicate).selectExpr("*", f"rank() {over} AS place")
    )


def test_top_n_per_group_ranks_nulls_last(frame):
    df = frame([("a", None), ("a", -1), ("a", 5), ("b", None)], "key string, x int")
    result_df = top_n_per_group(df, ["key"], ["x"], n=2, rank="place")
    assert collect_sorted(result_df) == [("a", -1, 2), ("a", 5, 1), ("b", None, 1)]


def test_connected_components_of_path_star_and_random_graphs(frame):
    rng = random.Random(4)
    shuffled = rng.sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(100)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2050, n) for n in range(2000, 2100)]
    edges += [(rng.randrange(3000, 3100), rng.randrange(3000, 3100)) for _ in range(70)]
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    roots_df = find_component_roots(frame(edges * 2, "a bigint, b bigint"))

    assert collect_sorted(roots_df) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )
