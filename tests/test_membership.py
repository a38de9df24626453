from __future__ import annotations

import random
from collections import Counter

import pytest

from asknown.operators.membership import find_ignored_events, membership_timeline
from tests.examples import collect_sorted, make_inputs


def compute_expected_membership(changes):
    """Replay the change log per ticker and return membership intervals and ignored events."""
    intervals, ignored = [], []
    for ticker in {symbol for _, *symbols in changes for symbol in symbols if symbol}:
        ticker_events = sorted(
            (event_date, seq, action)
            for seq, (event_date, *symbols) in enumerate(changes)
            for action, symbol in zip(("add", "remove"), symbols)
            if symbol == ticker
        )
        transitions = []
        for event_date, seq, action in ticker_events:
            if (action == "remove") == (len(transitions) % 2 == 1):
                transitions.append(event_date)
            elif action == "add":
                ignored.append((seq, action, "already_member"))
            else:
                ignored.append(
                    (seq, action, "already_removed" if transitions else "never_added")
                )
        intervals += [
            (ticker, *bounds)
            for bounds in zip(transitions[::2], [*transitions[1::2], None])
        ]
    return intervals, ignored


@pytest.mark.parametrize("run_length", [1, 16, 1000])
def test_timeline_matches_sequential_replay_for_any_run_length(spark, run_length):
    rng = random.Random(5)
    tickers = ["ASH"] * 6 + ["ELM", "FIR", "OAK", None]
    changes = [
        (f"2023-01-0{rng.randint(1, 4)}", rng.choice(tickers), rng.choice(tickers))
        for _ in range(150)
    ]
    events = make_inputs(spark, changes=changes).events
    intervals, ignored = compute_expected_membership(changes)

    assert Counter(
        collect_sorted(membership_timeline(events, run_length=run_length))
    ) == Counter(intervals)
    assert collect_sorted(
        find_ignored_events(events, run_length), "seq", "action", "reason"
    ) == sorted(ignored)


def test_timeline_handles_replacements_reentries_and_zero_length_intervals(spark):
    changes = [
        ("2021-01-04", "ASH", "OLD"),
        ("March 1, 2022", "ELM", "ASH"),
        ("2023-02-01", "ash |", None),
        ("2023-05-01", "FIR", "FIR"),
        ("some day", "OAK", None),
    ]
    assert collect_sorted(make_inputs(spark, changes=changes).timeline) == [
        ("ASH", "2021-01-04", "2022-03-01"),
        ("ASH", "2023-02-01", None),
        ("ELM", "2022-03-01", None),
        ("FIR", "2023-05-01", "2023-05-01"),
    ]
