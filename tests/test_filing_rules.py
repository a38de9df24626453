"""Boundary tests for filing rules, with hand-computed expected results."""

from __future__ import annotations
from asknown.queries import filings, identity, lookups, store
from tests.examples import make_bar, day

ASSETS = {("Assets", 0): 1.0}


def replace_fields(row: tuple, **overrides) -> tuple:
    """Return a copy of a raw row with fields replaced by index, e.g. ``at_7=...``."""
    return tuple(overrides.get(f"at_{index}", value) for index, value in enumerate(row))


def test_frequent_unloaded_tags_threshold_is_half_a_percent(answer):
    counts = {"Assets": 50, "assets": 993, "Edge": 5, "Rare": 2}
    facts = [
        ("f", tag, *[None] * 6, "2023q1") for tag, n in counts.items() for _ in range(n)
    ]
    actual = answer(filings.frequent_unloaded_tags, filing_nums=facts)
    assert actual == [("Edge", 5, 1000), ("assets", 993, 1000)]


def test_schema_drift_reports_header_changes_and_ragged_rows(answer):
    lines = ["tag\tadsh\tnote\tnote\tvalue\r", "a\tb", "", "a\tb\t\t\t", "a\tb\t\t\t\t"]
    filing_lines = [("q/num.txt", *line) for line in enumerate(lines, start=1)]
    filing_lines += [("q/tag.txt", 1, "tag"), ("q/sub.txt", 2, "no header")]
    assert answer(filings.filing_schema_drift, filing_lines=filing_lines) == [
        ("q/num.txt", 5, "ddate,qtrs,uom", "note", True, 3, 1, 1)
    ]


def test_unmapped_members_are_matched_by_normalized_name(answer):
    members = {
        "ASH": "Ash-Wood, Inc.",
        "ELM": "Elm Co",
        "FIR": "Fír",
        "INC": "Inc",
        "OAK": "Oak",
    }
    filers = {
        1: "ASH WOOD HOLDINGS",
        2: "Elm",
        3: "ELM GROUP",
        4: "Fir",
        5: "Corp",
        6: "Oak",
    }
    actual = answer(
        identity.match_unmapped_members,
        index_changes=[
            (seq, "2020-01-02", *member, *[None] * 3)
            for seq, member in enumerate(members.items())
        ],
        filing_subs=[
            (f"f{cik}", cik, name, *[None] * 5, "2023q1")
            for cik, name in filers.items()
        ],
        companies=[("OAK", 6)],
    )
    assert actual == [
        ("ASH", 1, 1),
        ("ELM", 2, None),
        ("FIR", 0, None),
        ("INC", 0, None),
    ]


LOOKAHEAD_INPUTS = {
    "bars": [
        make_bar("ASH", "2022-12-29", 8.0),
        make_bar("ELM", "2022-12-30", 5.0),
        make_bar("ASH", "2023-02-01", 4.0),
    ],
    "splits": [("ASH", "2023-02-01", 2.0)],
    "changes": [
        ("2020-01-02", "ASH", None),
        ("2020-01-02", "ELM", None),
        ("2023-03-01", None, "ELM"),
    ],
    "companies": [("ASH", 1)],
}


def test_audit_detects_lookahead_bias_only_in_default_mode(answer):
    assert answer(
        lookups.no_lookahead_audit,
        **LOOKAHEAD_INPUTS,
        dates=["2022-12-30", "2023-01-31"],
    ) == [
        ("default", "2022-12-30", 2, 1, 1, 1, 1, 0),
        ("strict", "2022-12-30", 2, 0, 0, 0, 0, 0),
    ]
