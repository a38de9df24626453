"""Check the parsed sample change pages against a reference parser that requires closed HTML tags."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from asknown.operators.membership import normalize_changes
from asknown.queries import membership
from tests.examples import collect_sorted
from tests.test_membership import compute_expected_membership

COLUMN_PATTERNS = [
    "(?=.*date)",
    "(?=.*added)(?=.*ticker)",
    "(?=.*added)(?=.*(security|name))",
    "(?=.*removed)(?=.*ticker)",
    "(?=.*removed)(?=.*(security|name))",
]


def elements(tag: str, markup: str) -> list[tuple[str, str]]:
    return re.findall(rf"(?is)<{tag}\b([^>]*)>(.*?)</{tag}>", markup)


def extract_text(markup: str) -> str:
    return " ".join(html.unescape(re.sub("<[^>]*>", "", markup)).split())


def parse_change_rows(body: str) -> list[tuple] | None:
    for attributes, table in elements("table", body):
        headers = " ".join(
            extract_text(cell) for _, cell in elements("th", table)[:12]
        ).lower()
        if "wikitable" in attributes and "added" in headers and "removed" in headers:
            break
    else:
        return None
    rows, grid = [row for _, row in elements("tr", table)], {}
    for y, row in enumerate(rows):
        for attributes, cell in elements("t[dh]", row):
            spans = dict(re.findall(r'(row|col)span="?(\d+)', attributes))
            x = next(x for x in range(99) if (y, x) not in grid)
            for dy in range(int(spans.get("row", 1))):
                grid |= {
                    (y + dy, x + dx): extract_text(cell)
                    for dx in range(int(spans.get("col", 1)))
                }
    n_header_rows = next(y for y, row in enumerate(rows) if elements("td", row))
    column_indexes = {}
    for x in range(20):
        name = " ".join(grid.get((y, x), "") for y in range(n_header_rows)).lower()
        column_indexes.setdefault(
            next(
                (pattern for pattern in COLUMN_PATTERNS if re.match(pattern, name)),
                None,
            ),
            x,
        )
    if COLUMN_PATTERNS[0] not in column_indexes:
        return None
    return [
        tuple(
            grid.get((y, column_indexes.get(pattern))) or None
            for pattern in COLUMN_PATTERNS
        )
        for y in range(n_header_rows, len(rows))
    ]


def test_change_tables_match_reference(spark, data_root):
    data_dir, expected = data_root / "sf0.01", []
    for page in pq.read_table(data_dir / "fetched_docs.parquet").to_pylist():
        if page["kind"] == "changes_page":
            rows = parse_change_rows(page["body"] or "")
            page_rows = [
                (page["doc_id"], n, False, *row) for n, row in enumerate(rows or [], 1)
            ]
            expected += page_rows or [(page["doc_id"], 0, True, *[None] * 5)]
    assert collect_sorted(
        membership.extract_change_tables(spark, str(data_dir))
    ) == sorted(expected)


def test_page_timelines_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    logs = defaultdict(list)
    changes_df = normalize_changes(membership.extract_change_tables(spark, data_dir))
    columns = "doc_id", "row_no", "date", "ticker_added", "ticker_removed"
    for doc_id, _, *change in collect_sorted(changes_df, *columns):
        logs[doc_id].append(change)
    expected = [
        (doc_id, *interval)
        for doc_id, log in logs.items()
        for interval in compute_expected_membership(log)[0]
    ]
    assert Counter(
        collect_sorted(membership.membership_from_pages(spark, data_dir))
    ) == Counter(expected)
