"""Parse each page's HTML into a grid of cell text for ``change_pages``."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import takewhile, zip_longest

import pandas as pd

GRID_SCHEMA = "doc_id bigint, names array<string>, rows array<array<string>>"

TABLE_CLASS = "wikitable"
MAX_HEADER_CELLS_SEARCHED = 12

# The HTML standard's limits on colspan and rowspan.
_MAX_SPAN = {"colspan": 1000, "rowspan": 65534}

# Matches decimal character references far beyond the Unicode range, which Python can fail to parse.
_OVERSIZED_CHAR_REF = re.compile(r"&#0*+[0-9]{8,}+;?")


@dataclass
class _Cell:
    is_header: bool
    colspan: int
    rowspan: int
    text: str = ""


@dataclass
class _Table:
    classes: list[str]
    rows: list[list[_Cell]] = field(default_factory=list)
    row_open: bool = False
    cell: _Cell | None = None


class _TableParser(HTMLParser):
    """Collects a page's tables in document order. End tags of rows and cells are optional."""

    def __init__(self):
        super().__init__()
        self.tables: list[_Table] = []
        self._open: list[_Table] = []

    def parse_marked_section(self, i, report=1):
        """Treat ``<![`` as the start of a comment ending at the next ``>``, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in attrs}
        if tag == "table":
            self.tables.append(_Table(attributes.get("class", "").split()))
            self._open.append(self.tables[-1])
        elif self._open and tag in ("tr", "th", "td"):
            table = self._open[-1]
            if tag == "tr" or not table.row_open:
                table.rows.append([])
            table.row_open, table.cell = True, None
            if tag != "tr":
                table.cell = _Cell(
                    tag == "th", *(_parse_span(attributes, name) for name in _MAX_SPAN)
                )
                table.rows[-1].append(table.cell)

    def handle_endtag(self, tag):
        if self._open and tag == "table":
            self._open.pop()
        elif self._open and tag in ("tr", "th", "td"):
            self._open[-1].cell = None
            self._open[-1].row_open &= tag != "tr"

    def handle_data(self, data):
        for table in self._open:
            if table.cell:
                table.cell.text += data


def _parse_span(attributes: dict[str, str], name: str) -> int:
    try:
        return min(max(int(attributes.get(name, "")), 1), _MAX_SPAN[name])
    except ValueError:
        return 1


def _is_change_table(table: _Table) -> bool:
    headers = [cell.text for row in table.rows for cell in row if cell.is_header]
    header_text = " ".join(headers[:MAX_HEADER_CELLS_SEARCHED]).lower()
    return (
        TABLE_CLASS in table.classes
        and "added" in header_text
        and "removed" in header_text
    )


def _expand_spans(rows: list[list[_Cell]]) -> list[list[str]]:
    grid: list[dict[int, str]] = [{} for _ in rows]
    for row_index, row in enumerate(rows):
        start_column = 0
        for cell in row:
            while start_column in grid[row_index]:
                start_column += 1
            for spanned_row in grid[row_index : row_index + cell.rowspan]:
                for column in range(start_column, start_column + cell.colspan):
                    spanned_row.setdefault(column, cell.text)
    return [
        [row.get(column, "") for column in range(max(row, default=-1) + 1)]
        for row in grid
    ]


def _parse_change_grid(body: str | None) -> tuple[list[str], list[list[str]]]:
    parser = _TableParser()
    try:
        parser.feed(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", body or ""))
        parser.close()
    except (AssertionError, ValueError):
        return [], []
    rows = next((table.rows for table in parser.tables if _is_change_table(table)), [])
    grid = _expand_spans(rows)
    num_header_rows = len(
        list(takewhile(lambda row: all(cell.is_header for cell in row), rows))
    )
    column_names = [
        " ".join(parts).lower()
        for parts in zip_longest(*grid[:num_header_rows], fillvalue="")
    ]
    return column_names, grid[num_header_rows:]


def change_grids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map ``(doc_id, body)`` to its change table's column ``names`` and ``rows``, if it has one."""
    for pages in batches:
        grids = [
            (doc_id, *_parse_change_grid(body))
            for doc_id, body in pages.itertuples(index=False)
        ]
        yield pd.DataFrame(grids, columns=["doc_id", "names", "rows"])
