"""Tests for the file and document readers. All test data, valid or malformed, is synthetic."""

from __future__ import annotations

import html
import os
import random
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from asknown.plans.documents import load_company_lists, load_page_timelines
from asknown.sources.change_pages import extract_change_tables
from asknown.sources.company_lists import parse_company_entries
from asknown.sources.constituents import explode_member_lists, read_member_lists
from asknown.sources.filing_files import NUMBERS, scan_files
from asknown.sources.landing import land_lines
from asknown.sources.market_data import normalize_bars, normalize_splits
from asknown.sources.tables import OPTIONAL_TABLES, SCHEMAS, read_table
from asknown.sources.ticker_files import TickerFiles
from tests.comparison import assert_same_rows
from tests.examples import collect_sorted

HEADER = "<tr><th>Date</th><th>Ticker added</th><th>Ticker removed</th></tr>"


@pytest.fixture
def documents(frame):
    def make_documents(kind, *bodies):
        rows = [
            (doc_id, kind, date(2024, 1, 1), body) for doc_id, body in enumerate(bodies)
        ]
        return frame(rows, SCHEMAS["fetched_docs"])

    return make_documents


def page(rows: str, header: str = HEADER, classes: str = "wide wikitable") -> str:
    return f'<table class="{classes}">{header}{rows}</table>'


@pytest.mark.parametrize("table", OPTIONAL_TABLES)
def test_missing_or_empty_optional_table_has_expected_schema(
    spark, frame, tmp_path, table
):
    empty_df = frame([], SCHEMAS[table])
    assert_same_rows(read_table(spark, str(tmp_path), table), empty_df)
    (tmp_path / f"{table}.parquet").mkdir()
    assert_same_rows(read_table(spark, str(tmp_path), table), empty_df)


def test_ticker_files_preserve_local_date_across_timestamp_units(spark, tmp_path):
    for ticker, unit in [("ASH", "ns"), ("ELM", "us"), ("FIR", "ms")]:
        dates = pd.DatetimeIndex(["2024-03-11"], name="date").as_unit(unit)
        bars = {
            "Close": [2.0],
            "Volume": [3],
            "Stock Splits": [0.0],
            "ticker": [ticker],
        }
        pd.DataFrame(bars, dates).to_parquet(tmp_path / f"{ticker}_ohlcv.parquet")
    split = {
        "date": [pd.Timestamp("2024-03-11 23:30")],
        "split_ratio": [2.0],
        "ticker": ["ASH"],
    }
    pd.DataFrame(split).to_parquet(tmp_path / "ASH_splits.parquet")
    pd.DataFrame(columns=list(split)).to_parquet(tmp_path / "ELM_splits.parquet")

    tables = TickerFiles(spark, str(tmp_path)).raw_tables()

    assert (
        collect_sorted(normalize_bars(tables["raw_bars"]), "date", "close")
        == [("2024-03-11", 2.0)] * 3
    )
    assert collect_sorted(normalize_splits(tables["raw_splits"])) == [
        ("2024-03-11", 2.0, "ASH")
    ]
    assert tables["raw_dividends"].isEmpty()


def test_ticker_files_handle_mixed_types_and_skip_corrupt_files(spark, tmp_path):
    assert TickerFiles(spark, str(tmp_path / "absent")).rows().collect() == []
    files = {
        "_A": (["1970-01-02", "1969-12-31"], "ns", [2**40, None]),
        "b:[1]": (["1970-01-02", "1500-06-01"], "us", [2**53 + 1, 0]),
    }
    for ticker, (dates, unit, volumes) in files.items():
        index = pd.Index(np.array(dates, f"datetime64[{unit}]"), name="date")
        bars_pdf = pd.DataFrame({"Volume": volumes, "ticker": ticker}, index)
        bars_pdf.to_parquet(tmp_path / f"{ticker}_ohlcv.parquet")
    (tmp_path / "CUT_ohlcv.parquet").write_bytes(b"PAR1")

    reader = TickerFiles(spark, str(tmp_path))

    assert collect_sorted(reader.rows(), "ticker", "date", "volume") == [
        ("_A", "1969-12-31", None),
        ("_A", "1970-01-02", 2**40),
        ("b:[1]", "1500-06-01", 0),
        ("b:[1]", "1970-01-02", 2**53 + 1),
    ]
    [error] = collect_sorted(reader.unreadable)
    assert error.startswith("CUT_ohlcv.parquet: ")


def test_small_ticker_files_are_batched_with_per_file_mtimes_and_errors(
    spark, tmp_path
):
    def write_ticker_file(file_id: int, close: str) -> None:
        path = tmp_path / f"{file_id}_ohlcv.parquet"
        bars = {
            "date": [date(2024, 3, 11)],
            "Close": [close],
            "ticker": [f"T{file_id}"],
        }
        pd.DataFrame(bars).to_parquet(path)
        os.utime(path, (file_id, file_id))

    n_tasks = spark.sparkContext.defaultParallelism
    file_ids = range(1, 130 * (n_tasks + 1))
    for file_id in file_ids:
        write_ticker_file(file_id, str(file_id))
    write_ticker_file(0, "n/a")

    reader = TickerFiles(spark, str(tmp_path))

    bars_df = reader.raw_tables()["raw_bars"].selectExpr(
        "close", "ticker", "unix_seconds(fetched_at) t"
    )
    assert len(bars_df.inputFiles()) <= n_tasks
    assert collect_sorted(bars_df) == [
        (file_id, f"T{file_id}", file_id) for file_id in file_ids
    ]
    assert [error.split(":")[0] for error in collect_sorted(reader.unreadable)] == [
        "0_ohlcv.parquet"
    ]


@pytest.mark.parametrize("task_bytes", [31, 300])
def test_input_splits_are_parsed_with_file_header(spark, tmp_path, caplog, task_bytes):
    header = "value\tuom\tqtrs\tddate\ttag\tadsh"
    lines = [
        header,
        *(f'{n}\tUSD\t0\t20230331\t"Assets\ta{n}' for n in range(60)),
        header,
    ]
    for folder, text in [
        ("q1", "\r\n".join(lines)),
        ("q2", "adsh\ttag\na\tb"),
        ("q3", ""),
    ]:
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "num.txt").write_text(text)

    df = scan_files(spark, str(tmp_path), NUMBERS, task_bytes)

    expected = [(None, "adsh", "tag"), *((n, f"a{n}", '"Assets') for n in range(60))]
    assert collect_sorted(df, "value", "adsh", "tag") == expected
    assert "q2/num.txt, which lacks ddate, qtrs, uom, value" in caplog.text


def test_chunked_landing_preserves_rows(spark, messy):
    lines_df = messy["filing_lines"]
    chunked_dir = land_lines(lines_df, lines_per_piece=5)
    assert list(Path(chunked_dir.removeprefix("file:")).rglob("num.txt.piece-2"))
    assert_same_rows(
        scan_files(spark, chunked_dir, NUMBERS),
        scan_files(spark, land_lines(lines_df), NUMBERS),
    )


def test_landing_rejects_path_traversal(frame):
    with pytest.raises(ValueError, match="relative"):
        land_lines(frame([("../sub.txt", 1, "adsh")], SCHEMAS["filing_lines"]))


def test_constituent_lists_are_read_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'tickers,note,date\n"ash, ELM,,ASH",x,2023-01-06\nFIR,,soon'
    )
    lists_df = read_member_lists(spark, str(tmp_path), date_column="date")
    assert collect_sorted(explode_member_lists(lists_df)) == [
        ("2023-01-06", "ASH"),
        ("2023-01-06", "ELM"),
    ]


def test_change_logs_round_trip_through_html(documents):
    rng = random.Random(6)
    header = (
        "<thead><TR><TH rowspan=2>Effective <b>date</b><TH colspan=2>Added<TH colspan=2>Removed"
        "<tr><th>Ticker<th>Security<th>Ticker<th>Name</thead>"
    )
    unrelated_tables = page("<tr><td>no</td></tr>", classes="box") + page(
        "", "<tr><th>Date added</th></tr>"
    )
    bodies, expected = [], []
    for doc_id in range(10):
        markup, row_no = "", 0
        for group in range(4):
            rowspan = rng.randint(1, 3)
            for offset in range(rowspan):
                values = [rng.choice(["ASH", "A & <B>", "É é", None]) for _ in range(4)]
                row_prefix = (
                    f"<tr><td rowspan='{rowspan}'>day&nbsp;\n{group}"
                    if offset == 0
                    else "<tr>"
                )
                markup += row_prefix + "".join(
                    f"<td> <a>{html.escape(v or '')}</a>" for v in values
                )
                row_no += 1
                expected.append((doc_id, row_no, False, f"day {group}", *values))
        bodies.append(
            unrelated_tables + page(markup, header) + page("<tr><td>too late</td></tr>")
        )

    assert (
        collect_sorted(extract_change_tables(documents("changes_page", *bodies)))
        == expected
    )


def test_parses_irregular_tables_and_flags_pages_without_change_table(documents):
    ambiguous_header = (
        "<tr><th>Date added<th>Date<th>Removed ticker name<th>Removed ticker"
    )
    bodies = [
        page("<tr><td colspan=2>wide<td>x<td>surplus<tr><td>short"),
        page("<tr><td>1<td>2<td>3<td>4", ambiguous_header),
        page(""),
        None,
        page("<tr><td>ASH<td>ELM", "<tr><th>Added ticker<th>Removed ticker"),
        page("<tr><td>1", "<tr>" + "<th>Date" * 12 + "<th>Added<th>Removed"),
    ]
    changes_df = extract_change_tables(documents("changes_page", *bodies))
    assert collect_sorted(changes_df.drop("name_added", "name_removed")) == [
        (0, 1, False, "wide", "wide", "x"),
        (0, 2, False, "short", None, None),
        (1, 1, False, "1", None, "3"),
        *((doc_id, 0, True, None, None, None) for doc_id in (3, 4, 5)),
    ]


def test_malformed_html_is_tolerated_or_fails_only_its_own_page(documents):
    fragments = [
        "",
        "<![foo[ x ]]>",
        "<![ x]>",
        f"&#{'9' * 5000};",
        f"&#{'0' * 5000}65;",
    ]
    bodies = [
        f"<p>{fragment}</p>" + page("<tr><td>day<td>ASH") for fragment in fragments
    ]
    changes_df = extract_change_tables(documents("changes_page", *bodies))
    actual = collect_sorted(changes_df, "doc_id", "failed", "ticker_added")
    assert actual == [*((doc_id, False, "ASH") for doc_id in range(4)), (4, True, None)]


def test_ciks_are_validated_by_value_without_affecting_other_entries(documents):
    cik_cases = {
        "5e9": 5 * 10**9,
        "1.0": 1,
        "9223372036854775807": 2**63 - 1,
        '"12"': 12,
        "-3": -3,
    }
    cik_cases |= dict.fromkeys(
        ["1.5", "1e30", '"5e9"', '"-3"', '"1\\n"', '"NaN"', "true", "[1]", "null"]
    )
    entries = ", ".join(
        f'"{n}": {{"cik_str": {raw_cik}}}' for n, raw_cik in enumerate(cik_cases)
    )
    duplicate_key_entry = '"last": {"cik_str": 7, "title": "a", "title": "b"}'
    df = parse_company_entries(
        documents(
            "company_map", f"{{{entries}}}", f"{{{entries}, {duplicate_key_entry}}}"
        )
    )
    ciks = [cik for *_, cik in collect_sorted(df, "doc_id", "position", "cik")]
    assert ciks == [*cik_cases.values(), *cik_cases.values(), 7]


def test_page_timelines_are_built_per_page_and_cached_with_failures_logged(
    store, documents, caplog
):
    first_page = page(
        "<tr><td>2023-02-01<td><td>ASH<tr><td>January 2, 2023<td>ash<sup>[1]</sup>"
    )
    second_page = page("<tr><td>2023-01-09<td>ASH<tr><td>undated<td>ELM")
    expected = [(0, "ASH", "2023-01-02", "2023-02-01"), (1, "ASH", "2023-01-09", None)]
    with store.update() as draft:
        pages_df = documents("changes_page", first_page, second_page, "<p>moved</p>")
        assert collect_sorted(load_page_timelines(draft, pages_df)) == expected
    assert "1 page(s) have no change table: 2" in caplog.text

    with store.update() as draft:
        new_pages_df = documents("changes_page", second_page)
        assert collect_sorted(load_page_timelines(draft, new_pages_df)) == expected
        assert collect_sorted(
            load_page_timelines(draft, new_pages_df, force=True), "entry_date"
        ) == ["2023-01-09"]


def test_company_lists_preserve_source_order_and_record_rejects(store, documents):
    payload = """{"9": {"cik_str": 5000000001, "ticker": " ash", "title": "\\u00c9"},
                  "1": {"cik_str": "n/a"}, "1": "{\\"cik_str\\": 1}",
                  "0": {"cik_str": "007", "title": null}}"""
    lists_df = documents(
        "company_map", payload, payload[:-1], "{}", f"{payload} trailing", "[]"
    )
    expected = [(0, 5000000001, " ash", "É"), (3, 7, None, None)]

    with store.update() as draft:
        assert (
            collect_sorted(
                load_company_lists(draft, lists_df).drop("doc_id", "fetched_on")
            )
            == expected
        )
    with store.update() as draft:
        assert load_company_lists(draft, documents("company_map")).count() == 2

    rejected = collect_sorted(
        store.open().read("rejected_listings"), "doc_id", "position"
    )
    assert rejected == [(0, 1), (0, 2), (1, None), (3, None), (4, None)]
    assert store.open().number == 1
