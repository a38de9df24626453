"""Generate small random raw tables with many ties, nulls, duplicates and boundary values.

All data is synthetic, including the deliberately corrupted lines and documents.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from asknown.operators.statements import FLOW_TAGS, INSTANT_TAGS
from asknown.sources.filing_files import NUMBERS, SUBMISSIONS
from asknown.sources.tables import SCHEMAS

TICKERS = ["AA", "BB.B", "CC-A", "DD", "EE", "MM", "NN", "OO", "PP", "ZZ"]
EDGE_CASE_TICKERS = ["aa", " AA", "", "ÉÉ"]
COMPANIES = [5_000_000_000 + n for n in range(7)]
NAMES = [
    "Ash Co.",
    "ASH, INC",
    "Birch Group",
    "birch ltd",
    "Éclair 3",
    "Eclair 3",
    "Corp",
    None,
]
ANCHOR_DAYS = [
    *(date(year, 1, 31) for year in (2021, 2022, 2023)),
    *(date(year, 12, 31) for year in (2021, 2022, 2023, 2024)),
    *(date(2024, 3, 10), date(2024, 6, 30), date(2024, 10, 31)),
]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
BAD_DAYS = [None, 0, 202301, 20230231, 20231301, 120230101, -20230101]


def write_messy_tables(output_dir: Path, seed: int) -> None:
    generator = _MessyTableGenerator(random.Random(seed))
    for name in SCHEMAS:
        write_table(output_dir, name, getattr(generator, name)())


def write_table(output_dir: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
    )


class _MessyTableGenerator:
    def __init__(self, rng: random.Random):
        self.rng, self.pick = rng, rng.choice
        self._filings = [self._filing(n) for n in range(220)]

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.1):
        return self.pick(edge_cases) if self.rng.random() < edge_case_rate else default

    def day(self) -> date:
        return self.pick(ANCHOR_DAYS) + timedelta(
            self.pick([-91, -12, -11, -10, -2, -1, 0, 1, 3])
        )

    def instant(self, day: date | None = None) -> datetime | None:
        day = day or self.day()
        hour, second = self.pick([(0, 0), (16, 0), (16, 1), (23, 0)])
        local_ts = datetime(
            *day.timetuple()[:3], hour, 0, second, tzinfo=ZoneInfo("America/New_York")
        )
        return self.mostly(local_ts.astimezone(UTC), [None], 0.03)

    def ticker(self) -> str:
        return self.mostly(self.pick(TICKERS), EDGE_CASE_TICKERS)

    def cell(self) -> str | None:
        ticker = self.pick([*TICKERS, "QQ", "RR", "NANO", "NONE.A"])
        edge_cases = [
            None,
            "",
            "—",
            "n/a",
            " None\t",
            "<NA>",
            "1A",
            "N/A x",
            f"\xa0{ticker.lower()} |",
        ]
        return self.mostly(ticker, edge_cases, 0.3)

    def date_text(self) -> str | None:
        day = self.day() - timedelta(self.pick([0, 0, 400]))
        long_date = f"{day:%B} {day.day}, {day.year}"
        valid = [
            str(day),
            long_date,
            long_date.upper(),
            f"\xa0{day}\n",
            f"{day:%B %d, %Y}",
        ]
        invalid = [
            None,
            "",
            f"{day}[1]",
            "February 30, 2022",
            "Mar 5, 2022",
            "2022-3-5",
            "2022-02-30",
        ]
        return self.mostly(self.pick(valid), invalid)

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.rng.sample(rows, len(rows) // 8)
        self.rng.shuffle(rows)
        return rows

    def raw_bars(self) -> list[tuple]:
        def random_price():
            return self.mostly(
                self.pick([10.0, 10.0, 10.5, 15.0, 20.0, 5.0, 31.0]), BAD_NUMBERS
            )

        fetch_times = [
            datetime(2024, month, 1, tzinfo=UTC) for month in (9, 10, 10, 11, 12)
        ]
        return self.with_repeats(
            [
                (
                    self.ticker(),
                    self.instant(),
                    random_price(),
                    random_price(),
                    random_price(),
                    random_price(),
                )
                + (self.pick([0, 100, 2**40, None]), 0.0)
                + (
                    self.mostly(0.0, [2.0, 0.5, None, math.nan], 0.2),
                    self.pick(fetch_times),
                )
                for _ in range(900)
            ]
            + [("RR", self.instant(), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, fetch_times[-1])]
        )

    def raw_splits(self) -> list[tuple]:
        ratios = [2.0, 0.5, 3.0, 1.0, *BAD_NUMBERS[:1]]
        return self.with_repeats(
            [
                (
                    self.ticker(),
                    self.instant(),
                    self.mostly(self.pick(ratios), BAD_NUMBERS),
                )
                for _ in range(70)
            ]
        )

    raw_dividends = raw_splits

    def _filing(self, index: int) -> tuple:
        filed = self.day()
        period = date(filed.year, 3 * ((filed.month - 1) // 3) + 1, 1) - timedelta(1)
        period -= timedelta(self.pick([0, 0, 80, 91, 100, 182, 273, 300]))
        return (
            f"{self.rng.randrange(100):02d}-{index}",
            self.mostly(self.pick(COMPANIES[:1] * 3 + COMPANIES), [None], 0.03),
            self.pick(NAMES),
            self.mostly(
                self.pick(["10-Q", "10-K", "10-Q/A", "10-K/A"]), ["8-K", "10-q", None]
            ),
            self.mostly(int(f"{period:%Y%m%d}"), BAD_DAYS),
            self.mostly(int(f"{filed:%Y%m%d}"), [20221230] * 20 + BAD_DAYS, 0.25),
            0,
            self.instant(filed),
            f"{filed.year}q{(filed.month + 2) // 3}",
        )

    def filing_subs(self) -> list[tuple]:
        return self._filings

    def filing_nums(self) -> list[tuple]:
        rows = [("orphan", "Assets", 20220101, 0, "USD", 1.0, None, None, "2022q1")]
        for adsh, cik, _, _, period, _, _, _, quarter in self._filings:
            durations = [1] * 12 + [2, 3, None] + [4] * ((cik or 0) % 3)
            facts = [(tag, self.pick(durations)) for tag in FLOW_TAGS.values()]
            facts += [
                (tag, 0)
                for tag in [*INSTANT_TAGS.values(), "Goodwill", "assets", "Own"]
            ]
            for tag, qtrs in self.rng.choices(facts, k=self.pick([0, 1, 8, 40, 40])):
                value = self.pick([0.1, 0.2, -0.3, 7.9, 40.0, 100.0, 2500.0])
                rows.append(
                    (
                        adsh,
                        tag,
                        self.mostly(period, [20200630, 20201231, *BAD_DAYS], 0.2),
                        qtrs,
                    )
                    + (self.mostly("USD", ["shares", "EUR", None], 0.3),)
                    + (
                        self.mostly(
                            value, [*BAD_NUMBERS, 2.0**63 if qtrs == 0 else 1.0]
                        ),
                    )
                    + (self.mostly(None, ["", "Region=North"], 0.3), None)
                    + (self.mostly(quarter, ["2020q1"], 0.02),)
                )
        return self.with_repeats(rows)

    def filing_lines(self) -> list[tuple]:
        integers = [
            " +7 ",
            "-0",
            "300",
            "1.0",
            "1e2",
            "x",
            "٣",
            "9" * 19,
            "\xa01",
            "",
            "007",
        ]
        integers += ["20230331"] * 9
        values_by_column = {
            "adsh": ["a1", "a2", "a3", "", " a1"],
            "name": ['"Unclosed', "Ash\rCo", "é", ""],
            "form": ["10-K", "10-Q/A", "10-Q", "8-K"],
            "tag": ["Assets", "Revenues", "Assets "],
            "value": [
                "1.",
                ".5",
                " -1E3 ",
                "1,204",
                "NaN",
                "1e999",
                "1d",
                "0x10",
                "",
                "2.50",
            ],
        }
        rows = [("README", 1, "no folder")]
        for index in range(14):
            delivery = self.pick(["a", "b c/d+[e]%2F#?{é}", "at 12:30", "_f"])
            folder = f"{delivery}/{2022 + index // 4}q{index % 4 + 1}"
            folder = {0: "a/_staging", 1: "z/2023q1", 2: "z/2024q1"}.get(index, folder)
            rows.append((f"{folder}/tag.txt", 1, "tag"))
            for file_spec in self.mostly((SUBMISSIONS, NUMBERS), [(), (NUMBERS,)]):
                header = [
                    *file_spec.columns,
                    *self.rng.sample(["x", "", "adsh", "Y"], self.pick([0, 2])),
                ]
                self.rng.shuffle(header)
                header = self.mostly(header, [header[1:]])
                lines = ["\t".join(header)]
                for _ in range(12):
                    row = [
                        self.pick(values_by_column.get(column, integers))
                        for column in header
                    ]
                    malformed_rows = [row[:2], [*row, "more"], [], ["", ""], header]
                    lines.append("\t".join(self.mostly(row, malformed_rows, 0.3)))
                line_ending, first_line_no = self.pick(["", "", "\r"]), self.mostly(
                    1, [2], 0.05
                )
                path = f"{folder}/{file_spec.name}"
                rows += [
                    (path, n, line + line_ending)
                    for n, line in enumerate(lines, first_line_no)
                ]
        return rows

    def index_changes(self) -> list[tuple]:
        return [
            (seq, self.date_text(), self.cell(), self.pick(NAMES))
            + (self.pick([None, self.cell()]), self.pick(NAMES), None)
            for seq in self.rng.sample(range(-(2**21), 2**22), 200)
        ]

    def member_lists(self) -> list[tuple]:
        def random_ticker_list() -> str:
            return ",".join([*(self.cell() or "" for _ in range(5)), '"OLD', "OLD"])

        rows = [
            (self.date_text(), self.mostly(random_ticker_list(), [None, ""]))
            for _ in range(20)
        ]
        return self.with_repeats(rows)

    def ticker_map(self) -> list[tuple]:
        return [
            (
                seq,
                self.pick(COMPANIES),
                self.mostly(self.ticker(), [None]),
                self.pick(NAMES),
            )
            for seq in self.rng.sample(range(100), 14)
        ]

    def fetched_docs(self) -> list[tuple]:
        def random_entry():
            cik = self.pick(COMPANIES[:2])
            edge_cases = [
                str(cik),
                f"00{cik}",
                None,
                "n/a",
                "-5",
                " 5",
                1.5,
                True,
                2**63,
                str(2**63),
            ]
            entry = {
                "cik_str": self.mostly(cik, edge_cases, 0.4),
                "ticker": self.ticker(),
            }
            entry_with_title = {**entry, "title": self.pick(NAMES)}
            return self.mostly(entry_with_title, [entry, {"cik_str": 1}, 3, None])

        rows = [(0, "changes_page", date(2024, 1, 1), None)]
        for doc_id in range(1, 25):
            body = json.dumps(
                {str(key): random_entry() for key in self.rng.sample(range(30), 4)}
            )
            invalid_bodies = [
                None,
                "",
                "{}",
                body[:-1],
                f"[{body}]",
                f"{body} x",
                "null",
            ]
            fetched_on = date(2024, self.rng.randint(1, 6), 1)
            rows.append(
                (
                    doc_id,
                    "company_map",
                    fetched_on,
                    self.mostly(body, invalid_bodies, 0.3),
                )
            )
        return rows

    def probes(self) -> list[tuple]:
        return [
            (
                n,
                self.mostly(self.ticker(), [None, "QQ", "??"]),
                self.mostly(self.day(), [None]),
            )
            for n in range(700)
        ]

    def rebalance_dates(self) -> list[tuple]:
        return [(day,) for day in [date(2019, 1, 5), date(2022, 1, 3), *ANCHOR_DAYS]]
