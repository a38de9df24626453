"""Helpers for building raw test rows. All tickers and companies are fictional."""

from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from asknown import RawInputs, Store
from asknown.frames import constant_frame
from asknown.sources.tables import SCHEMAS

day = date.fromisoformat


def noon(date_str: str) -> datetime:
    return datetime.fromisoformat(date_str).replace(hour=17, tzinfo=UTC)


def make_bar(
    ticker, trade_date, close, volume=100, split=0.0, fetched="2024-01-01"
) -> tuple:
    return (
        ticker,
        noon(trade_date),
        close,
        close,
        close,
        close,
        volume,
        0.0,
        split,
        noon(fetched),
    )


def make_inputs(spark: SparkSession, *args, **kwargs) -> RawInputs:
    """Build in-memory ``RawInputs``, forwarding the arguments to ``make_raw_rows``."""
    tables = make_raw_rows(*args, **kwargs)
    table_dfs = {
        name: constant_frame(spark, tables[name], SCHEMAS[name]) for name in SCHEMAS
    }
    return RawInputs(spark, None).replacing(**table_dfs)


def make_raw_rows(
    bars=(),
    splits=(),
    filings=(),
    changes=(),
    companies=(),
    probes=(),
    dates=(),
    **tables,
) -> dict[str, list[tuple]]:
    """Build the rows of every raw table. To override a table, pass its full rows by table name.

    Splits are ``(ticker, date, ratio)``, changes ``(date, added, removed)``, companies
    ``(ticker, cik)``, probes ``(ticker, date)``, and ``dates`` are the rebalance dates.
    """
    rows_by_table = {
        "raw_bars": bars,
        "raw_splits": [
            (ticker, noon(date_str), ratio) for ticker, date_str, ratio in splits
        ],
        "filing_subs": [submission for submission, _ in filings],
        "filing_nums": [fact for _, facts in filings for fact in facts],
        "index_changes": [
            (seq, date_str, added, None, removed, None, None)
            for seq, (date_str, added, removed) in enumerate(changes)
        ],
        "ticker_map": [
            (seq, cik, ticker, None) for seq, (ticker, cik) in enumerate(companies)
        ],
        "probes": [
            (probe_id, ticker, day(date_str))
            for probe_id, (ticker, date_str) in enumerate(probes)
        ],
        "rebalance_dates": [(day(date_str),) for date_str in dates],
    }
    return dict.fromkeys(SCHEMAS, []) | rows_by_table | tables


def list_store_files(store: Store) -> set[Path]:
    """Return the paths of all files in a store on the local filesystem."""
    return set(
        filter(Path.is_file, Path(store.root.path.removeprefix("file:")).rglob("*"))
    )


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples (scalars for a single column), with dates as strings."""
    columns = columns or df.columns
    sorted_rows = df.select(*columns).orderBy(*columns).collect()
    records = [
        tuple(str(x) if isinstance(x, date) else x for x in row) for row in sorted_rows
    ]
    return [row[0] for row in records] if len(columns) == 1 else records
