"""Schema validation, writers and readers for the price table.

A stock split changes ``close_adj`` for a ticker's entire history, which spans every partition. To
avoid rewriting those files, the ticker is recorded in ``late_splits``, its ``close_adj`` is
recomputed on read, and the next compaction persists the result.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, input_file_name, lit, xxhash64

from asknown.functions.dates import month_label
from asknown.operators.partitioning import coalesce_scan_by_label
from asknown.operators.splits import split_factor, collect_splits_by_ticker
from asknown.storage.files import source_bytes
from asknown.storage.store import DraftRelease, TableLayout, Release

PRICES = "prices"
PRICE_TYPES = {
    "date": "date",
    "ticker": "string",
    "open": "double",
    "high": "double",
    "low": "double",
    "close_unadj": "double",
    "close_adj": "double",
    "volume": "bigint",
    "volume_zero": "boolean",
    "price_gap_flag": "boolean",
}
PARTITIONINGS = ("date", "month")
LATE_SPLITS = TableLayout("late_splits", sort_by=("ticker",))

# Broadcast the late splits table up to this size on disk to avoid a shuffle when reading prices.
MAX_BROADCAST_SPLIT_BYTES = 4 << 20

# Download metadata, stored with the price columns for later merges and hidden from readers.
DOWNLOAD_COLUMN = "download"
_DOWNLOAD_TYPE = "struct<fetched_at:timestamp,ts:timestamp,stock_splits:double>"
_STORED_TYPES = {**PRICE_TYPES, DOWNLOAD_COLUMN: _DOWNLOAD_TYPE}
_STORED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _STORED_TYPES.items()
)


class PriceSchemaError(ValueError):
    """Raised when a DataFrame violates the price schema. ``column`` names the offending column."""

    def __init__(self, reason: str, column: str, n_bad_cells: int = 0):
        super().__init__(f"price column {column!r} {reason}")
        self.column = column
        self.n_bad_cells = n_bad_cells


def conform_prices(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast and reorder columns to match the price schema, or raise ``PriceSchemaError``.

    Apart from the columns in ``keep``, ``df`` must have exactly the price columns, and every
    non-null value must be castable. Validation scans the data only if a column's type differs.
    """
    for name in PRICE_TYPES:
        if name not in df.columns:
            raise PriceSchemaError("is missing", name)
    for name in df.columns:
        if name not in (*PRICE_TYPES, *keep) or df.columns.count(name) > 1:
            raise PriceSchemaError("is unexpected", name)

    cast_columns = [
        name for name, dtype in PRICE_TYPES.items() if (name, dtype) not in df.dtypes
    ]
    if cast_columns:
        counts = df.selectExpr(
            *(_count_cast_failures_sql(df, name) for name in cast_columns)
        ).first()
        for name, n_failures in zip(cast_columns, counts):
            if n_failures:
                reason = f"has {n_failures} cell(s) that do not convert to {PRICE_TYPES[name]}"
                raise PriceSchemaError(reason, name, n_failures)
    return df.selectExpr(
        *(f"{_build_cast_sql(df, name)} {name}" for name in PRICE_TYPES), *keep
    )


def write_prices(
    draft: DraftRelease,
    df: DataFrame,
    partition_by: str = "date",
    replacing: DataFrame | None = None,
) -> None:
    """Validate a batch and upsert it into the price table by ticker and date.

    Other tickers' rows on the same dates are preserved, and rewriting a batch is idempotent.
    ``partition_by`` applies only to a new table; an existing table keeps its partitioning.
    See ``DraftRelease.merge`` for ``replacing``.
    """
    partition_by = draft.partition_column(PRICES) or partition_by
    if replacing is not None:
        _, replacing = _prepare_for_write(replacing, partition_by)
    draft.merge(*_prepare_for_write(df, partition_by), ["ticker", "date"], replacing)


def replace_prices(
    draft: DraftRelease, df: DataFrame, partition_by: str = "date"
) -> None:
    """Validate ``df`` and overwrite the price table with it."""
    draft.replace(*_prepare_for_write(df, partition_by))
    draft.drop(LATE_SPLITS.name)


def record_late_splits(
    draft: DraftRelease, tickers: DataFrame, splits: DataFrame
) -> None:
    """Record the splits to apply on read for ``tickers`` and all previously recorded tickers."""
    existing_tickers = draft.read(LATE_SPLITS.name, or_empty="ticker string").select(
        "ticker"
    )
    all_tickers = existing_tickers.union(tickers.select("ticker")).distinct()
    draft.replace(
        LATE_SPLITS,
        all_tickers.join(collect_splits_by_ticker(splits), "ticker", "left"),
    )


def read_prices(
    release: Release,
    start: date | None = None,
    end: date | None = None,
    downloads: bool = False,
) -> DataFrame:
    """Read prices in an optional inclusive date range. A missing table is read as empty."""
    df = apply_late_splits(
        release, release.read_days(PRICES, "date", start, end, _STORED_SCHEMA)
    )
    return df.select(*(_STORED_TYPES if downloads else PRICE_TYPES))


def read_price_periods(release: Release, periods: Collection[str]) -> DataFrame:
    """Read prices and download metadata from partitions overlapping the given days or months."""
    requested = set(periods)
    months = {period[: len("2022-03")] for period in periods}
    partitions = (
        value
        for value in release.partitions(PRICES)
        if value in requested or value in months or value[: len("2022-03")] in requested
    )
    df = release.read(PRICES, partitions, _STORED_SCHEMA)
    return apply_late_splits(release, df).select(*_STORED_TYPES)


def read_whole_months(
    release: Release, months: Collection[str] | None = None
) -> DataFrame:
    """Read prices for all or selected months, coalescing daily scans for monthly aggregation."""
    month_len = len("2022-03")
    partition_column = release.partition_column(PRICES)
    partitions = [
        x
        for x in release.partitions(PRICES)
        if months is None or x[:month_len] in months
    ]
    df = release.read(PRICES, partitions, _STORED_SCHEMA).select(*PRICE_TYPES)
    if partition_column == "date":
        month = TableLayout(PRICES, partition_column).partition_value.substr(
            1, month_len
        )
        df = coalesce_scan_by_label(
            df, month, sorted({value[:month_len] for value in partitions})
        )
    return apply_late_splits(release, df)


def read_prices_by_file(release: Release) -> DataFrame:
    """Read prices and download metadata, adding a hash of the source file name as ``file``."""
    df = release.read(PRICES, or_empty=_STORED_SCHEMA).select(*_STORED_TYPES)
    return apply_late_splits(
        release, df.withColumn("file", xxhash64(input_file_name()))
    )


def apply_late_splits(release: Release, df: DataFrame) -> DataFrame:
    """Recompute ``close_adj`` for tickers with splits recorded after their rows were written."""
    if not release.has(LATE_SPLITS.name):
        return df
    splits = release.read(LATE_SPLITS.name).withColumn("_is_late", lit(True))
    if source_bytes(splits) <= MAX_BROADCAST_SPLIT_BYTES:
        splits = broadcast(splits)
    factor = split_factor("date", f"DATE '{date.max}'")
    close_adj = expr(f"if(_is_late, try_divide(close_unadj, {factor}), close_adj)")
    return (
        df.join(splits, "ticker", "left")
        .withColumn("close_adj", close_adj)
        .select(*df.columns)
    )


def _prepare_for_write(
    df: DataFrame, partition_by: str
) -> tuple[TableLayout, DataFrame]:
    if partition_by not in PARTITIONINGS:
        raise ValueError(
            f"prices are partitioned by one of {PARTITIONINGS}, not {partition_by!r}"
        )
    if (DOWNLOAD_COLUMN, _DOWNLOAD_TYPE) in df.dtypes:
        prices = conform_prices(df, keep=[DOWNLOAD_COLUMN])
    else:
        prices = conform_prices(df).withColumn(
            DOWNLOAD_COLUMN, lit(None).cast(_DOWNLOAD_TYPE)
        )
    if partition_by == "month":
        prices = prices.withColumn("month", month_label("date"))
    return TableLayout(PRICES, partition_by, ("ticker", "date")), prices


def _build_cast_sql(df: DataFrame, column: str) -> str:
    if dict(df.dtypes)[column] == PRICE_TYPES[column]:
        return column
    cast_sql = f"try_cast({column} AS {PRICE_TYPES[column]})"
    try:
        df.selectExpr(cast_sql)
    except AnalysisException:
        return f"CAST(NULL AS {PRICE_TYPES[column]})"
    return cast_sql


def _count_cast_failures_sql(df: DataFrame, column: str) -> str:
    return f"count_if({column} IS NOT NULL AND {_build_cast_sql(df, column)} IS NULL)"
