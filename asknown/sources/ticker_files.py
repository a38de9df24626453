"""Read the per-ticker Parquet files that a downloader writes with pandas.

Files are named ``<ticker>_ohlcv.parquet``, ``_splits`` and ``_divs``. Their schemas vary: dates may
use any time unit, a single missing volume turns the column into doubles, and empty files have no
column types. Tasks therefore read the files individually and convert those with the same schema in
batches.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from asknown.functions.dates import EXCHANGE_ZONE
from asknown.reporting import log_findings
from asknown.sources.task_files import (
    SerializableFolder,
    list_files,
    repartition_files_by_size,
)
from asknown.storage.scratch import spill

log = logging.getLogger(__name__)

# Numeric columns for each kind of file, as named in the source files.
FILE_COLUMNS = {
    "ohlcv": ("Open", "High", "Low", "Close", "Volume", "Dividends", "Stock Splits"),
    "splits": ("split_ratio",),
    "divs": ("dividend_amount",),
}

_TICKS_PER_SECOND = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}
_READ_ERRORS = (OSError, KeyError, pa.ArrowException)

# Most of these files are tiny, so each task needs enough of them to amortize its startup overhead.
_OPEN_COST_BYTES = 64 << 10
_CONVERSION_BATCH_ROWS = 50_000


def plain_name(column: str) -> str:
    return column.lower().replace(" ", "_")


_NUMERIC_COLUMNS = [
    plain_name(name) for names in FILE_COLUMNS.values() for name in names
]
_ROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "ticker": pa.string(),
        "wall_seconds": pa.int64(),
        **{
            name: pa.int64() if name == "volume" else pa.float64()
            for name in _NUMERIC_COLUMNS
        },
        "fetched_at": pa.timestamp("us", "UTC"),
        "error": pa.string(),
    }
)


class TickerFiles:
    """The contents of all per-ticker files under a folder, read once.

    Missing or empty files and folders produce no rows. Unreadable files are logged and listed in
    ``unreadable`` without affecting other files.
    """

    def __init__(self, spark: SparkSession, root: str):
        folder = SerializableFolder.at(spark, root)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_files = (file for batch in batches for file in batch.to_pylist())
            for table in _read_files(folder, partition_files):
                yield from table.to_batches()

        kind = regexp_extract("path", rf"_({'|'.join(FILE_COLUMNS)})\.parquet\z", 1)
        files = spill(
            list_files(spark, root).withColumn("kind", kind).where("kind != ''")
        )
        repartitioned_files = repartition_files_by_size(
            files, opening_bytes=_OPEN_COST_BYTES
        )
        records = spill(
            repartitioned_files.mapInArrow(
                read_partition, from_arrow_schema(_ROW_SCHEMA)
            )
        )
        self._rows = records.where("error IS NULL")
        self.unreadable = records.where("error IS NOT NULL").select("error")
        log_findings(
            log, "price file(s) cannot be read", self.unreadable, logging.ERROR
        )

    def rows(self) -> DataFrame:
        """Return ``kind``, ``ticker``, ``date`` and the numeric columns for every row.

        Columns that do not apply to a row's kind are null.
        """
        date_sql = "date_from_unix_date(int(floor(wall_seconds / 86400))) AS date"
        return self._rows.selectExpr("kind", "ticker", date_sql, *_NUMERIC_COLUMNS)

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the three raw tables by name. ``fetched_at`` is the file's modification time."""
        ts_sql = f"to_utc_timestamp(timestamp_seconds(wall_seconds), '{EXCHANGE_ZONE}') AS ts"

        def select_table(kind: str, *extra_columns: str) -> DataFrame:
            numeric_columns = map(plain_name, FILE_COLUMNS[kind])
            return self._rows.where(col("kind") == kind).selectExpr(
                "ticker", ts_sql, *numeric_columns, *extra_columns
            )

        return {
            "raw_bars": select_table("ohlcv", "fetched_at"),
            "raw_splits": select_table("splits"),
            "raw_dividends": select_table("divs"),
        }


def _read_files(
    folder: SerializableFolder, files: Iterable[dict]
) -> Iterator[pa.Table]:
    batches_by_schema = defaultdict(list)
    buffered_rows = 0
    for file in files:
        try:
            with folder.system.open_input_file(folder / file["path"]) as stream:
                table = pq.ParquetFile(stream).read(use_threads=False)
        except _READ_ERRORS as error:
            yield _build_error_row(file, error)
            continue
        if table.num_rows:
            batches_by_schema[
                file["kind"], *table.schema.names, *table.schema.types
            ].append((file, table))
            buffered_rows += table.num_rows
        if buffered_rows >= _CONVERSION_BATCH_ROWS:
            yield from map(_convert_file_batch, batches_by_schema.values())
            batches_by_schema = defaultdict(list)
            buffered_rows = 0
    yield from map(_convert_file_batch, batches_by_schema.values())


def _convert_file_batch(alike: Sequence[tuple[dict, pa.Table]]) -> pa.Table:
    """Convert files of the same kind and schema as one batch, retrying individually on failure."""
    files, tables = zip(*alike)
    kind = files[0]["kind"]
    try:
        table = pa.concat_tables(tables).combine_chunks()
        file_indexes = np.repeat(
            np.arange(len(files)), [source.num_rows for source in tables]
        )
        columns = {
            field.name: pa.nulls(table.num_rows, field.type) for field in _ROW_SCHEMA
        } | {
            "kind": pa.repeat(kind, table.num_rows),
            "ticker": table["ticker"].cast(pa.string()),
            "wall_seconds": _to_wall_clock_seconds(table["date"]),
            "fetched_at": pa.array([file["modified"] for file in files]).take(
                file_indexes
            ),
        }
        for name in set(FILE_COLUMNS[kind]) & set(table.column_names):
            columns[plain_name(name)] = (
                _whole(table[name]) if name == "Volume" else table[name]
            )
        return pa.table(columns).cast(_ROW_SCHEMA)
    except _READ_ERRORS as error:
        if len(alike) == 1:
            return _build_error_row(files[0], error)
        return pa.concat_tables(_convert_file_batch([entry]) for entry in alike)


def _build_error_row(file: dict, error: Exception) -> pa.Table:
    return pa.Table.from_pylist([{"error": f"{file['path']}: {error}"}], _ROW_SCHEMA)


def _to_wall_clock_seconds(dates: pa.ChunkedArray) -> pa.Array:
    """Convert dates to seconds since 1970 in exchange local time, using the column's time unit."""
    if not pa.types.is_timestamp(dates.type):
        dates = dates.cast(pa.date32()).cast(pa.timestamp("s"))
    elif dates.type.tz:
        dates = pc.local_timestamp(
            dates.cast(pa.timestamp(dates.type.unit, EXCHANGE_ZONE))
        )
    ticks = dates.cast(pa.int64()).fill_null(0).to_numpy()
    return pa.array(
        ticks // _TICKS_PER_SECOND[dates.type.unit], mask=dates.is_null().to_numpy()
    )


def _whole(volumes: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
    """Round floating-point volumes to int64. Non-finite and out-of-range values become null."""
    if not pa.types.is_floating(volumes.type):
        return volumes
    in_range = np.abs(volumes.to_numpy()) < 2.0**63
    return pa.array(
        np.rint(np.where(in_range, volumes.to_numpy(), 0)).astype(np.int64),
        mask=~in_range,
    )
