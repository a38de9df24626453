"""Apply vectorized functions to a DataFrame in size-bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from asknown.llm.arrays import lengths_to_offsets
from asknown.shipping import ship_package

# Keep slices small: intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 1 << 20

# Spark's default allows 64 MB per batch, and several copies of a batch are held off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

Columns = Sequence[pa.Array | np.ndarray | Sequence]

_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of rows. It must return columns matching ``schema``."""
    return map_partitions(df, lambda slices: map(func, slices), schema, slice_bytes)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each partition's slices to any number of output batches matching ``schema``.

    A slice is never empty and contains at most ``slice_bytes`` of text, excluding its last row.
    """
    _configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in _slice_batch(batch, slice_bytes)
        )
        for columns in func(slices):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to columns matching ``schema``. The caller must bound the group size."""
    _configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        columns = func(pa.concat_batches(group.to_batches()))
        return pa.Table.from_batches([_to_record_batch(columns, arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def iterate_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. The setting must persist because plans run lazily."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_bytes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in _TEXT_TYPES:
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    slice_ids = lengths_to_offsets(row_bytes)[:-1] // slice_bytes
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, lengths)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
