"""Partitioning helpers that keep shuffle task size stable as the data grows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from asknown.operators.joins import MAX_SALTED_KEYS
from asknown.storage.files import source_bytes

# Target number of source file bytes per shuffle task.
TASK_BYTES_SETTING = "spark.asknown.sourceBytesPerTask"
DEFAULT_TASK_BYTES = 8 << 20

_STORED_ROW_BYTES = 8
_SCAN_BYTES = 128 << 20


def partition_by_key(
    df: DataFrame, *keys: str, joined: Sequence[DataFrame] = ()
) -> DataFrame:
    """Repartition once for all downstream aggregations and windows that include these keys.

    Adaptive query execution sizes tasks by compressed bytes, but bars and facts are many times
    larger in a sort or a hash table. The partition count is therefore based on source file size,
    and is left to Spark only for small inputs. The size includes the source files of the
    DataFrames that will be ``joined`` in the same tasks.
    """
    n_tasks = _estimate_task_count(df, *joined)
    return df.repartition(n_tasks, *keys) if n_tasks else df.repartition(*keys)


def coalesce_scan_by_label(
    df: DataFrame, label: Column, values: Sequence[str]
) -> DataFrame:
    """Scan each ``label``'s files in a few tasks to improve partial aggregation before a shuffle.

    Spark assigns files to tasks by size, regardless of content. The label must be derived from
    the partition columns, and ``values`` must list all of its values. Small inputs are returned
    unchanged.
    """
    total_bytes = source_bytes(df)
    n_groups = min(len(values), total_bytes // _task_bytes(df))
    if n_groups < 2:
        return df
    # Use at least two, because a union of single partitions would run as one task.
    tasks_per_group = 2 + total_bytes // n_groups // _SCAN_BYTES
    groups = (df.where(label.isin(list(values[i::n_groups]))) for i in range(n_groups))
    return reduce(
        DataFrame.union, (group.coalesce(tasks_per_group) for group in groups)
    )


def is_large(df: DataFrame) -> bool:
    """Return whether the source files need more tasks than Spark would use by default."""
    return _estimate_task_count(df) is not None


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent keys that each exceed the target task size. Skip small inputs."""
    if not is_large(df):
        return []
    counts = (
        df.groupBy(key).count().where(f"count > {_task_bytes(df) // _STORED_ROW_BYTES}")
    )
    return [
        row[key]
        for row in counts.orderBy(desc("count")).limit(MAX_SALTED_KEYS).collect()
    ]


def _estimate_task_count(df: DataFrame, *others: DataFrame) -> int | None:
    spark = df.sparkSession
    required_tasks = sum(map(source_bytes, (df, *others))) // _task_bytes(df)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_small = required_tasks <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    )
    # Round up so that similarly sized DataFrames are co-partitioned and can share a shuffle.
    step = 1 << max(required_tasks.bit_length() - 3, 0)
    return (
        None
        if is_small
        else max(required_tasks + -required_tasks % step, shuffle_partitions)
    )


def _task_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
