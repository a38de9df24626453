"""Window computations over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from asknown.storage.scratch import materialize

NamedExprs = Mapping[str, Column | str] | None


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Keep each group's top ``n`` rows by descending ``order``, with nulls last.

    Spark applies the limit on both sides of the shuffle, so a skewed group sends only ``n`` rows
    from each task. ``rank`` optionally names an output column for the row number, starting at 1.
    """
    order_desc = ", ".join(f"{column} DESC" for column in order)
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_desc})"
    )
    top_rows = df.selectExpr("*", f"{row_number_expr} AS _place").where(
        f"_place <= {n}"
    )
    return (
        top_rows.withColumnRenamed("_place", rank) if rank else top_rows.drop("_place")
    )


@dataclass(frozen=True)
class SimpleGroupWindow:
    """Running sums, lags and leads using standard windows, for groups known to fit in one task."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def where(self, condition: Column | str) -> SimpleGroupWindow:
        return replace(self, rows=self.rows.where(condition))

    def scan(
        self, sums: NamedExprs = None, lags: NamedExprs = None, leads: NamedExprs = None
    ) -> SimpleGroupWindow:
        """Add running sums (current row included), lags and leads, keyed by output column name."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        new_columns = {
            name: zeroifnull(F.sum(x).over(running_window))
            for name, x in (sums or {}).items()
        }
        new_columns |= {name: lag(x).over(window) for name, x in (lags or {}).items()}
        new_columns |= {name: lead(x).over(window) for name, x in (leads or {}).items()}
        return replace(self, rows=self.rows.withColumns(new_columns))


@dataclass(frozen=True)
class RangePartitionedWindow:
    """An exact equivalent of ``SimpleGroupWindow`` for groups that may not fit in one task.

    Rows are range-partitioned by group and order into partitions (``_slice``) of similar size.
    Windows run within each partition, and their results are combined with summaries of the
    group's other partitions. ``order`` must be ascending and unique within a group.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> RangePartitionedWindow:
        # Range boundaries are sampled, so materialize to keep them stable across multiple reads.
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
        return cls(materialize(partitioned), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: Column | str) -> RangePartitionedWindow:
        """Filter rows before another scan, preserving their partition assignments."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def scan(
        self, sums: NamedExprs = None, lags: NamedExprs = None, leads: NamedExprs = None
    ) -> RangePartitionedWindow:
        local_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        sort_key = struct(*self.order)
        summary_exprs = []
        carry_exprs = []
        new_columns = {}

        for name, column in (sums or {}).items():
            summary_exprs.append(F.sum(column).alias(name))
            preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
            carry_exprs.append(F.sum(name).over(preceding_window).alias(name))
            local_sum = F.sum(column).over(
                local_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            new_columns[name] = zeroifnull(local_sum) + zeroifnull(f"_carried.{name}")

        for columns, boundary_agg, offset_fn in (
            (lags, max_by, lag),
            (leads, min_by, lead),
        ):
            for name, column in (columns or {}).items():
                summary_exprs.append(boundary_agg(column, sort_key).alias(name))
                carry_exprs.append(offset_fn(name).over(summary_window).alias(name))
                at_boundary = offset_fn("_slice").over(local_window).isNull()
                carried_value = when(at_boundary, col(f"_carried.{name}"))
                new_columns[name] = carried_value.otherwise(
                    offset_fn(column).over(local_window)
                )

        # Only a partition's first and last groups can cross its boundaries, so the broadcast
        # table has at most two rows per shuffle partition.
        join_key = struct(*self.keys, "_slice")
        adjacent_partition = coalesce(
            lag("_slice").over(summary_window), lead("_slice").over(summary_window)
        )
        boundaries = (
            self.sliced.groupBy(*self.keys, "_slice")
            .agg(*summary_exprs)
            .select(
                join_key.alias("_piece"),
                struct(*carry_exprs).alias("_carried"),
                adjacent_partition,
            )
            .toDF("_piece", "_carried", "_neighbour")
            .where("_neighbour IS NOT NULL")
        )
        joined = self.sliced.withColumn("_piece", join_key).join(
            broadcast(boundaries), "_piece", "left"
        )
        return replace(
            self, sliced=joined.withColumns(new_columns).drop(*boundaries.columns)
        )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add 1-based row numbers within groups of any size, by ascending ``order``, nulls first."""
    return (
        RangePartitionedWindow.of(df, keys, order)
        .scan(sums={output_column: lit(1)})
        .rows
    )
