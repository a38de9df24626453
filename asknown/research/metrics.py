"""Exact rank statistics for scoring predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from asknown.operators.joins import skew_join
from asknown.operators.ordered import RangePartitionedWindow


def mean_rank_correlation(df: DataFrame, x: str, y: str) -> float | None:
    """Compute the Spearman correlation of two columns per ``as_of_date``, averaged over dates.

    Dates on which either column is constant are excluded.
    """
    unpivoted = df.unpivot("as_of_date", [x, y], "column", "value")
    ranks = _compute_average_ranks(unpivoted, ["as_of_date", "column"], "value")
    for name in (x, y):
        column_ranks = ranks.where(col("column") == name)
        lookup = column_ranks.selectExpr(
            "as_of_date", f"value AS {name}", f"rank AS rank_{name}"
        )
        df = skew_join(df, lookup, ["as_of_date", name])
    stddev_product = f"stddev_pop(rank_{x}) * stddev_pop(rank_{y})"
    correlation = expr(
        f"try_divide(covar_pop(rank_{x}, rank_{y}), {stddev_product}) AS correlation"
    )
    return df.groupBy("as_of_date").agg(correlation).agg(avg("correlation")).first()[0]


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute ROC AUC from the Mann-Whitney U statistic, counting ties as one half."""
    ranks = _compute_average_ranks(
        df, [], score_col, expr(f"double(count_if({label_col})) AS hits")
    )
    u_statistic = "sum(hits * rank) - sum(hits) * (sum(hits) + 1) / 2"
    return ranks.selectExpr(
        f"try_divide({u_statistic}, sum(hits) * sum(n - hits))"
    ).first()[0]


def _compute_average_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates
) -> DataFrame:
    """Return the row count ``n`` and average ``rank`` of each distinct value in each group."""
    counts = df.groupBy(*keys, value_col).agg(expr("count(*) AS n"), *aggregates)
    ranked = (
        RangePartitionedWindow.of(counts, keys, [value_col])
        .scan(sums={"through": "n"})
        .rows
    )
    return ranked.withColumn("rank", expr("through - (n - 1) / 2"))
