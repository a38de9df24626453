"""Metrics for lookahead bias: information that a backtest would use before it was public."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from asknown.operators.calendar import Calendar

# Snapshot columns subject to lookahead, keyed by the name of their diff count column.
LOOKAHEAD_COLUMNS = {
    "n_close_adj": "close_adj",
    "n_last_trading_date": "last_trading_date",
    "n_is_delisted": "is_delisted",
    "n_exit_date": "sp500_exit_date",
}

RELATIVE_TOLERANCE = 1e-9


def count_snapshot_diffs(
    earlier: DataFrame, later: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the snapshots that differ between two runs, grouped by ``by`` and date.

    Each column subject to lookahead is counted separately. ``n_other`` covers the remaining
    columns and any snapshot present in only one run.
    """
    dtypes = dict(later.dtypes)

    def build_diff_condition(name: str) -> str:
        old, new = f"earlier.{name}", f"later.{name}"
        if dtypes[name] != "double":
            return f"NOT {old} <=> {new}"
        is_close = f"abs({old} - {new}) <= {RELATIVE_TOLERANCE} * greatest(abs({old}), abs({new}))"
        return f"({old} <=> {new} OR {is_close}) IS NOT TRUE"

    conditions = {
        metric: build_diff_condition(name) for metric, name in LOOKAHEAD_COLUMNS.items()
    }
    other_columns = (name for name in dtypes if name not in LOOKAHEAD_COLUMNS.values())
    conditions["n_other"] = " OR ".join(map(build_diff_condition, other_columns))
    join_keys = [*by, "as_of_date", "ticker"]
    return (
        earlier.selectExpr(*join_keys, "struct(*) AS earlier")
        .join(later.selectExpr(*join_keys, "struct(*) AS later"), join_keys, "full")
        .groupBy(*by, "as_of_date")
        .agg(
            expr("count(*) AS n_rows"),
            *(expr(f"count_if({sql}) AS {name}") for name, sql in conditions.items()),
        )
    )


def measure_period_end_lookahead(filings: DataFrame, calendar: Calendar) -> DataFrame:
    """Count, per date, the companies whose data would leak if reports were used from period end.

    Data leaks while a company's latest completed period has not been filed yet. The days until
    that period's first filing measure how early the backtest would have seen it.
    """
    periods = (
        filings.where("period_date IS NOT NULL")
        .groupBy("cik", "period_date")
        .agg(expr("min(filed_date) AS first_filed"))
        .selectExpr(
            "*",
            "lead(period_date) OVER (PARTITION BY cik ORDER BY period_date) AS until",
        )
    )
    leakage_stats = (
        calendar.expand(periods, "period_date", "until")
        .selectExpr(
            "as_of_date",
            "nullif(greatest(datediff(first_filed, as_of_date), 0), 0) early",
        )
        .groupBy("as_of_date")
        .agg(
            expr("count(*) AS n_companies"),
            expr("count(early) AS n_leaking"),
            expr("avg(early) AS avg_days_early"),
            expr("max(early) AS max_days_early"),
        )
    )
    daily_stats = calendar.table.select("as_of_date").join(
        leakage_stats, "as_of_date", "left"
    )
    return daily_stats.fillna(0, ["n_companies", "n_leaking"])
