"""Portfolios formed on rebalance dates.

``universe`` is a table of strict snapshots and ``returns`` is the output of ``forward_returns``
for the same dates. Each date's cross-section grows with the market, so ranking is distributed
across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, try_divide

from asknown.operators.asof import carry_forward
from asknown.operators.bars import STALE_AFTER_DAYS
from asknown.operators.calendar import Calendar, cumulative_product, broadcast_daily
from asknown.operators.lookups import MEMBERSHIP_EXPRS, membership_history
from asknown.operators.ordered import RangePartitionedWindow

VALUATION_MEASURES = ("pe_ratio", "pb_ratio", "market_cap")

_HOLDING_KEY = ["as_of_date", "ticker"]


def compute_survivorship_bias(
    returns: DataFrame, timeline: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compare the mean gross return of point-in-time members with that of current members.

    A ``bias`` above 1 is the factor by which a backtest on current members overstates the
    period's gross return.
    """
    survivors = timeline.where("exit_date IS NULL").selectExpr(
        "ticker", "true AS survives"
    )
    mean_returns = (
        carry_forward(returns, "ticker", membership_history(timeline))
        .withColumn("was_member", expr(MEMBERSHIP_EXPRS["in_sp500"]))
        .join(survivors, "ticker", "left")
        .groupBy("as_of_date")
        .agg(
            expr("count_if(was_member) AS n_true"),
            expr("count(survives) AS n_survivors"),
            expr("avg(growth) FILTER (WHERE was_member) AS true_growth"),
            expr("avg(growth) FILTER (WHERE survives) AS survivor_growth"),
        )
    )
    return (
        calendar.periods.select("as_of_date")
        .join(mean_returns, "as_of_date", "left")
        .fillna(0, ["n_true", "n_survivors"])
        .withColumn("bias", try_divide("survivor_growth", "true_growth"))
    )


def compute_cap_weighted_index(
    universe: DataFrame, returns: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute the index's gross return per period and its period-end ``level`` (base 100)."""
    period_returns = (
        universe.where("market_cap > 0")
        .join(returns, _HOLDING_KEY)
        .groupBy("as_of_date")
        .agg(
            expr("count(*) AS n_held"),
            expr("sum(market_cap) AS total_market_cap"),
            expr("sum(market_cap * growth) / sum(market_cap) AS growth"),
        )
    )
    return (
        calendar.periods.join(period_returns, "as_of_date", "left")
        .fillna({"n_held": 0, "total_market_cap": 0.0, "growth": 1.0})
        .withColumn("level", 100 * cumulative_product("growth"))
    )


def compute_capped_index_weights(
    universe: DataFrame, cap_multiple: float = 3.0
) -> DataFrame:
    """Compute market-cap weights capped at ``cap_multiple`` times the equal weight.

    Iteratively capping weights and redistributing the excess converges to
    ``min(cap, scale * market_cap)``, and the scale can be computed directly. Each possible number
    of capped holdings gives a candidate scale that distributes the remaining weight over the
    others. Incorrect candidates underestimate the scale, so the maximum is the solution.
    """
    if cap_multiple < 1:
        raise ValueError("weights below the equal weight cannot add up to 1")
    holdings = universe.where("market_cap > 0 AND NOT is_delisted").select(
        *_HOLDING_KEY, "market_cap"
    )
    ranked = _rank_holdings(holdings, "market_cap", value_so_far="market_cap")
    scale_sql = f"max((1 - (n - place) * {cap_multiple}D / n) / value_so_far) AS scale"
    scales = ranked.groupBy("as_of_date", "n").agg(expr(scale_sql))
    weight_sql = f"least({cap_multiple}D / n, scale * market_cap) AS weight"
    return (
        ranked.select(*holdings.columns)
        .join(broadcast_daily(scales), "as_of_date")
        .selectExpr(*holdings.columns, weight_sql)
    )


def compute_value_quintile_returns(
    universe: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute next-period gross returns by price-to-book quintile, where 1 is the cheapest."""
    candidates = (
        universe.where("pb_ratio > 0 AND market_cap > 0")
        .join(returns, _HOLDING_KEY)
        .select(*_HOLDING_KEY, "pb_ratio", "market_cap", "growth")
    )
    return (
        _rank_holdings(candidates, "pb_ratio")
        .groupBy("as_of_date", expr("int(5 * (place - 1) DIV n + 1) AS quintile"))
        .agg(
            expr("count(*) AS n_tickers"),
            expr("max(pb_ratio) AS max_pb_ratio"),
            expr("avg(growth) AS equal_growth"),
            expr("sum(market_cap * growth) / sum(market_cap) AS weighted_growth"),
        )
    )


def get_january_trade_dates(calendar: Calendar) -> Calendar:
    """Return the calendar's last January date per year, plus its final date for liquidation."""
    january_dates = {day.year: day for day in calendar.days if day.month == 1}
    return Calendar(calendar.spark, [*january_dates.values(), *calendar.days[-1:]])


def run_low_pe_backtest(universe: DataFrame, returns: DataFrame) -> DataFrame:
    """Backtest the equal-weighted lowest-P/E quintile of actively traded, profitable members.

    Positions are held until ``sold_on``, even if they leave the index or stop trading. ``wealth``
    is the portfolio value on that date, starting from 1 and excluding costs and dividends.
    """
    is_trading = f"datediff(as_of_date, last_trading_date) <= {STALE_AFTER_DAYS}"
    # Round so that ties between equal ratios are broken by ticker, not by floating-point noise.
    candidates = (
        universe.where(f"pe_ratio > 0 AND {is_trading}")
        .join(returns, _HOLDING_KEY)
        .selectExpr(
            *_HOLDING_KEY,
            "pe_ratio",
            "round(pe_ratio, 6) AS price",
            "next_date",
            "growth",
        )
    )
    holdings = _rank_holdings(candidates, "price").where("place <= (n + 4) DIV 5")
    period_returns = (
        holdings.groupBy("as_of_date")
        .agg(expr("1D / count(*) AS weight"), expr("avg(growth) AS mean_growth"))
        .withColumn("wealth", cumulative_product("mean_growth"))
    )
    return holdings.join(broadcast_daily(period_returns), "as_of_date").selectExpr(
        *_HOLDING_KEY, "pe_ratio", "weight", "next_date AS sold_on", "growth", "wealth"
    )


def approx_valuation_quantiles(universe: DataFrame) -> DataFrame:
    """Estimate each valuation measure's 10th, 50th and 90th percentiles per date, for screening."""
    unpivoted = universe.where("NOT is_delisted").unpivot(
        "as_of_date", list(VALUATION_MEASURES), "measure", "value"
    )
    return (
        unpivoted.where("value IS NOT NULL")
        .groupBy("as_of_date", "measure")
        .agg(
            expr("count(*) AS n_values"),
            expr("percentile_approx(value, array(0.1, 0.5, 0.9), 1000) AS cuts"),
        )
        .selectExpr(
            "* EXCEPT (cuts)", "cuts[0] AS p10", "cuts[1] AS p50", "cuts[2] AS p90"
        )
    )


def _rank_holdings(
    holdings: DataFrame, order_col: str, **running_sums: str
) -> DataFrame:
    """Add the 1-based rank ``place`` and row count ``n`` per date, breaking ties by ticker."""
    window = RangePartitionedWindow.of(holdings, ["as_of_date"], [order_col, "ticker"])
    counts = window.rows.groupBy("as_of_date").agg(expr("count(*) AS n"))
    ranked = window.scan(sums={"place": lit(1), **running_sums}).rows
    return ranked.join(broadcast_daily(counts), "as_of_date")
