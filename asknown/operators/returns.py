"""Split-adjusted returns, expressed as growth factors. A growth of 1.02 is a gain of 2%.

All functions take clean bars, which are unique per ticker and date, and shuffle them once, by
ticker.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit, nvl, product

from asknown.operators.asof import known_as_of
from asknown.operators.bars import BY_TICKER, STALE_AFTER_DAYS
from asknown.operators.calendar import Calendar
from asknown.operators.identity import deduplicate_cik_map
from asknown.operators.joins import skew_join
from asknown.operators.partitioning import partition_by_key
from asknown.operators.splits import aggregate_daily_splits, with_split_factors

SHORT_WINDOW_DAYS = 91
LONG_WINDOW_DAYS = 365


def daily_growth(
    bars: DataFrame, splits: DataFrame, dividends: DataFrame | None = None
) -> DataFrame:
    """Compute each bar's ``price_growth`` and ``total_growth`` since the ticker's previous bar.

    Splits and dividends dated after the previous bar and up to the current one are included, so
    those during a trading halt are not lost. Dividends are per post-split share.
    """
    events = bars.selectExpr("ticker", "date", "close", "volume", "0D AS dividend")
    if dividends is not None:
        daily_dividends = dividends.groupBy("ticker", "date").agg(
            expr("sum(dividend_amount) AS dividend")
        )
        events = events.unionByName(daily_dividends, allowMissingColumns=True)

    # A dividend sorts before the same day's bar, so it and the next bar share a previous bar.
    window_spec = BY_TICKER if dividends is None else f"{BY_TICKER}, close"
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    periods = partition_by_key(events, "ticker", joined=[splits]).selectExpr(
        "*",
        f"max(nvl2(close, date, NULL)) {preceding_window} since",
        f"last(close, true) {preceding_window} previous",
    )
    if dividends is not None:
        periods = periods.groupBy("ticker", "since").agg(
            *(
                expr(f"max({name}) AS {name}")
                for name in ("date", "close", "volume", "previous")
            ),
            expr("sum(dividend) AS dividend"),
        )
    priced_periods = periods.where("close IS NOT NULL")
    return with_split_factors(
        priced_periods, splits, ratio=("since", "date")
    ).selectExpr(
        "ticker",
        "date",
        "close",
        "volume",
        "close * ratio / previous AS price_growth",
        "(close + dividend) * ratio / previous AS total_growth",
    )


def total_return_series(
    bars: DataFrame, splits: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Compute daily growth and ``total_index``, a total return index of 1 at the first close."""
    running_window = (
        Window.partitionBy("ticker")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_index = nvl(product("total_growth").over(running_window), lit(1.0)).alias(
        "total_index"
    )
    growth = daily_growth(bars, splits, dividends)
    return growth.select("ticker", "date", "price_growth", "total_growth", total_index)


def trailing_signals(
    bars: DataFrame, splits: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute point-in-time signals per date for tickers that traded in the trailing quarter.

    ``momentum`` is the growth over the trailing year. ``volatility`` (the standard deviation of
    daily log returns) and ``avg_traded_value`` cover the trailing quarter.
    """
    known_bars = known_as_of(bars, "date", max(calendar.days, default=date.min))
    growth = daily_growth(known_bars, splits).selectExpr(
        "ticker",
        "date",
        "price_growth",
        "ln(price_growth) log_growth",
        "close * volume traded",
    )
    short_window_filter = (
        f"FILTER (WHERE datediff(as_of_date, date) < {SHORT_WINDOW_DAYS})"
    )
    return (
        calendar.expand(growth, "date", f"date_add(date, {LONG_WINDOW_DAYS})")
        .groupBy("as_of_date", "ticker")
        .agg(
            expr(f"count(*) {short_window_filter} AS n_bars"),
            nvl(product("price_growth"), lit(1.0)).alias("momentum"),
            expr(f"stddev_samp(log_growth) {short_window_filter} AS volatility"),
            expr(f"avg(traded) {short_window_filter} AS avg_traded_value"),
        )
        .where("n_bars > 0")
    )


def forward_returns(
    bars: DataFrame, splits: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute growth from each ``calendar`` date to the next, for tickers trading on the former.

    A ticker that has ``stopped`` trading by ``next_date`` is kept and valued at its last close to
    avoid survivorship bias. Dividends are ignored.
    """
    bar_intervals = bars.selectExpr(
        "ticker", "date", "close", f"lead(date) OVER ({BY_TICKER}) AS until"
    )
    ticker_window = "OVER (PARTITION BY ticker ORDER BY as_of_date)"
    holding_periods = (
        calendar.expand(bar_intervals, "date", "until")
        .selectExpr(
            "* EXCEPT (until)",
            f"lead(as_of_date) {ticker_window} AS next_date",
            f"lead(date) {ticker_window} AS end_date",
            f"lead(close) {ticker_window} AS end_close",
        )
        .where(
            f"next_date IS NOT NULL AND datediff(as_of_date, date) <= {STALE_AFTER_DAYS}"
        )
    )
    return with_split_factors(
        holding_periods, splits, factor=("date", "end_date")
    ).selectExpr(
        "as_of_date",
        "ticker",
        "next_date",
        "end_close * factor / close AS growth",
        f"datediff(next_date, end_date) > {STALE_AFTER_DAYS} AS stopped",
    )


def filing_event_returns(
    filings: DataFrame,
    cik_map: DataFrame,
    bars: DataFrame,
    splits: DataFrame,
    horizons: tuple[int, ...] = (1, 5),
) -> DataFrame:
    """Compute returns around each filing for each of the company's tickers.

    ``growth_<n>`` runs from the last bar before the filing date, which must not be stale, to the
    n-th bar after that date. The filing date's own bar is excluded, as the filing may have been
    published before or after the close.
    """
    events = filings.select("adsh", "cik", "filed_date", "form")
    tickers = deduplicate_cik_map(cik_map).select("ticker", "cik")
    event_keys = events.select("cik", "filed_date").distinct().join(tickers, "cik")
    # Interleave each ticker's filing dates with its bars, sorting each after the same day's bar.
    timeline = event_keys.selectExpr("*", "filed_date AS day").unionByName(
        bars.selectExpr("ticker", "date AS day", "struct(date, close) AS bar"),
        allowMissingColumns=True,
    )
    ticker_window = "IGNORE NULLS OVER (PARTITION BY ticker ORDER BY day, filed_date)"
    last_bar, second_last_bar = (f"lag(bar, {n}) {ticker_window}" for n in (1, 2))
    event_bars = (
        timeline.selectExpr(
            *event_keys.columns,
            f"if({last_bar}.date = day, {second_last_bar}, {last_bar}) AS base",
            *(f"lead(bar, {n}) {ticker_window} AS end_{n}" for n in horizons),
        )
        .where(f"datediff(filed_date, base.date) <= {STALE_AFTER_DAYS}")
        .select("*", "base.*")
    )
    split_intervals = {f"factor_{n}": ("date", f"end_{n}.date") for n in horizons}
    growth_exprs = (
        f"end_{n}.close * factor_{n} / close AS growth_{n}" for n in horizons
    )
    event_returns = with_split_factors(
        event_bars, splits, **split_intervals
    ).selectExpr("ticker", "cik", "filed_date", "date AS base_date", *growth_exprs)
    return skew_join(event_returns, events, ["cik", "filed_date"], "inner").select(
        "adsh",
        "ticker",
        "filed_date",
        "form",
        "base_date",
        *(f"growth_{n}" for n in horizons),
    )
