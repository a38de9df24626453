"""Split adjustment. A split applies only to bars strictly before the split date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, product, rint, try_divide

from asknown.operators.asof import known_as_of
from asknown.operators.calendar import Calendar


def aggregate_daily_splits(splits: DataFrame) -> DataFrame:
    """Return the product of ``split_ratio`` and the count ``n_logged`` per ticker and date."""
    return splits.groupBy("ticker", "date").agg(
        product("split_ratio").alias("split_ratio"), expr("count(*) AS n_logged")
    )


def collect_splits_by_ticker(splits: DataFrame) -> DataFrame:
    """Collect each ticker's daily splits into the ``_splits`` array used by ``split_factor``."""
    sorted_splits = expr(
        "sort_array(collect_list(struct(date, split_ratio)), false) AS _splits"
    )
    return aggregate_daily_splits(splits).groupBy("ticker").agg(sorted_splits)


def split_factor(start: str, end: str) -> str:
    """Build SQL for the product of the ``_splits`` ratios in ``(start, end]``, defaulting to 1."""
    return f"""nvl(aggregate(_splits, 1D, (product, split) ->
        if(split.date > {start} AND split.date <= {end},
           product * split.split_ratio, product)), 1D)"""


def with_split_factors(
    rows: DataFrame, splits: DataFrame, **ranges: tuple[str, str]
) -> DataFrame:
    """Add a cumulative split factor column for each ``name=(start, end)`` date range.

    The bounds are SQL date expressions; ``start`` is exclusive and ``end`` inclusive. A range
    with no splits has a factor of 1. Splits are joined as a single array per ticker, so the join
    does not fan out rows and preserves their partitioning by ticker.
    """
    factor_exprs = (
        f"{split_factor(*bounds)} AS {name}" for name, bounds in ranges.items()
    )
    joined = rows.join(collect_splits_by_ticker(splits), "ticker", "left")
    return joined.selectExpr("* EXCEPT (_splits)", *factor_exprs)


def restore_as_traded(feed: DataFrame, splits: DataFrame) -> DataFrame:
    """Reverse the provider's adjustment for splits up to each bar's ``fetched_on`` date.

    ``open``, ``high``, ``low``, ``close`` and ``volume`` become unadjusted, with volume rounded to
    whole shares. ``factor`` is the provider's price divisor and ``feed_close`` its adjusted close.
    """
    with_factor = with_split_factors(feed, splits, factor=("date", "fetched_on"))
    prices = {
        name: col(name) * col("factor") for name in ("open", "high", "low", "close")
    }
    volume = rint(try_divide("volume", "factor"))
    return with_factor.withColumns(
        {"feed_close": col("close"), **prices, "volume": volume}
    )


def adjust_close(bars: DataFrame, splits: DataFrame, as_of: date) -> DataFrame:
    """Add ``factor`` and ``close_adj`` to clean bars, using only the splits known on ``as_of``."""
    known_splits = known_as_of(splits, "date", as_of)
    with_factor = with_split_factors(
        bars, known_splits, factor=("date", f"DATE '{as_of}'")
    )
    return with_factor.withColumn("close_adj", try_divide("close", "factor"))


def split_factors(splits: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the cumulative factor for bars before each known split, per calendar date."""
    known_splits = calendar.expand(aggregate_daily_splits(splits), "date", None)
    window = Window.partitionBy("ticker", "as_of_date").orderBy(desc("date"))
    factor = product("split_ratio").over(window).alias("factor")
    return known_splits.select(
        "as_of_date", "ticker", col("date").alias("split_date"), factor
    )
