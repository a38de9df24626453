"""Organize prices by month, so that a single-date lookup avoids a full scan.

A ticker's latest bar as of a date is either in that date's month or is its last bar of an earlier
month, however old. A lookup therefore only needs that month and a month-end table, which is about
a twentieth the size of the price table.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr

from asknown.functions.dates import month_label, month_start
from asknown.operators.joins import apply_bloom_filter
from asknown.operators.lookups import BAR_FIELDS
from asknown.storage.scratch import spill

# SQL aggregate that builds a bitmask of the days in one month that have a row.
TRADED_DAYS = "bit_or(shiftleft(1, day(date) - 1)) AS days"

# SQL expression that decodes a month-end row's ``days`` bitmask into an array of dates.
TRADED_DATES = (
    "filter(sequence(trunc(date, 'month'), date), d -> bit_get(days, day(d) - 1) = 1)"
)


def month_ends(prices: DataFrame) -> DataFrame:
    """Return each ticker's last bar per ``month``, with ``days``, a bitmask of its trading days."""
    last_bar_exprs = (expr(f"max_by({field}, date) AS {field}") for field in BAR_FIELDS)
    by_month = prices.where("date IS NOT NULL").groupBy(
        "ticker", month_start("date").alias("month")
    )
    return by_month.agg(*last_bar_exprs, expr(TRADED_DAYS)).withColumn(
        "month", month_label("month")
    )


def materialize_by_month(prices: DataFrame) -> DataFrame:
    """Materialize prices to scratch files, sorted so that a ``month`` filter skips most pages.

    Rows are sorted within partitions, so no shuffle is needed.
    """
    with_month = prices.select(
        "ticker", *BAR_FIELDS, month_label("date").alias("month")
    )
    return spill(with_month.sortWithinPartitions("month", "ticker"))


@dataclass(frozen=True)
class MonthlyPrices:
    """The ``month_ends`` of a price table, and a ``read`` function that loads selected months."""

    ends: DataFrame
    read: Callable[[Collection[str]], DataFrame]

    @classmethod
    def of(cls, prices: DataFrame) -> MonthlyPrices:
        """Create an instance from the output of ``materialize_by_month``."""
        return cls(
            month_ends(prices),
            lambda months: prices.where(prices.month.isin(list(months))),
        )

    @property
    def sessions(self) -> DataFrame:
        """Each ``date`` on which any ticker traded."""
        market_aggs = F.max("date").alias("date"), bit_or("days").alias("days")
        return (
            self.ends.groupBy("month")
            .agg(*market_aggs)
            .selectExpr(f"explode({TRADED_DATES}) date")
        )

    def deciding(self, months: Iterable[str]) -> DataFrame:
        """Return all bars in ``months``, plus the month-end bars of every other month.

        These include each ticker's latest bar as of any date in ``months``, and its final bar.
        """
        months = sorted(set(months))
        columns = ("ticker", *BAR_FIELDS)
        other_month_ends = self.ends.where(~col("month").isin(months))
        return other_month_ends.select(*columns).unionByName(
            self.read(months).select(*columns)
        )

    def answering(self, requests: DataFrame, prices: DataFrame) -> DataFrame:
        """Return the month-end bars, plus the latest bar for each requested ticker and date.

        A Bloom filter avoids shuffling ``prices``. The result may contain false positives and
        duplicate month-end bars; neither changes which bar is the latest as of a date.
        """
        columns = ("ticker", *BAR_FIELDS)
        asof_days_mask = "days & (shiftleft(1L, day(as_of_date)) - 1)"
        latest_date_expr = (
            f"date_add(trunc(date, 'month'), length(bin({asof_days_mask})) - 1) AS date"
        )
        bar_keys = (
            requests.withColumn("month", month_label("as_of_date"))
            .join(self.ends, ["ticker", "month"])
            .where(f"as_of_date < date AND ({asof_days_mask}) != 0")
            .selectExpr("ticker", latest_date_expr)
        )
        intramonth_bars = apply_bloom_filter(
            prices.select(*columns), bar_keys, bar_keys.columns
        )
        return self.ends.select(*columns).unionByName(intramonth_bars)
