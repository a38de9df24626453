"""Calendars, such as rebalance dates or market sessions, and range joins against them.

Tables with one row per date are the only ones broadcast or sorted globally without a size check:
a century has 36,525 days, regardless of data volume.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, expr, product

from asknown.frames import constant_frame


class Calendar:
    """Distinct dates in ascending order."""

    def __init__(self, spark: SparkSession, days: Iterable[date]):
        self.spark = spark
        self.days = tuple(sorted(set(days)))

    @classmethod
    def of(cls, df: DataFrame, column: str = "as_of_date") -> Calendar:
        """Build a calendar from the distinct non-null values of a date column."""
        return cls(
            df.sparkSession, df.agg(expr(f"collect_set(date({column}))")).first()[0]
        )

    @property
    def is_sparse(self) -> bool:
        """Whether most daily rows are superseded before the next calendar date."""
        return len(self.days) < 2 or (self.days[-1] - self.days[0]).days >= 4 * len(
            self.days
        )

    @property
    def months(self) -> set[str]:
        """The distinct months in the calendar, formatted like ``2022-03``."""
        return {f"{day.year:04}-{day.month:02}" for day in self.days}

    @cached_property
    def table(self) -> DataFrame:
        """A DataFrame of ``as_of_date``, 0-based ``day_no``, ``previous_date`` and ``next_date``."""
        rows = zip(
            self.days, range(len(self.days)), (None, *self.days), (*self.days[1:], None)
        )
        schema = "as_of_date date, day_no int, previous_date date, next_date date"
        return constant_frame(self.spark, rows, schema)

    @property
    def periods(self) -> DataFrame:
        """The ``as_of_date`` and ``next_date`` of every date except the last."""
        return self.table.where("next_date IS NOT NULL").select(
            "as_of_date", "next_date"
        )

    def through(self, end_date: date) -> Calendar:
        """Return a calendar of the dates up to and including ``end_date``."""
        return Calendar(self.spark, (day for day in self.days if day <= end_date))

    def annotate(
        self, df: DataFrame, *columns: str, on: str = "as_of_date"
    ) -> DataFrame:
        """Join ``columns`` from ``table`` onto ``df``, dropping rows not on a calendar date."""
        return df.join(
            broadcast_daily(self.table.selectExpr(f"as_of_date AS {on}", *columns)), on
        )

    def with_due_date(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``due``: the first calendar date on or after ``column``, or null if there is none."""
        if len(self.days) < 2:
            only_date = f"DATE '{self.days[0]}'" if self.days else "date(NULL)"
            return df.selectExpr(
                "*", f"if({column} <= {only_date}, {only_date}, NULL) AS due"
            )
        date_range = "sequence(nvl(date_add(previous_date, 1), as_of_date), as_of_date)"
        due_dates = self.table.selectExpr(
            f"explode({date_range}) AS _day", "as_of_date AS due"
        )
        keyed_df = df.selectExpr(
            "*", f"greatest({column}, DATE '{self.days[0]}') AS _day"
        )
        return keyed_df.join(broadcast_daily(due_dates), "_day", "left").drop("_day")

    def expand(
        self, intervals: DataFrame, start: str | None, end: str | None
    ) -> DataFrame:
        """Repeat each row for every ``as_of_date`` with ``start <= as_of_date < end``.

        The bounds are SQL expressions over ``intervals``. A null end is open-ended, a null start
        matches nothing, and ``None`` leaves that side unbounded. Intervals are matched to dates
        with a broadcast equi-join on month, so the cost scales with the output size and no
        shuffle is needed.
        """
        if not self.days:
            return intervals.selectExpr("*", "CAST(NULL AS date) AS as_of_date").limit(
                0
            )
        first = f"DATE '{self.days[0]}'"
        last = f"DATE '{self.days[-1]}'"
        clipped = intervals.selectExpr(
            "*",
            (
                f"if({start} < {first}, {first}, {start}) AS _from"
                if start
                else f"{first} AS _from"
            ),
            (
                f"least(date_sub({end}, 1), {last}) AS _through"
                if end
                else f"{last} AS _through"
            ),
        ).where("_from <= _through")
        months_expr = f"explode(sequence({_month_index('_from')}, {_month_index('_through')})) AS _month"
        dates_df = self.table.selectExpr(
            "as_of_date", f"{_month_index('as_of_date')} AS _month"
        )
        return (
            clipped.selectExpr("*", months_expr)
            .join(broadcast_daily(dates_df), "_month")
            .where("as_of_date BETWEEN _from AND _through")
            .drop("_month", "_from", "_through")
        )


Days = Calendar | DataFrame | date | Iterable[date]


def as_calendar(spark: SparkSession, days: Days) -> Calendar:
    """Convert one or more dates, or a DataFrame's ``as_of_date`` column, to a calendar."""
    if isinstance(days, Calendar):
        return days
    if isinstance(days, DataFrame):
        return Calendar.of(days)
    return Calendar(spark, [days] if isinstance(days, date) else days)


def broadcast_daily(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame with at most one fixed-width row per calendar day."""
    return broadcast(df)


def cumulative_product(column: Column | str) -> Column:
    """Return the running product of a column, for a DataFrame with one row per ``as_of_date``."""
    return product(column).over(Window.orderBy("as_of_date"))


def _month_index(date_expr: str) -> str:
    return f"year({date_expr}) * 12 + month({date_expr})"
