"""Backward as-of joins: match each key and date to the latest record on or before that date.

An inequality join would pair every request with the full history of its key. Instead, requests and
history records are unioned and sorted, and a single window pass forward-fills each record to the
requests that follow it. Any number of histories share a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, last

from asknown.operators.joins import salted_join


@dataclass(frozen=True)
class History:
    """Effective-dated records, at most one per key and date.

    Each request receives a struct column ``name``, built from the SQL expressions in ``fields``.
    The struct is forward-filled as a unit, so a null field in the latest record is never filled
    from an older record.
    """

    name: str
    rows: DataFrame
    since: str
    fields: Sequence[str]

    @property
    def entry(self) -> str:
        return f"struct({', '.join(self.fields)}) AS {self.name}"


def known_as_of(df: DataFrame, column: str, as_of_date: date) -> DataFrame:
    """Return the rows that became public on or before ``as_of_date``."""
    return df.where(f"{column} <= DATE '{as_of_date}'")


def asof_join(requests: DataFrame, key: str, *histories: History) -> DataFrame:
    """Join each request to the record of each history in effect on its ``as_of_date``.

    Each distinct key and date is looked up once, regardless of duplicate requests. Requests with
    a null key or date, or with no matching record, get nulls. ``<name>_ends`` is the date of the
    last record in the key's entire history.
    """
    distinct_requests = requests.select(key, "as_of_date").dropna().distinct()
    return salted_join(
        requests, carry_forward(distinct_requests, key, *histories), [key, "as_of_date"]
    )


def carry_forward(requests: DataFrame, key: str, *histories: History) -> DataFrame:
    """Run an as-of join for requests whose key and date are already unique and non-null."""
    merged = requests.selectExpr("*", "as_of_date AS _day", "true AS _asked")
    for history in histories:
        valid_df = history.rows.where(
            f"{key} IS NOT NULL AND {history.since} IS NOT NULL"
        )
        entries = valid_df.selectExpr(
            key, f"{history.since} AS _day", "false _asked", history.entry
        )
        merged = merged.unionByName(entries, allowMissingColumns=True)

    # History records sort before requests on the same date, which makes the bound inclusive.
    key_window = Window.partitionBy(key).orderBy("_day", "_asked")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    asof_cols = []
    for name in (history.name for history in histories):
        asof_cols.append(last(name, ignorenulls=True).over(running_window).alias(name))
        asof_cols.append(
            expr(f"max(nvl2({name}, _day, NULL))")
            .over(full_window)
            .alias(f"{name}_ends")
        )
    return (
        merged.select(*requests.columns, "_asked", *asof_cols)
        .where("_asked")
        .drop("_asked")
    )


def span_join(requests: DataFrame, key: str, history: History, until: str) -> DataFrame:
    """Run an as-of join against a sparse history with an exclusive end date, ``until``.

    Each record is exploded into one row per year it overlaps, and requests are joined on key and
    year. This takes a single equi-join, however many requests share a key or date. Open-ended
    intervals and future years, which cannot contain events yet, are clamped to the current year.
    """
    current_year = date.today().year

    def year_bucket(date_expr: str) -> str:
        return f"least(year({date_expr}), {current_year})"

    entries = history.rows.where(f"{history.since} IS NOT NULL").selectExpr(
        f"{key} AS _key",
        f"explode(sequence({year_bucket(history.since)}, {year_bucket(until)})) AS _year",
        f"{history.since} AS _since",
        f"{until} AS _until",
        history.entry,
    )
    join_condition = f"""{key} = _key AND {year_bucket("as_of_date")} = _year
        AND _since <= as_of_date AND (_until IS NULL OR as_of_date < _until)"""
    return requests.join(entries, expr(join_condition), "left").select(
        *requests.columns, history.name
    )
