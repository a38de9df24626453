"""Audits of the membership timeline and its coverage in the other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from asknown.operators.asof import History, carry_forward
from asknown.operators.bars import STALE_AFTER_DAYS, distinct_tickers
from asknown.operators.calendar import Calendar
from asknown.operators.identity import deduplicate_cik_map
from asknown.operators.joins import skew_join
from asknown.operators.membership import constituents_on, all_time_members


def find_members_without_prices(timeline: DataFrame, bars: DataFrame) -> DataFrame:
    """Find past and present members with no clean bars, a remaining source of survivorship bias."""
    return all_time_members(timeline).join(
        distinct_tickers(bars), "ticker", "left_anti"
    )


def reconcile_membership(timeline: DataFrame, reference_lists: DataFrame) -> DataFrame:
    """Find mismatches between the timeline and a second source's lists on each list date.

    A ``list_only`` ticker that is not ``ever_in_log`` probably joined before the change log began.
    """
    timeline_members = constituents_on(
        timeline, Calendar.of(reference_lists, "list_date")
    ).selectExpr("as_of_date AS list_date", "ticker", "true AS in_log")
    known_tickers = distinct_tickers(timeline).selectExpr(
        "ticker", "true AS ever_in_log"
    )
    return (
        reference_lists.selectExpr("*", "true AS in_list")
        .join(timeline_members, ["list_date", "ticker"], "full")
        .where("in_list IS NULL OR in_log IS NULL")
        .join(known_tickers, "ticker", "left")
        .selectExpr(
            "list_date",
            "ticker",
            "if(in_list, 'list_only', 'log_only') AS side",
            "ever_in_log IS TRUE AS ever_in_log",
        )
    )


def compute_universe_coverage(
    timeline: DataFrame,
    bars: DataFrame,
    cik_map: DataFrame,
    filings: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Compute index size, turnover, and price, CIK and filing coverage for each date."""
    members = constituents_on(timeline, calendar).select("ticker", "as_of_date")
    window_sql = "OVER (PARTITION BY ticker ORDER BY as_of_date)"
    enriched_members = (
        calendar.annotate(
            carry_forward(members, "ticker", History("bar", bars, "date", ["date"])),
            "previous_date",
            "next_date",
        )
        .selectExpr(
            "*",
            f"(lag(as_of_date) {window_sql} = previous_date) IS NOT TRUE AS joins",
            f"(lead(as_of_date) {window_sql} = next_date) IS NOT TRUE AS leaves",
        )
        .join(deduplicate_cik_map(cik_map).select("ticker", "cik"), "ticker", "left")
    )
    first_filings = filings.groupBy("cik").agg(expr("min(filed_date) AS first_filed"))
    conditions = {
        "n_members": "true",
        "n_priced": "bar IS NOT NULL",
        "n_fresh": f"datediff(as_of_date, bar.date) <= {STALE_AFTER_DAYS}",
        "n_mapped": "cik IS NOT NULL",
        "n_with_filing": "first_filed <= as_of_date",
        "n_joined": "joins",
    }
    counts = (
        skew_join(enriched_members, first_filings, ["cik"])
        .groupBy("as_of_date")
        .agg(
            *(expr(f"count_if({sql}) AS {name}") for name, sql in conditions.items()),
            expr("count_if(leaves) AS n_leaving"),
        )
    )
    return calendar.table.join(counts, "as_of_date", "left").selectExpr(
        "as_of_date",
        *(f"nvl({name}, 0) AS {name}" for name in conditions),
        "nvl(lag(n_leaving) OVER (ORDER BY as_of_date), 0) AS n_left",
    )
