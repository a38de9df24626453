"""Aggregate facts into filings, reported values and the version history of each value.

The per-filing and per-value aggregations take ``by``, the columns that identify and describe a
filing. For a fact table this is ``FILING_COLUMNS``. Raw numbers can instead be aggregated by their
download key first and then joined to their filings, which avoids shuffling unaggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, last, lit, unix_date

from asknown.operators.asof import known_as_of
from asknown.operators.facts import filter_periodic_reports
from asknown.operators.joins import broadcast_if_small, skew_join
from asknown.operators.ordered import (
    RangePartitionedWindow,
    SimpleGroupWindow,
    top_n_per_group,
    number_rows,
)
from asknown.operators.partitioning import partition_by_key
from asknown.storage.scratch import materialize

FILING_COLUMNS = ("adsh", "cik", "filed_date", "period_date", "form")

# Sorts filings from oldest to newest, so a late amendment to an old period is the latest filing.
FILING_ORDER = ("filed_date", "period_date", "adsh")

# Trailing metrics use this many of a company's latest filings, including amendments.
RECENT_FILINGS = 8

MAX_FILINGS_PER_WINDOW = 100_000

# Minimum and maximum length of a fiscal quarter, in days.
QUARTER_DAYS = (80, 100)


def distinct_filings(facts: DataFrame, by: Sequence[str] = FILING_COLUMNS) -> DataFrame:
    """Return one row per filing in ``facts``, with its fact count as ``n_facts``."""
    return facts.groupBy(*by).agg(expr("count(*) AS n_facts"))


def number_filings(filings: DataFrame) -> DataFrame:
    """Add ``filing_no``, which numbers each company's periodic reports in filing order."""
    return number_rows(
        filter_periodic_reports(filings), ["cik"], FILING_ORDER, "filing_no"
    )


def recent_filings(
    filings: DataFrame, as_of_date: date, n: int = RECENT_FILINGS
) -> DataFrame:
    """Return each company's ``n`` latest periodic reports as of a date, with 1-based ``recency``."""
    known_filings = known_as_of(
        filter_periodic_reports(filings), "filed_date", as_of_date
    )
    return top_n_per_group(known_filings, ["cik"], FILING_ORDER, n, rank="recency")


def filing_values(facts: DataFrame, by: Sequence[str] = FILING_COLUMNS) -> DataFrame:
    """Select one value per filing, tag and duration from its ``n_candidates`` facts.

    The latest ``fact_date`` is selected, so the current value takes precedence over a prior-year
    comparative. Units and segments are not distinguished; ties are broken by the largest value.
    """
    return (
        facts.where("qtrs IS NOT NULL")
        .groupBy(*by, "tag", "qtrs")
        .agg(
            expr("max(struct(fact_date, value)) AS picked"),
            expr("count(*) AS n_candidates"),
        )
        .select(*by, "tag", "qtrs", "picked.*", "n_candidates")
    )


def current_fact_versions(values: DataFrame, as_of_date: date) -> DataFrame:
    """Return the ``filing_values`` in effect on ``as_of_date``.

    An amendment replaces only the values it reports.
    """
    fact_key = ("cik", "tag", "qtrs", "period_date")
    return (
        known_as_of(values, "filed_date", as_of_date)
        .where("period_date IS NOT NULL")
        .groupBy(*fact_key)
        .agg(
            expr("max(struct(filed_date, adsh, value)) AS last"),
            expr("count(*) n_versions"),
        )
        .select(*fact_key, "last.adsh", "last.filed_date", "last.value", "n_versions")
    )


def stated_values(facts: DataFrame, by: Sequence[str] = FILING_COLUMNS) -> DataFrame:
    """Return each filing's value per tag, duration, unit and date, including comparatives.

    Nearly every group has a single fact, so map-side aggregation is skipped. Partitioning by
    filing and date lets the columns those rows share compress well in the shuffle.
    """
    fact_key = ["tag", "qtrs", "uom", "fact_date"]
    valid_facts = facts.where(
        " AND ".join(f"{name} IS NOT NULL" for name in [*fact_key, "value"])
    )
    partitioned = partition_by_key(valid_facts, *by, "fact_date")
    return partitioned.groupBy(*by, *fact_key).agg(expr("max(value) AS value"))


def restatement_history(
    values: DataFrame, filings: DataFrame, max_filings: int = MAX_FILINGS_PER_WINDOW
) -> DataFrame:
    """Build the version history of each fact in ``stated_values``, with validity intervals.

    Consecutive filings that report the same value form one version. ``known_until`` is exclusive
    and null for the current version.

    A fact has at most one value per filing, so ordinary windows are safe except for companies
    with more than ``max_filings`` rows in ``filings``. Those use range-partitioned windows.
    """
    fact_key = ("cik", "tag", "qtrs", "uom", "fact_date")
    values = values.select(*fact_key, *FILING_ORDER, "value")

    def build_versions(window: SimpleGroupWindow | RangePartitionedWindow) -> DataFrame:
        changes = (
            window.scan(lags={"previous_value": "value"})
            .where("value IS DISTINCT FROM previous_value")
            .scan(sums={"version_no": lit(1)}, leads={"known_until": "filed_date"})
        )
        validity_cols = ("filed_date AS known_from", "known_until")
        return changes.rows.selectExpr(
            *fact_key, "version_no", "value", "previous_value", "adsh", *validity_cols
        )

    def build_simple_window(df: DataFrame) -> SimpleGroupWindow:
        return SimpleGroupWindow(
            partition_by_key(df, "cik", "fact_date"), fact_key, FILING_ORDER
        )

    hot_ciks = materialize(
        filings.groupBy("cik").count().where(f"count > {max_filings}")
    )
    if hot_ciks.isEmpty():
        return build_versions(build_simple_window(values))
    hot_ciks = broadcast_if_small(hot_ciks)
    regular_df, hot_df = (
        skew_join(values, hot_ciks, ["cik"], how) for how in ("anti", "semi")
    )
    return build_versions(build_simple_window(regular_df)).unionByName(
        build_versions(RangePartitionedWindow.of(hot_df, fact_key, FILING_ORDER))
    )


def quarterly_flows(versions: DataFrame) -> DataFrame:
    """Compute single-quarter values from the ``current_fact_versions`` of additive tags.

    A quarter that was not ``reported`` is ``derived`` as the n-quarter value minus the
    (n - 1)-quarter value that ended one quarter earlier, using the smallest n available.
    Otherwise its source is ``unknown``.
    """
    duration_cols = (
        expr(f"max(if(qtrs = {n}, value, NULL)) AS span_{n}") for n in (1, 2, 3, 4)
    )
    periods = (
        versions.where("value IS NOT NULL AND qtrs BETWEEN 1 AND 4")
        .repartition("cik", "tag")
        .groupBy("cik", "tag", "period_date")
        .agg(*duration_cols)
    )
    min_days, max_days = QUARTER_DAYS
    prior_quarter_window = (
        Window.partitionBy("cik", "tag")
        .orderBy("_day")
        .rangeBetween(-max_days, -min_days)
    )
    differences = (
        col(f"span_{n}")
        - last(f"span_{n - 1}", ignorenulls=True).over(prior_quarter_window)
        for n in (2, 3, 4)
    )
    source = """CASE WHEN span_1 IS NOT NULL THEN 'reported'
                     WHEN value IS NOT NULL THEN 'derived' ELSE 'unknown' END AS source"""
    return (
        periods.withColumn("_day", unix_date("period_date"))
        .withColumn("value", coalesce("span_1", *differences))
        .selectExpr("cik", "tag", "period_date", "value", source)
    )
