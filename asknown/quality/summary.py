"""Row, key and date counts of the stored tables, for sanity-checking a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from asknown.functions.dates import month_label, month_start
from asknown.operators.filings import distinct_filings
from asknown.operators.months import TRADED_DAYS
from asknown.storage.prices import read_whole_months
from asknown.storage.store import Release
from asknown.storage.tables import read_tables


def summarize_store(release: Release) -> DataFrame:
    """Run ``summarize_tables`` on the four tables of a store."""
    _, facts, membership, cik_map = read_tables(release)
    filings = distinct_filings(facts, by=["quarter", "adsh", "filed_date"])
    return summarize_tables(read_whole_months(release), filings, membership, cik_map)


def summarize_tables(
    prices: DataFrame, filings: DataFrame, membership: DataFrame, cik_map: DataFrame
) -> DataFrame:
    """Return one row per table and slice: a month for prices, a quarter for facts, else ``all``.

    Facts are passed as ``filings`` with an ``n_facts`` column. Keys are filings for facts and
    tickers otherwise. Date statistics use the bar date, filing date or index entry date.
    """
    tables = {
        "fundamentals": filings.selectExpr(
            "quarter slice", "adsh key", "filed_date date", "n_facts"
        ),
        "membership": membership.selectExpr(
            "'all' slice", "ticker key", "entry_date date"
        ),
        "cik_map": cik_map.selectExpr("'all' slice", "ticker key"),
    }
    labeled = (
        table.withColumn("stored_table", lit(name)) for name, table in tables.items()
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labeled
    )
    non_price_stats = combined.groupBy("stored_table", "slice").agg(
        expr("sum(nvl(n_facts, 1)) AS n_rows"),
        expr("count(DISTINCT key) AS n_keys"),
        expr("count(DISTINCT date) AS n_dates"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
    )
    return _summarize_prices(prices).unionByName(
        non_price_stats, allowMissingColumns=True
    )


def _summarize_prices(prices: DataFrame) -> DataFrame:
    """Summarize prices by month, counting both tickers and dates from per-ticker day bitmasks."""
    ticker_stats = prices.groupBy(month_start("date").alias("month"), "ticker").agg(
        expr("count(*) AS n_rows"),
        expr(TRADED_DAYS),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("sum(int(price_gap_flag)) AS n_gap_flags"),
        expr("sum(close_adj) AS sum_close_adj"),
    )
    monthly_stats = ticker_stats.groupBy(month_label("month").alias("slice")).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("count(ticker) AS n_keys"),
        expr("bigint(nvl(bit_count(bit_or(days)), 0)) AS n_dates"),
        expr("min(first_date) AS first_date"),
        expr("max(last_date) AS last_date"),
        expr("sum(n_gap_flags) AS n_gap_flags"),
        expr("sum(sum_close_adj) AS sum_close_adj"),
    )
    return monthly_stats.selectExpr("'prices' AS stored_table", "*")
