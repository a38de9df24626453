"""The fact table: numeric facts as filed, each with the date on which it became public.

``adsh`` identifies a filing and ``cik`` a company. ``qtrs`` is a fact's duration: 0 for an
instant, 1 for a quarter, 2 or 3 for year to date and 4 for a year. Only ``filed_date`` determines
when a fact is known; its reporting period ends weeks earlier.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, element_at, lit

from asknown.functions.dates import yyyymmdd_to_date
from asknown.functions.numbers import finite_or_null
from asknown.functions.text import is_amendment
from asknown.operators.joins import clustered_join, skew_join

# Annual and quarterly reports, and their amendments.
DEFAULT_FORMS = ("10-K", "10-Q", "10-K/A", "10-Q/A")
IS_PERIODIC = f"form IN {DEFAULT_FORMS}"

# The US GAAP concepts loaded by default: income statement, assets, liabilities and equity, cash
# flow and share counts.
DEFAULT_TAGS = (
    "Revenues",
    "RevenueFromContractWithCustomerExcludingAssessedTax",
    "GrossProfit",
    "OperatingIncomeLoss",
    "NetIncomeLoss",
    "NetIncomeLossAvailableToCommonStockholdersBasic",
    "EarningsPerShareBasic",
    "EarningsPerShareDiluted",
    "WeightedAverageNumberOfSharesOutstandingBasic",
    "WeightedAverageNumberOfDilutedSharesOutstanding",
    "Assets",
    "AssetsCurrent",
    "CashAndCashEquivalentsAtCarryingValue",
    "ShortTermInvestments",
    "AccountsReceivableNetCurrent",
    "InventoryNet",
    "AssetsNoncurrent",
    "PropertyPlantAndEquipmentNet",
    "Goodwill",
    "IntangibleAssetsNetExcludingGoodwill",
    "Liabilities",
    "LiabilitiesCurrent",
    "AccountsPayableCurrent",
    "LongTermDebt",
    "LongTermDebtNoncurrent",
    "StockholdersEquity",
    "RetainedEarningsAccumulatedDeficit",
    "NetCashProvidedByUsedInOperatingActivities",
    "NetCashProvidedByUsedInInvestingActivities",
    "NetCashProvidedByUsedInFinancingActivities",
    "DepreciationDepletionAndAmortization",
    "PaymentsToAcquirePropertyPlantAndEquipment",
    "CommonStockSharesOutstanding",
    "CommonStockSharesIssued",
)

FACT_SCHEMA = (
    "adsh string, cik bigint, name string, filed_date date, period_date date, form string, "
    "is_amendment boolean, tag string, qtrs tinyint, uom string, value double, fact_date date, "
    "quarter string"
)
FACT_COLUMNS = tuple(column.split()[0] for column in FACT_SCHEMA.split(","))

# Join key from a numeric fact to its filing: the same filing ID in the same quarterly download.
DOWNLOAD_KEY = ("adsh", "quarter")


def filter_forms(
    submissions: DataFrame, forms: Collection[str] = DEFAULT_FORMS
) -> DataFrame:
    """Filter submissions by exact form type, parse their dates and add ``is_amendment``."""
    return submissions.where(col("form").isin(list(forms))).withColumns(
        {
            "filed_date": yyyymmdd_to_date("filed"),
            "period_date": yyyymmdd_to_date("period"),
            "is_amendment": is_amendment("form"),
        }
    )


def filter_tags(numbers: DataFrame, tags: Collection[str] = DEFAULT_TAGS) -> DataFrame:
    """Filter numeric facts by exact tag, add ``fact_date`` and set non-finite values to null."""
    return numbers.where(col("tag").isin(list(tags))).withColumns(
        {"fact_date": yyyymmdd_to_date("ddate"), "value": finite_or_null("value")}
    )


def build_facts(
    submissions: DataFrame,
    numbers: DataFrame,
    forms: Collection[str] = DEFAULT_FORMS,
    tags: Collection[str] = DEFAULT_TAGS,
    join_keys: Sequence[str] = DOWNLOAD_KEY,
    by_quarter: bool = False,
) -> DataFrame:
    """Join the filtered numbers and submissions, returning the fact columns and any other inputs.

    Duplicates and all units and segments are retained. A filing has dozens of numbers, so filings
    are the in-memory build side of a shuffle hash join, and numbers are streamed without sorting.
    Set ``by_quarter`` when the facts are about to be written: the numbers are counted eagerly, and
    each task receives rows from a single quarter.
    """
    filings = filter_forms(submissions, forms).hint("shuffle_hash")
    filtered_numbers = filter_tags(numbers, tags)
    if not by_quarter:
        return skew_join(filtered_numbers, filings, join_keys, "inner")
    # The tag is the widest column, so dictionary-encode it to reduce the shuffle size.
    tag_array = lit(list(tags)).cast("array<string>")
    encoded = filtered_numbers.withColumn(
        "tag", array_position(tag_array, col("tag")).cast("int")
    )
    joined = clustered_join(encoded, filings, join_keys, "quarter")
    return joined.withColumn("tag", element_at(tag_array, col("tag")))


def filter_dated_facts(facts: DataFrame) -> DataFrame:
    """Keep facts with a company and a filing date, both of which lookups require."""
    return facts.where("cik IS NOT NULL AND filed_date IS NOT NULL")


def filter_periodic_reports(df: DataFrame) -> DataFrame:
    """Filter facts or filings to annual and quarterly reports, dropping any other loaded forms."""
    return df.where(IS_PERIODIC)
