"""Queries on filings and their numeric facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from asknown.operators import filings, statements
from asknown.operators.facts import filter_dated_facts
from asknown.plans.inputs import RawInputs
from asknown.quality import filings as audits
from asknown.quality import lookahead
from asknown.queries import RUN_DATE, create_scratch_store
from asknown.sources.filing_files import NUMBERS, SUBMISSIONS, FileSpec, scan_files
from asknown.sources.landing import land_lines
from asknown.storage.tables import read_facts, write_facts

MID_YEAR = date(2024, 6, 30)


def scan_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every archived ``sub.txt`` as a file and parse it into typed rows by header name."""
    return _land_and_scan(spark, data_dir, SUBMISSIONS)


def scan_numeric_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every archived ``num.txt`` as a file and parse it into typed rows by header name."""
    return _land_and_scan(spark, data_dir, NUMBERS)


def filing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each archived file's header and lines deviate from the expected schema."""
    return audits.profile_filing_schema_drift(
        RawInputs(spark, data_dir)["filing_lines"]
    )


def build_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by quarter and read it back."""
    store = create_scratch_store(spark)
    with store.update() as draft:
        write_facts(draft, RawInputs(spark, data_dir).facts)
    return read_facts(store.open())


def distinct_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's filings, numbered in publication order."""
    periodic_filings = RawInputs(spark, data_dir).filings
    return filings.number_filings(
        periodic_filings.select(*filings.FILING_COLUMNS, "n_facts")
    )


def recent_filings(
    spark: SparkSession, data_dir: str, as_of_date: date = MID_YEAR
) -> DataFrame:
    """Return each company's eight latest filings as known on ``as_of_date``."""
    recent = filings.recent_filings(RawInputs(spark, data_dir).filings, as_of_date)
    return recent.select("cik", "recency", "adsh", "filed_date", "period_date", "form")


def filing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one value per filing, tag and duration."""
    values = RawInputs(spark, data_dir).per_filing(filings.filing_values)
    return values.select(
        "adsh",
        "tag",
        "qtrs",
        "cik",
        "filed_date",
        "period_date",
        "fact_date",
        "value",
        "n_candidates",
    )


def current_fact_versions(
    spark: SparkSession, data_dir: str, as_of_date: date = MID_YEAR
) -> DataFrame:
    """Return the version of each fact that was current on ``as_of_date``."""
    values = RawInputs(spark, data_dir).per_filing(filings.filing_values)
    return filings.current_fact_versions(values, as_of_date)


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each reported value across amendments and later comparatives."""
    inputs = RawInputs(spark, data_dir)
    stated_values = inputs.per_filing(filings.stated_values)
    return filings.restatement_history(stated_values, inputs["filing_subs"])


def quarterly_flows(
    spark: SparkSession, data_dir: str, as_of_date: date = RUN_DATE
) -> DataFrame:
    """Return quarterly flows known on ``as_of_date``, derived from longer durations if needed."""
    inputs = RawInputs(spark, data_dir, tags=statements.ADDITIVE_TAGS)
    values = inputs.per_filing(filings.filing_values)
    return filings.quarterly_flows(filings.current_fact_versions(values, as_of_date))


def balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's balance sheet as one wide row."""
    figures = RawInputs(spark, data_dir).figures
    return figures.select("adsh", "cik", "filed_date", *statements.BALANCE_COLUMNS)


def ttm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing-twelve-month (TTM) value of each flow tag as of each filing date."""
    return statements.compute_ttm(RawInputs(spark, data_dir).figures)


def ttm_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TTM values, preferring four consecutive newer quarters to an older annual figure."""
    return statements.compute_ttm(RawInputs(spark, data_dir).figures, strict=True)


def recent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source periods and filings of each TTM value, for debugging."""
    return statements.select_recent_periods(RawInputs(spark, data_dir).figures)


def ttm_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's TTM income and cash flow statement as of each filing date."""
    return statements.build_company_history(RawInputs(spark, data_dir).figures).select(
        "cik", "filed_date", *statements.INCOME_COLUMNS, *statements.CASH_FLOW_COLUMNS
    )


def fact_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find figures for which a lookup would not use the company's consolidated total."""
    return audits.find_fact_conflicts(
        filter_dated_facts(RawInputs(spark, data_dir).facts)
    )


def period_gate_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lookahead on each rebalance date if reports were used from period end."""
    inputs = RawInputs(spark, data_dir)
    return lookahead.measure_period_end_lookahead(
        inputs.filings, inputs.rebalance_dates
    )


def approx_tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many filings and companies report each loaded tag."""
    counts = RawInputs(spark, data_dir).per_filing(audits.tag_counts, dated_only=False)
    return audits.approx_tag_coverage(counts)


def approx_filing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the days from period end to filing date, by form and year."""
    return audits.approx_filing_lag(RawInputs(spark, data_dir).filings)


def frequent_unloaded_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tags that are not in the default tag list."""
    return audits.find_frequent_unloaded_tags(RawInputs(spark, data_dir)["filing_nums"])


def _land_and_scan(spark: SparkSession, data_dir: str, spec: FileSpec) -> DataFrame:
    lines = RawInputs(spark, data_dir)["filing_lines"]
    return scan_files(
        spark, land_lines(lines.where(col("path").endswith(f"/{spec.name}"))), spec
    )
