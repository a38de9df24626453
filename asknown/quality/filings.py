"""Data quality audits and profiling for filing data."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, size, when

from asknown.operators.facts import DEFAULT_TAGS
from asknown.operators.partitioning import partition_by_key
from asknown.sources.filing_files import (
    NUMBERS,
    SUBMISSIONS,
    split_fields,
    strip_carriage_returns,
)

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def find_fact_conflicts(facts: DataFrame) -> DataFrame:
    """Find figures for which a lookup would not use the consolidated total for the period.

    ``facts`` must include the ``segments`` column. A consolidated total is dated at period end,
    has no segment, and is in USD or shares. ``problem`` is ``no_own_total`` if that total is
    missing, or ``overridden`` if a comparative, segment or foreign-currency value is used instead.
    """
    is_consolidated = "fact_date = period_date AND nvl(segments, '') = '' AND uom IN ('USD', 'shares')"
    problem_sql = """CASE WHEN n_own = 0 THEN 'no_own_total'
                      WHEN NOT picked_value <=> own_value THEN 'overridden' END AS problem"""
    eligible_facts = facts.where("period_date IS NOT NULL AND qtrs IS NOT NULL")
    # Groups are small, so map-side aggregation would add a large sort and barely reduce the shuffle.
    return (
        partition_by_key(eligible_facts, "adsh", "tag", "qtrs")
        .groupBy("adsh", "tag", "qtrs", "cik")
        .agg(
            expr("max(struct(fact_date, value)).value AS picked_value"),
            expr(f"max(value) FILTER (WHERE {is_consolidated}) AS own_value"),
            expr(f"count_if({is_consolidated}) AS n_own"),
        )
        .selectExpr("* EXCEPT (n_own)", problem_sql)
        .where("problem IS NOT NULL")
    )


def profile_filing_schema_drift(lines: DataFrame) -> DataFrame:
    """Profile each file's header and field counts, given ``(path, line_no, line)`` rows."""
    required_columns = coalesce(
        *(
            when(col("path").endswith(f"/{spec.name}"), lit(list(spec.columns)))
            for spec in (SUBMISSIONS, NUMBERS)
        )
    )
    # Aggregate by field count first to avoid joining every line to its header.
    width_counts = (
        strip_carriage_returns(lines.where(required_columns.isNotNull()))
        .groupBy("path", size(split_fields("line")).alias("width"))
        .agg(
            expr("count_if(line_no != 1 AND line != '') AS n"),
            expr("any(line_no = 1) AS is_header"),
        )
        .selectExpr(
            "*", "max(if(is_header, width, NULL)) OVER (PARTITION BY path) AS n_columns"
        )
    )
    file_stats = width_counts.groupBy("path", "n_columns").agg(
        expr("sum(n) AS n_lines"),
        expr("sum(if(width < n_columns, n, 0)) AS n_short"),
        expr("sum(if(width > n_columns, n, 0)) AS n_long"),
    )
    headers = strip_carriage_returns(lines.where("line_no = 1")).select(
        "path", split_fields("line").alias("names"), required_columns.alias("needed")
    )
    return file_stats.join(headers, "path").selectExpr(
        "path",
        "n_columns",
        "array_join(sort_array(array_except(needed, names)), ',') AS missing_columns",
        "array_join(sort_array(array_except(names, needed)), ',') AS extra_columns",
        "array_intersect(names, needed) != array_intersect(needed, names) AS reordered",
        "n_lines",
        "n_short",
        "n_long",
    )


def tag_counts(
    facts: DataFrame, by: Sequence[str] = ("adsh", "cik", "quarter")
) -> DataFrame:
    """Count the facts per filing and tag as ``n_facts``."""
    return facts.groupBy(*by, "tag").agg(expr("count(*) AS n_facts"))


def approx_tag_coverage(counts: DataFrame) -> DataFrame:
    """Estimate distinct filings and companies per tag and quarter from ``tag_counts`` output.

    The ``all`` rollup rows merge the quarterly sketches, so the facts are read only once.
    """
    quarterly_sketches = counts.groupBy("tag", "quarter").agg(
        expr("sum(n_facts) AS n_facts"),
        expr(f"hll_sketch_agg(adsh, {SKETCH_BITS}) AS filings"),
        expr(f"hll_sketch_agg(cik, {SKETCH_BITS}) AS companies"),
    )
    return (
        quarterly_sketches.withColumn("quarter", expr("explode(array(quarter, 'all'))"))
        .groupBy("tag", "quarter")
        .agg(
            expr("sum(n_facts) AS n_facts"),
            expr("hll_sketch_estimate(hll_union_agg(filings)) AS approx_filings"),
            expr("hll_sketch_estimate(hll_union_agg(companies)) AS approx_companies"),
        )
    )


def approx_filing_lag(filings: DataFrame) -> DataFrame:
    """Estimate quantiles of the days from period end to filing date, by form and filing year."""
    lags = filings.where("period_date IS NOT NULL").selectExpr(
        "form",
        "year(filed_date) AS filed_year",
        "datediff(filed_date, period_date) AS lag",
    )
    return (
        lags.groupBy("form", "filed_year")
        .agg(
            expr("count(*) AS n_filings"),
            expr("max(lag) AS max_lag"),
            expr("percentile_approx(double(lag), array(0.5, 0.9, 0.99)) AS lags"),
        )
        .selectExpr(
            "* EXCEPT (lags)", "lags[0] AS p50", "lags[1] AS p90", "lags[2] AS p99"
        )
    )


def find_frequent_unloaded_tags(
    numbers: DataFrame,
    loaded_tags: Collection[str] = DEFAULT_TAGS,
    min_share: float = 0.005,
) -> DataFrame:
    """Find tags not in ``loaded_tags`` that make up at least ``min_share`` of the discarded rows.

    The counts are exact: they are aggregated map-side, so a sketch would save little.
    """
    discarded = numbers.where(~col("tag").isin(list(loaded_tags)))
    counts = discarded.groupBy("tag").agg(expr("count(*) AS approx_rows"))
    total = counts.agg(F.sum("approx_rows")).scalar()
    return counts.withColumn("total_rows", total).where(
        f"approx_rows >= {min_share} * total_rows"
    )
