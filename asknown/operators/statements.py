"""Point-in-time balance sheets and trailing-twelve-month (TTM) figures per filing date.

Fundamentals change only when a company files, so they are computed once per company and filing
date, regardless of the number of lookups. Facts are first pivoted to one row per filing, and only
a few filings per company and date are passed to the window functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from asknown.functions.numbers import whole_part
from asknown.functions.valuation import free_cash_flow
from asknown.operators.facts import IS_PERIODIC, filter_periodic_reports
from asknown.operators.filings import FILING_COLUMNS, FILING_ORDER, RECENT_FILINGS
from asknown.operators.ordered import top_n_per_group
from asknown.operators.partitioning import partition_by_key

# XBRL tags of the flow metrics summed over twelve months, keyed by metric name.
FLOW_TAGS = {
    "revenue": "Revenues",
    "customer_revenue": "RevenueFromContractWithCustomerExcludingAssessedTax",
    "net_income": "NetIncomeLoss",
    "eps_basic": "EarningsPerShareBasic",
    "eps_diluted": "EarningsPerShareDiluted",
    "operating_income": "OperatingIncomeLoss",
    "operating_cash_flow": "NetCashProvidedByUsedInOperatingActivities",
    "capex": "PaymentsToAcquirePropertyPlantAndEquipment",
}
ADDITIVE_TAGS = tuple(tag for tag in FLOW_TAGS.values() if "PerShare" not in tag)

# XBRL tags of the metrics measured at a point in time.
INSTANT_TAGS = {
    "total_assets": "Assets",
    "total_liabilities": "Liabilities",
    "stockholders_equity": "StockholdersEquity",
    "cash_and_equivalents": "CashAndCashEquivalentsAtCarryingValue",
    "noncurrent_debt": "LongTermDebtNoncurrent",
    "total_debt": "LongTermDebt",
    "shares": "CommonStockSharesOutstanding",
}

LATEST_FILING = {
    "latest_filing_adsh": "adsh",
    "latest_filing_date": "filed_date",
    "latest_period_end": "period_date",
    "latest_form": "form",
}
BALANCE_COLUMNS = (
    "total_assets",
    "total_liabilities",
    "stockholders_equity",
    "cash_and_equivalents",
    "long_term_debt",
)
INCOME_COLUMNS = (
    "revenue_ttm",
    "net_income_ttm",
    "eps_basic_ttm",
    "eps_diluted_ttm",
    "operating_income_ttm",
)
CASH_FLOW_COLUMNS = ("operating_cash_flow_ttm", "capex_ttm", "free_cash_flow_ttm")

# Maximum days between the first and last period end of four consecutive quarters.
MAX_QUARTERS_SPAN_DAYS = 300

# Quarters that cancel out must sum to exactly 0, or a ratio would divide by a rounding error.
ZERO_TOLERANCE = 1e-9

# Sentinel for "reported without a value" during aggregation, where null means "not reported".
_NULL_SENTINEL = "double('-infinity')"


def filing_figures(facts: DataFrame, by: Sequence[str] = FILING_COLUMNS) -> DataFrame:
    """Pivot facts to one wide row per filing, selecting the same values as ``filing_values``.

    The output has the balance sheet, ``shares``, and the arrays ``annual`` and ``quarterly`` in
    ``FLOW_TAGS`` order. The last three hold ``struct<value>``, null if the filing omits the figure,
    because an omitted figure falls back to older filings while a reported null does not.
    """
    slots = {name: (tag, 0) for name, tag in INSTANT_TAGS.items()}
    slots |= {
        f"{name}_{n}": (tag, n) for name, tag in FLOW_TAGS.items() for n in (1, 4)
    }
    when_clauses = " ".join(
        f"WHEN qtrs = {qtrs} AND tag = '{tag}' THEN {slot}"
        for slot, (tag, qtrs) in enumerate(slots.values())
    )
    with_slot = facts.selectExpr(
        *by,
        "nvl(fact_date, DATE '0001-01-01') AS fact_date",
        f"CASE {when_clauses} END AS slot",
        f"nvl(value, {_NULL_SENTINEL}) AS value",
    )
    # Take the max per date, then the latest date. Numeric types keep both steps hash aggregates.
    max_sql = ", ".join(
        f"max(if(slot = {slot}, value, NULL))" for slot in range(len(slots))
    )
    latest_sql = ", ".join(
        f"max_by(values[{slot}], nvl2(values[{slot}], fact_date, NULL)) AS {name}"
        for slot, name in enumerate(slots)
    )
    daily = with_slot.groupBy(*by, "fact_date").agg(expr(f"array({max_sql}) AS values"))
    # A filing's dates are in different tasks, so map-side aggregation would only waste memory.
    wide = (
        partition_by_key(daily, *by)
        .groupBy(*by)
        .agg(expr(f"struct({latest_sql}) AS picked"))
    )

    def unmask(name: str) -> str:
        return f"nullif(picked.{name}, {_NULL_SENTINEL})"

    def to_struct(name: str) -> str:
        return f"nvl2(picked.{name}, struct({unmask(name)} AS value), NULL)"

    return wide.selectExpr(
        *by,
        *(
            f"{unmask(name)} AS {name}"
            for name in BALANCE_COLUMNS
            if name in INSTANT_TAGS
        ),
        f"nvl(nullif({unmask('noncurrent_debt')}, 0), {unmask('total_debt')}) AS long_term_debt",
        f"{to_struct('shares')} AS shares",
        f"array({', '.join(to_struct(f'{name}_4') for name in FLOW_TAGS)}) AS annual",
        f"array({', '.join(to_struct(f'{name}_1') for name in FLOW_TAGS)}) AS quarterly",
    )


def compute_ttm(figures: DataFrame, strict: bool = False) -> DataFrame:
    """Compute the ``ttm`` value and its ``basis`` per company, filing date and reported flow tag.

    By default, any annual figure in the recent filings takes precedence; otherwise the four latest
    quarters are summed. With ``strict``, the quarters must be complete and consecutive, in which
    case they take precedence over an annual figure with an earlier period end.
    """
    tags = ", ".join(f"'{tag}'" for tag in FLOW_TAGS.values())
    flows = _with_ttm(
        _build_filing_day_states(filter_periodic_reports(figures)), strict
    ).selectExpr("cik", "filed_date", "posexplode_outer(trailing) AS (flow, figure)")
    return flows.where("figure IS NOT NULL").selectExpr(
        "cik",
        "filed_date",
        f"elt(flow + 1, {tags}) AS tag",
        "figure.basis",
        "figure.ttm",
    )


def select_recent_periods(figures: DataFrame) -> DataFrame:
    """Return the candidate figures for ``compute_ttm``, each with its source filing.

    These are the latest annual period and four latest quarters in the recent filings, per company,
    filing date and tag. ``recency`` ranks annual and quarterly periods separately, newest first.
    """
    stack_args = ", ".join(
        f"'{tag}', {qtrs}Y, report.{period_type}[{index}]"
        for index, tag in enumerate(FLOW_TAGS.values())
        for period_type, qtrs in (("annual", 4), ("quarterly", 1))
    )
    recency_window = "OVER (PARTITION BY cik, filed_date, tag, qtrs ORDER BY place)"
    return (
        _build_filing_day_states(filter_periodic_reports(figures))
        .selectExpr("cik", "filed_date", "posexplode(reports) AS (place, report)")
        .selectExpr(
            "cik",
            "filed_date",
            "place",
            "report.period_date",
            "report.adsh",
            f"stack({2 * len(FLOW_TAGS)}, {stack_args}) AS (tag, qtrs, figure)",
        )
        .where("figure IS NOT NULL")
        .selectExpr("*", f"lag(struct(period_date)) {recency_window} AS previous")
        .where("previous IS NULL OR NOT previous.period_date <=> period_date")
        .selectExpr(
            "cik",
            "filed_date",
            "tag",
            "qtrs",
            f"row_number() {recency_window} AS recency",
            "period_date",
            "adsh",
            "figure.value",
        )
        .where("recency * qtrs <= 4")
    )


def build_company_history(figures: DataFrame, strict: bool = False) -> DataFrame:
    """Build the fundamentals used by snapshots, with one row per ``cik`` and ``filed_date``.

    Only periodic reports are used, and the balance sheet comes entirely from the latest one, with
    no forward fill. The exception is the share count, which comes from the latest filing of any
    form that has one. ``next_filed_date`` is null on the current row.
    """
    flows = {name: f"trailing[{index}]" for index, name in enumerate(FLOW_TAGS)}
    # Fall back to the newer revenue tag only if the standard one is not reported at all.
    flows["revenue"] = f"nvl({flows['revenue']}, {flows.pop('customer_revenue')})"
    states = _with_ttm(_build_filing_day_states(figures), strict).selectExpr(
        "cik",
        "filed_date",
        "next_filed_date",
        *(f"latest.{column} AS {name}" for name, column in LATEST_FILING.items()),
        *(f"latest.{name}" for name in BALANCE_COLUMNS),
        "shares_outstanding",
        *(f"{flow_sql}.ttm AS {name}_ttm" for name, flow_sql in flows.items()),
    )
    return states.withColumns(
        {
            "shares_outstanding": whole_part("shares_outstanding"),
            "free_cash_flow_ttm": free_cash_flow(
                "operating_cash_flow_ttm", "capex_ttm"
            ),
        }
    )


def _build_filing_day_states(figures: DataFrame) -> DataFrame:
    """Build each company's state as of every filing date since its first periodic report.

    It holds the ``latest`` report, the recent ``reports`` and the latest share count of any form.
    """
    relevant_filings = figures.selectExpr(
        "*", f"({IS_PERIODIC}) IS TRUE AS is_report"
    ).where("is_report OR shares IS NOT NULL")
    # Rank filings with a share count separately, so each date's latest one is always kept.
    group_keys = ["cik", "filed_date", "is_report", "shares IS NULL"]
    candidates = top_n_per_group(
        relevant_filings, group_keys, FILING_ORDER[1:], RECENT_FILINGS
    )
    window_spec = f"PARTITION BY cik ORDER BY {', '.join(FILING_ORDER)}"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    report_struct = f"struct({', '.join([*LATEST_FILING.values(), *BALANCE_COLUMNS])})"
    numbered = partition_by_key(candidates, "cik").selectExpr(
        "*",
        f"last(shares, true) {running_window}.value AS shares_outstanding",
        f"last(if(is_report, {report_struct}, NULL), true) {running_window} AS latest",
        f"count_if(is_report) {running_window} AS n_reports",
        f"lead(filed_date) OVER ({window_spec}) AS next_filed_date",
    )
    # Sort descending by period, then by filing, so each period's latest version takes precedence.
    reports_sql = f"""sort_array(
        collect_list(if(is_report, struct(period_date, filed_date, adsh, annual, quarterly), NULL))
            OVER (PARTITION BY cik ORDER BY n_reports RANGE {RECENT_FILINGS - 1} PRECEDING),
        false)"""
    states = numbered.selectExpr("*", f"{reports_sql} AS reports")
    return states.where("n_reports > 0 AND next_filed_date IS DISTINCT FROM filed_date")


def _with_ttm(df: DataFrame, strict: bool) -> DataFrame:
    indices = f"sequence(0, {len(FLOW_TAGS) - 1})"
    return df.selectExpr(
        "*", f"transform({indices}, flow -> {_build_ttm_sql(strict)}) AS trailing"
    )


def _build_ttm_sql(strict: bool) -> str:
    """Build SQL for the ``struct<basis, ttm>`` of a ``flow`` in ``reports``; null if unreported."""
    annual_reports = "filter(reports, r -> r.annual[flow] IS NOT NULL)"
    annual_ttm = f"""get(transform({annual_reports},
        r -> struct('annual' AS basis, r.annual[flow].value AS ttm)), 0)"""
    quarterly_ttm = (
        f"struct('quarters' basis, if(abs(q.total) > {ZERO_TOLERANCE}, q.total, 0) ttm)"
    )
    missing_ttm = "if(q.n > 0, struct('none' AS basis, double(NULL) AS ttm), NULL)"

    def aggregate_latest_quarters(finish_sql: str) -> str:
        return f"""aggregate(
            reports,
            struct(0 AS n, true AS complete, 0D AS total, date(NULL) newest, date(NULL) oldest),
            (q, r) -> if(
                q.n = 4 OR r.quarterly[flow] IS NULL OR (r.period_date <=> q.oldest AND q.n > 0),
                q,
                struct(q.n + 1 AS n,
                       q.complete AND r.quarterly[flow].value IS NOT NULL AS complete,
                       q.total + nvl(r.quarterly[flow].value, 0D) AS total,
                       nvl(q.newest, r.period_date) AS newest,
                       r.period_date AS oldest)),
            q -> {finish_sql})"""

    if not strict:
        quarterly_sum = aggregate_latest_quarters(
            f"if(q.n = 4, {quarterly_ttm}, {missing_ttm})"
        )
        return f"coalesce({annual_ttm}, {quarterly_sum})"
    use_quarters = f"""q.n = 4 AND q.complete
        AND datediff(q.newest, q.oldest) <= {MAX_QUARTERS_SPAN_DAYS}
        AND (q.newest <= get({annual_reports}, 0).period_date) IS NOT TRUE"""
    return aggregate_latest_quarters(
        f"if({use_quarters}, {quarterly_ttm}, coalesce({annual_ttm}, {missing_ttm}))"
    )
