"""Point-in-time lookups, one per subject. ``snapshots`` combines them.

Each takes any table of requests with ``ticker`` and ``as_of_date`` and returns exactly one row
per request, with the request's columns first. Unknown or null tickers and dates produce nulls
and false flags.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, expr, when

from asknown.functions.dates import market_close
from asknown.functions.numbers import whole_part
from asknown.functions.valuation import market_cap
from asknown.operators.asof import History, asof_join, carry_forward, span_join
from asknown.operators.bars import STALE_AFTER_DAYS
from asknown.operators.calendar import broadcast_daily
from asknown.operators.facts import filter_periodic_reports
from asknown.operators.filings import FILING_ORDER
from asknown.operators.identity import deduplicate_cik_map
from asknown.operators.joins import salted_join
from asknown.operators.ordered import top_n_per_group
from asknown.operators.splits import with_split_factors
from asknown.operators.statements import LATEST_FILING

# Output column names mapped to SQL expressions over the ``bar``, ``spell`` and ``holder`` structs.
PRICE_EXPRS = {
    "open": "bar.open",
    "high": "bar.high",
    "low": "bar.low",
    "close": "bar.close_unadj",
    "close_adj": "bar.close_adj",
    "volume": "bar.volume",
    "has_price": "bar IS NOT NULL",
    "is_trading_day": "(bar.date = as_of_date) IS TRUE",
    "data_warnings": """if(bar.date < as_of_date,
        concat('No trading data on ', as_of_date, '; using last available: ', bar.date), '')""",
}
HINDSIGHT_DELISTING_EXPRS = {
    "last_trading_date": "nvl2(bar, bar_ends, NULL)",
    "is_delisted": "(bar_ends < as_of_date) IS TRUE",
}
POINT_IN_TIME_DELISTING_EXPRS = {
    "last_trading_date": "bar.date",
    "is_delisted": "(lapses_on <= as_of_date) IS TRUE",
}
_INTERVAL_COVERS_DATE = (
    "spell IS NOT NULL AND (spell.exit_date <= as_of_date) IS NOT TRUE"
)
MEMBERSHIP_EXPRS = {
    "in_sp500": _INTERVAL_COVERS_DATE,
    "sp500_entry_date": f"if({_INTERVAL_COVERS_DATE}, spell.entry_date, NULL)",
    "sp500_exit_date": f"if({_INTERVAL_COVERS_DATE}, spell.exit_date, NULL)",
}
HOLDER_EXPRS = {
    name: f"if(holder.valid_to <= as_of_date, NULL, holder.{name})"
    for name in ("cik", "title")
}

BAR_FIELDS = ("date", "open", "high", "low", "close_unadj", "close_adj", "volume")


def bar_history(prices: DataFrame) -> History:
    return History("bar", prices, "date", BAR_FIELDS)


def membership_history(timeline: DataFrame) -> History:
    """Build the history of non-empty membership intervals.

    Intervals never overlap, so only the latest one starting on or before a date can cover it.
    """
    non_empty = timeline.where("exit_date IS NULL OR exit_date > entry_date")
    return History("spell", non_empty, "entry_date", ("entry_date", "exit_date"))


def holder_history(identities: DataFrame) -> History:
    return History("holder", identities, "valid_from", ("cik", "title", "valid_to"))


def compute_stale_dates(prices: DataFrame) -> DataFrame:
    """Map each trading ``session`` to ``lapses_on``, the first session on which its bars are stale.

    Using trading sessions instead of calendar dates prevents an exchange closure, or the end of
    the data, from marking every ticker as delisted.
    """
    sessions = prices.agg(expr("sort_array(collect_set(date)) AS days"))
    return sessions.selectExpr(
        f"""inline(transform(days, (day, n) -> struct(day AS session, array_min(filter(
            slice(days, n + 2, {STALE_AFTER_DAYS + 1}),
            later -> datediff(later, day) > {STALE_AFTER_DAYS})) AS lapses_on)))"""
    )


def with_stale_date(df: DataFrame, stale_dates: DataFrame) -> DataFrame:
    """Add ``lapses_on``, the date on which each row's ``bar`` becomes stale."""
    with_session = df.withColumn("session", col("bar.date"))
    return with_session.join(broadcast_daily(stale_dates), "session", "left").drop(
        "session"
    )


def select_lookup_result(
    requests: DataFrame, joined: DataFrame, output_exprs: Mapping[str, str]
) -> DataFrame:
    """Select the request columns from ``joined``, followed by the lookup's output columns."""
    request_columns = (f"`{name}`" for name in requests.columns)
    return joined.selectExpr(
        *request_columns, *(f"{sql} AS {name}" for name, sql in output_exprs.items())
    )


def asof_price(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Look up the latest bar as of each date, however old, warning if it is from an earlier day."""
    joined = asof_join(requests, "ticker", bar_history(prices))
    return select_lookup_result(
        requests, joined, {"price_date": "bar.date", **PRICE_EXPRS}
    )


def delisting_status(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Look up delisting status, both in hindsight and point-in-time (``strict_`` columns)."""
    joined = asof_join(requests, "ticker", History("bar", prices, "date", ["date"]))
    strict_exprs = {
        f"strict_{name}": sql for name, sql in POINT_IN_TIME_DELISTING_EXPRS.items()
    }
    joined = with_stale_date(joined, compute_stale_dates(prices))
    return select_lookup_result(
        requests, joined, HINDSIGHT_DELISTING_EXPRS | strict_exprs
    )


def asof_membership(requests: DataFrame, timeline: DataFrame) -> DataFrame:
    """Look up whether each ticker was in the index, with that interval's entry and exit dates."""
    return select_lookup_result(
        requests,
        asof_join(requests, "ticker", membership_history(timeline)),
        MEMBERSHIP_EXPRS,
    )


def filter_index_members(requests: DataFrame, timeline: DataFrame) -> DataFrame:
    """Keep the requests whose ticker was in the index on ``as_of_date``, adding no columns."""
    return asof_membership(requests, timeline).where("in_sp500").drop(*MEMBERSHIP_EXPRS)


def asof_cik(requests: DataFrame, identities: DataFrame) -> DataFrame:
    """Look up the company that held the ticker on each date, per ``ticker_identity_history``."""
    return select_lookup_result(
        requests,
        asof_join(requests, "ticker", holder_history(identities)),
        HOLDER_EXPRS,
    )


def asof_filing(
    requests: DataFrame, cik_map: DataFrame, filings: DataFrame
) -> DataFrame:
    """Look up the company's latest periodic report filed on or before each date."""
    latest_per_day = top_n_per_group(
        filter_periodic_reports(filings), ["cik", "filed_date"], FILING_ORDER[1:]
    )
    history = History(
        "filing", latest_per_day, "filed_date", list(LATEST_FILING.values())
    )
    output_exprs = {name: f"filing.{field}" for name, field in LATEST_FILING.items()}
    joined = _asof_company(requests, cik_map, history)
    return select_lookup_result(
        requests,
        joined,
        {"cik": "cik", **output_exprs, "has_fundamentals": "filing IS NOT NULL"},
    )


def asof_shares(
    requests: DataFrame, cik_map: DataFrame, figures: DataFrame
) -> DataFrame:
    """Look up the latest reported share count, skipping filings that have none."""
    output_exprs = {"shares_adsh": "shares.adsh", "shares_outstanding": "shares.count"}
    return select_lookup_result(
        requests,
        _asof_company(requests, cik_map, _share_history(figures)),
        output_exprs,
    )


def split_adjusted_market_cap(
    requests: DataFrame,
    bars: DataFrame,
    splits: DataFrame,
    cik_map: DataFrame,
    figures: DataFrame,
) -> DataFrame:
    """Compute market cap from clean bars, with shares as filed and split-adjusted to the bar date.

    A share count is assumed to reflect splits up to its filing date. ``split_factor`` applies
    later splits or, if the bar predates the filing, reverses the splits between the two dates.
    """
    request_keys = requests.select("ticker", "as_of_date").dropna().distinct()
    priced = carry_forward(
        request_keys, "ticker", History("bar", bars, "date", ("date", "close"))
    )
    joined = with_split_factors(
        _company_entries(priced, cik_map, _share_history(figures), "left"),
        splits,
        since_filing=("shares.filed_date", "bar.date"),
        since_bar=("bar.date", "shares.filed_date"),
    )
    market_caps = joined.selectExpr(
        "ticker",
        "as_of_date",
        "bar.date AS price_date",
        "bar.close",
        "shares.adsh AS shares_adsh",
        "shares.filed_date AS shares_filed_date",
        "shares.count AS shares_outstanding",
        "if(bar IS NULL OR shares IS NULL, NULL, try_divide(since_filing, since_bar)) split_factor",
        "shares.count * split_factor AS shares_adj",
    ).withColumn("market_cap", market_cap("close", "shares_outstanding"))
    market_caps = market_caps.selectExpr(
        "*", "market_cap * split_factor AS market_cap_adj"
    )
    joined = salted_join(requests, market_caps, ["ticker", "as_of_date"])
    return select_lookup_result(
        requests, joined, {name: name for name in market_caps.columns[2:]}
    )


def asof_filing_at_close(
    requests: DataFrame, cik_map: DataFrame, filings: DataFrame
) -> DataFrame:
    """Look up the latest periodic report available by market close on each date.

    A filing ``accepted`` after the close on its filing date is usable from the next day.
    ``differs`` is true when ``asof_filing`` would return a different filing.
    """
    after_close = col("accepted") > market_close("filed_date")
    usable_from = when(after_close, date_add("filed_date", 1)).otherwise(
        col("filed_date")
    )
    filing_struct = f"struct({', '.join(FILING_ORDER)}, usable_from)"
    reports = filter_periodic_reports(filings).withColumn("usable_from", usable_from)
    filing_events = reports.selectExpr(
        "cik",
        f"stack(2, filed_date, {filing_struct}, NULL, usable_from, NULL, {filing_struct})"
        " AS (day, filed, usable)",
    )
    # Use a running max: a filing that becomes usable overnight may be older than one that
    # is already usable.
    running_window = "OVER (PARTITION BY cik ORDER BY day)"
    latest_filings = (
        filing_events.groupBy("cik", "day")
        .agg(expr("max(filed) AS filed"), expr("max(usable) AS usable"))
        .selectExpr(
            "cik",
            "day",
            f"max(filed) {running_window} filed",
            f"max(usable) {running_window} usable",
        )
    )
    fields = (
        "usable.adsh",
        "usable.usable_from",
        "NOT filed.adsh <=> usable.adsh AS differs",
    )
    joined = _asof_company(
        requests, cik_map, History("filing", latest_filings, "day", fields)
    )
    output_exprs = {
        "adsh": "filing.adsh",
        "usable_from": "filing.usable_from",
        "differs": "filing.differs IS TRUE",
    }
    return select_lookup_result(requests, joined, output_exprs)


def _asof_company(
    requests: DataFrame, cik_map: DataFrame, history: History
) -> DataFrame:
    """As-of join ``history`` on each ticker's ``cik``. Null-date requests still get a ``cik``."""
    keyed_requests = requests.selectExpr("*", "struct(ticker, as_of_date) AS _request")
    request_keys = (
        keyed_requests.select("ticker", "as_of_date")
        .where("ticker IS NOT NULL")
        .distinct()
    )
    matches = _company_entries(request_keys, cik_map, history, "inner").selectExpr(
        "struct(ticker, as_of_date) AS _request", "cik", history.name
    )
    return salted_join(keyed_requests, matches, ["_request"])


def _company_entries(
    requests: DataFrame, cik_map: DataFrame, history: History, how: str
) -> DataFrame:
    with_cik = requests.join(
        deduplicate_cik_map(cik_map).select("ticker", "cik"), "ticker", how
    )
    interval_end = f"lead({history.since}) OVER (PARTITION BY cik ORDER BY {history.since}) AS until"
    intervals = replace(history, rows=history.rows.selectExpr("*", interval_end))
    return span_join(with_cik, "cik", intervals, "until")


def _share_history(figures: DataFrame) -> History:
    share_counts = figures.where("shares IS NOT NULL").withColumn(
        "count", whole_part("shares.value")
    )
    latest_per_day = top_n_per_group(
        share_counts, ["cik", "filed_date"], FILING_ORDER[1:]
    )
    return History(
        "shares", latest_per_day, "filed_date", ("adsh", "filed_date", "count")
    )
