"""Snapshots: price, fundamentals, index membership and valuation per ticker and as-of date.

In default mode, four columns use future data: ``close_adj`` is adjusted for all splits up to the
store's run date, ``last_trading_date`` and ``is_delisted`` use the full price history, and
``sp500_exit_date`` may be after the as-of date. Backtests should use strict mode, which is
point-in-time: removing all data after a date does not change that date's snapshots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, expr

from asknown.frames import constant_frame
from asknown.functions.dates import month_label
from asknown.functions.valuation import market_cap, pb_ratio, pe_ratio
from asknown.operators import lookups
from asknown.operators.asof import History, carry_forward, known_as_of, span_join
from asknown.operators.bars import distinct_tickers, price_date_range
from asknown.operators.calendar import Calendar, Days, as_calendar
from asknown.operators.facts import filter_dated_facts
from asknown.operators.identity import deduplicate_cik_map
from asknown.operators.joins import fits_in_broadcast, salted_join
from asknown.operators.membership import constituents_on
from asknown.operators.months import MonthlyPrices, materialize_by_month
from asknown.operators.splits import with_split_factors
from asknown.operators.statements import (
    BALANCE_COLUMNS,
    CASH_FLOW_COLUMNS,
    INCOME_COLUMNS,
    LATEST_FILING,
    build_company_history,
    filing_figures,
)
from asknown.storage.scratch import materialize

UNIVERSES = ("sp500", "all")

_FUNDAMENTALS = (
    "shares_outstanding",
    *LATEST_FILING,
    *INCOME_COLUMNS,
    *BALANCE_COLUMNS,
    *CASH_FLOW_COLUMNS,
)
SNAPSHOT_COLUMNS = (
    "ticker",
    "as_of_date",
    "close",
    "close_adj",
    "open",
    "high",
    "low",
    "volume",
    "is_trading_day",
    "is_delisted",
    "last_trading_date",
    "market_cap",
    *_FUNDAMENTALS,
    *lookups.MEMBERSHIP_EXPRS,
    "pe_ratio",
    "pb_ratio",
    "has_price",
    "has_fundamentals",
    "data_warnings",
)


@dataclass(frozen=True)
class Lookup:
    """Batch snapshot lookup. Each request table runs as one plan that shuffles the prices once.

    ``closing_prices`` optionally provides a cheaper way to get the prices a calendar needs.
    ``monthly`` and ``identities`` are set by ``by_month`` and ``with_dated_map``.
    """

    prices: DataFrame
    lapses: DataFrame | None
    history: DataFrame
    membership: DataFrame
    companies: DataFrame
    splits: DataFrame | None
    strict: bool
    closing_prices: Callable[[Calendar], DataFrame] | None = None
    monthly: MonthlyPrices | None = None
    identities: DataFrame | None = None

    @classmethod
    def of(
        cls,
        prices: DataFrame,
        fundamentals: DataFrame,
        membership: DataFrame,
        cik_map: DataFrame,
        splits: DataFrame | None = None,
        strict: bool = False,
    ) -> Lookup:
        """Create a lookup from the four stored tables. Strict mode also requires ``splits``."""
        figures = filing_figures(filter_dated_facts(fundamentals))
        return cls.of_figures(prices, figures, membership, cik_map, splits, strict)

    @classmethod
    def of_figures(
        cls,
        prices: DataFrame,
        figures: DataFrame,
        membership: DataFrame,
        cik_map: DataFrame,
        splits: DataFrame | None = None,
        strict: bool = False,
    ) -> Lookup:
        """Create a lookup like ``of``, from facts already pivoted by ``filing_figures``."""
        if strict and splits is None:
            raise ValueError(
                "strict snapshots adjust prices themselves and need the splits"
            )
        companies = deduplicate_cik_map(cik_map).select("ticker", "cik")
        stale_dates = lookups.compute_stale_dates(prices) if strict else None
        history = build_company_history(figures, strict)
        return cls(prices, stale_dates, history, membership, companies, splits, strict)

    def by_month(self, monthly: MonthlyPrices) -> Lookup:
        """Return a lookup that reads only the month-end bars and the requested months."""
        stale_dates = (
            lookups.compute_stale_dates(monthly.sessions) if self.strict else None
        )
        return replace(self, monthly=monthly, lapses=stale_dates, closing_prices=None)

    def with_dated_map(self, identities: DataFrame) -> Lookup:
        """Return a lookup that resolves each ticker's company by date and outputs it as ``cik``.

        ``identities`` holds the intervals from ``ticker_identity_history``.
        """
        companies = identities.select("ticker", "cik").distinct()
        return replace(self, identities=identities, companies=companies)

    def prepared(self) -> Lookup:
        """Return a lookup with its inputs eagerly materialized for repeated queries.

        Prices that do not come from a store are copied to scratch space, partitioned by month.
        """
        if self.monthly is None:
            prices = materialize_by_month(self.prices)
            return (
                replace(self, prices=prices)
                .by_month(MonthlyPrices.of(prices))
                .prepared()
            )
        return replace(
            self,
            monthly=replace(self.monthly, ends=materialize(self.monthly.ends)),
            lapses=materialize(self.lapses) if self.strict else None,
            history=materialize(self.history),
            membership=materialize(self.membership),
            companies=materialize(self.companies),
        )

    def snapshots(self, requests: DataFrame, selective: bool = False) -> DataFrame:
        """Return one snapshot per row of ``requests``, with any extra request columns first.

        With ``selective``, the requests are scanned up front. If they contain few enough tickers,
        all other tickers and companies are filtered out before any shuffle, and a stored or
        prepared lookup reads only the requested months.
        """
        extra_cols = [
            name for name in requests.columns if name not in ("ticker", "as_of_date")
        ]
        if conflicts := set(extra_cols) & set(SNAPSHOT_COLUMNS):
            raise ValueError(
                f"requests already have snapshot columns: {sorted(conflicts)}"
            )
        packed = requests.selectExpr(
            "ticker", "date(as_of_date) as_of_date", "struct(*) request"
        )
        keys = packed.select("ticker", "as_of_date").dropna().distinct()
        lookup = (
            self._restricted(keys) if selective else self._answering(keys, self.prices)
        )
        results = lookup._find(keys, lookups.membership_history(self.membership))
        joined = salted_join(packed, results, ["ticker", "as_of_date"])
        return self._assemble(joined, [f"request.`{name}`" for name in extra_cols])

    def snapshot(self, ticker: str, day: date) -> DataFrame:
        """Return the snapshot for one ticker and date, reading only that ticker's prices."""
        schema = "ticker string, as_of_date date"
        request = constant_frame(self.prices.sparkSession, [(ticker, day)], schema)
        lookup = self._pruned(Calendar(request.sparkSession, [day]).months)
        ticker_prices = lookup.prices.where(col("ticker") == ticker)
        return replace(lookup, prices=ticker_prices).snapshots(request, selective=True)

    def universe(self, dates: Days, name: str = "sp500") -> DataFrame:
        """Return a universe's snapshots for a date, a list of dates or an ``as_of_date`` table.

        ``sp500`` is the index constituents on each date, including those later removed or without
        prices. ``all`` is every ticker with a price; in strict mode, with a price by that date.
        """
        if name not in UNIVERSES:
            raise ValueError(
                f"unknown universe {name!r}; choose from {', '.join(UNIVERSES)}"
            )
        calendar = as_calendar(self.prices.sparkSession, dates)
        lookup = self._pruned(calendar.months)
        if calendar.days and calendar.is_sparse:
            lookup = lookup._narrowed(calendar)

        if name == "sp500":
            members = constituents_on(self.membership, calendar).selectExpr(
                "ticker", "as_of_date", "struct(entry_date, exit_date) AS spell"
            )
            return lookup._assemble(lookup._find(members))
        date_ranges = price_date_range(lookup.prices)
        keys = calendar.expand(date_ranges, "first_date" if self.strict else None, None)
        membership = lookups.membership_history(self.membership)
        return lookup._assemble(
            lookup._find(keys.select("ticker", "as_of_date"), membership)
        )

    def _pruned(self, months: Iterable[str]) -> Lookup:
        if self.monthly is None:
            return self
        return replace(self, prices=self.monthly.deciding(months), monthly=None)

    def _answering(self, keys: DataFrame, prices: DataFrame) -> Lookup:
        if self.monthly is None:
            return self
        return replace(self, prices=self.monthly.answering(keys, prices), monthly=None)

    def _restricted(self, keys: DataFrame) -> Lookup:
        if self.monthly is not None:
            months = keys.agg(collect_set(month_label("as_of_date"))).first()[0]
            return self._answering(keys, self.monthly.read(months))._restricted(keys)
        ticker_ciks = materialize(
            distinct_tickers(keys).join(self.companies, "ticker", "left")
        )
        if not fits_in_broadcast(ticker_ciks):
            return self
        return replace(
            self,
            prices=self.prices.join(broadcast(ticker_ciks), "ticker", "left_semi"),
            history=self.history.join(broadcast(ticker_ciks), "cik", "left_semi"),
            companies=broadcast(ticker_ciks),
        )

    def _narrowed(self, calendar: Calendar) -> Lookup:
        """Filter the inputs to the rows needed for the calendar's dates, to reduce sorting.

        For prices, keep each ticker's latest bar as of each date and its latest bar overall.
        """
        if self.closing_prices:
            prices = self.closing_prices(calendar)
        else:
            bars = known_as_of(
                self.prices, "date", calendar.days[-1] if self.strict else date.max
            )
            prices = _last_bars(calendar.with_due_date(bars, "date"))
        is_superseded = f"next_filed_date <= DATE '{calendar.days[0]}'"
        history = known_as_of(self.history, "filed_date", calendar.days[-1])
        history = history.where(f"({is_superseded}) IS NOT TRUE")
        stale_dates = lookups.compute_stale_dates(prices) if self.strict else None
        return replace(self, prices=prices, lapses=stale_dates, history=history)

    def _find(self, keys: DataFrame, *histories: History) -> DataFrame:
        """As-of join ``bar``, ``company`` and other histories to distinct (ticker, date) keys."""
        if self.identities is not None:
            histories += (lookups.holder_history(self.identities),)
        joined = carry_forward(
            keys, "ticker", lookups.bar_history(self.prices), *histories
        )
        if self.strict:
            joined = with_split_factors(
                joined, self.splits, factor=("bar.date", "as_of_date")
            )
            joined = lookups.with_stale_date(joined, self.lapses)
        if self.identities is None:
            joined = joined.join(self.companies, "ticker", "left")
        else:
            joined = joined.withColumn("cik", expr(lookups.HOLDER_EXPRS["cik"]))
        company_history = History("company", self.history, "filed_date", _FUNDAMENTALS)
        return span_join(joined, "cik", company_history, until="next_filed_date")

    def _assemble(self, joined: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
        columns = {
            **lookups.PRICE_EXPRS,
            **lookups.HINDSIGHT_DELISTING_EXPRS,
            **lookups.MEMBERSHIP_EXPRS,
            **{name: f"company.{name}" for name in _FUNDAMENTALS},
            "has_fundamentals": "company IS NOT NULL",
        }
        if self.strict:
            columns |= lookups.POINT_IN_TIME_DELISTING_EXPRS
            columns["close_adj"] = "try_divide(bar.close_unadj, factor)"
            columns["sp500_exit_date"] = "date(NULL)"
        ratios = {
            "pe_ratio": pe_ratio("close", "eps_basic_ttm"),
            "pb_ratio": pb_ratio("market_cap", "stockholders_equity"),
        }
        cik_cols = () if self.identities is None else ("cik",)
        return (
            joined.selectExpr(
                "*", *(f"{sql} AS {name}" for name, sql in columns.items())
            )
            .withColumn("market_cap", market_cap("close", "shares_outstanding"))
            .withColumns(ratios)
            .selectExpr(
                *carried, *SNAPSHOT_COLUMNS[:2], *cik_cols, *SNAPSHOT_COLUMNS[2:]
            )
        )


def _last_bars(prices: DataFrame) -> DataFrame:
    """Return the latest bar per ticker and ``due`` date."""
    agg_exprs = (
        expr(f"max_by({field}, date) AS {field}") for field in lookups.BAR_FIELDS
    )
    return prices.groupBy("ticker", "due").agg(*agg_exprs).drop("due")
