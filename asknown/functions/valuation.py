"""Valuation metrics. A zero price, share count or denominator is treated as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def free_cash_flow(operating_cash_flow: str, capex: str) -> Column:
    """Return operating cash flow minus absolute capex, as filers report capex with either sign."""
    return expr(f"({operating_cash_flow}) - abs({capex})")


def market_cap(close: str, shares: str) -> Column:
    """Return the unadjusted close multiplied by the as-reported share count."""
    return expr(f"nullifzero({close}) * nullifzero({shares})")


def pe_ratio(close: str, earnings_per_share: str) -> Column:
    """Return the price-to-earnings ratio, which is negative for a loss."""
    return expr(f"try_divide(nullifzero({close}), {earnings_per_share})")


def pb_ratio(market_value: str, equity: str) -> Column:
    """Return the price-to-book ratio, which is negative when equity is negative."""
    return expr(f"try_divide(nullifzero({market_value}), {equity})")
