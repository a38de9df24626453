"""Numeric parsing and cleaning. Invalid values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_INTEGER = r"^ *([+-]?[0-9]+) *\z"
_DECIMAL = r"^ *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *\z"


def finite_or_null(number: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return expr(f"if(abs({number}) < double('infinity'), {number}, NULL)")


def parse_integer(text: str, data_type: str = "bigint") -> Column:
    """Parse an integer that fits ``data_type``, allowing a sign and surrounding spaces."""
    return expr(f"try_cast(regexp_substr({text}, r'{_INTEGER}') AS {data_type})")


def parse_decimal(text: str) -> Column:
    """Parse a finite decimal as a double, allowing a sign, an exponent and surrounding spaces."""
    return finite_or_null(f"try_cast(regexp_substr({text}, r'{_DECIMAL}') AS double)")


def whole_part(number: str) -> Column:
    """Truncate a number toward zero, returning null if it overflows a 64-bit integer."""
    return expr(f"if(({number}) < power(2, 63), try_cast({number} AS bigint), NULL)")


def clamp(number: str, low: float, high: float) -> Column:
    """Clamp a number to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves null."""
    return expr(f"nvl2({number}, least(greatest({number}, {low}D), {high}D), NULL)")
