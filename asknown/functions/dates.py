"""Date conversions for timestamps, integers and strings, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, regexp_extract, try_to_date

from asknown.functions.text import SPACE

EXCHANGE_ZONE = "America/New_York"
CLOSING_HOUR = 16

_SECONDS_PER_DAY = 86_400
_YEAR = "(?!0000)[0-9]{4}"
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"


def exchange_date(instant: str, zone: str = EXCHANGE_ZONE) -> Column:
    """Convert a timestamp to the exchange's local date, accounting for daylight saving time."""
    local_seconds = f"unix_seconds(from_utc_timestamp({instant}, '{zone}'))"
    return expr(
        f"date_from_unix_date(int(floor({local_seconds} / {_SECONDS_PER_DAY})))"
    )


def market_close(date_expr: str, zone: str = EXCHANGE_ZONE) -> Column:
    """Return the market close timestamp for a date."""
    local_seconds = (
        f"unix_date({date_expr}) * {_SECONDS_PER_DAY}L + {CLOSING_HOUR * 3600}"
    )
    return expr(f"to_utc_timestamp(timestamp_seconds({local_seconds}), '{zone}')")


def yyyymmdd_to_date(number: str) -> Column:
    """Convert an eight-digit YYYYMMDD integer to a date, or null if it is invalid."""
    n = f"({number})"
    year = f"{n} DIV 10000 % 10000"
    month = f"{n} DIV 100 % 100"
    day = f"{n} % 100"
    midnight = f"try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0)"
    return expr(f"if({n} BETWEEN 10000000 AND 99999999, date({midnight}), NULL)")


def parse_iso_date(text: str) -> Column:
    """Parse a date like ``2022-03-05``, ignoring surrounding whitespace; otherwise return null."""
    return _extract_full_match(text, f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}").try_cast("date")


def parse_event_date(text: str) -> Column:
    """Parse a date like ``2022-03-05`` or ``March 5, 2022``; otherwise return null."""
    long_date = _extract_full_match(text, f"(?i:{_MONTHS}) [0-9]{{1,2}}, {_YEAR}")
    return coalesce(parse_iso_date(text), try_to_date(long_date, "MMMM d, yyyy"))


def month_label(date_expr: str) -> Column:
    """Format a date as a year-month string, such as ``2022-03``."""
    return expr(f"left(string({date_expr}), 7)")


def month_start(date_expr: str) -> Column:
    """Truncate a date to its month. This is a much cheaper grouping key than ``month_label``."""
    return expr(f"trunc({date_expr}, 'month')")


def _extract_full_match(text: str, pattern: str) -> Column:
    return regexp_extract(expr(text), rf"^{SPACE}*({pattern}){SPACE}*\z", 1)
