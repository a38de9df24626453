"""String helpers for tickers, form types and company names in scraped data and filings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    expr,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
)

# Matches any Unicode whitespace; Spark's trim() does not strip tabs or non-breaking spaces.
SPACE = r"\p{IsWhite_Space}"

# Missing-value placeholders that would otherwise be parsed as valid tickers.
NULL_MARKERS = ("NAN", "NONE", "N/A")

# Legal entity designators, which do not help distinguish companies.
LEGAL_FORM_WORDS = ("INC", "CORP", "CO", "LTD", "HOLDINGS", "GROUP")

# A symbol with an optional share class, such as ABC, ABC.B or ABC-B.
_TICKER = r"[A-Z][A-Z0-9.-]*"


def collapse_spaces(text: str) -> Column:
    """Trim the text and collapse whitespace runs to single spaces; blank text becomes null."""
    return nullif(trim(regexp_replace(expr(text), f"{SPACE}+", " ")), lit(""))


def clean_ticker(cell: str) -> Column:
    """Extract and uppercase a scraped cell's leading ticker: ``'bcd.b |'`` becomes ``BCD.B``."""
    null_marker_pattern = rf"(?:{'|'.join(NULL_MARKERS)}){SPACE}*\z"
    ticker_pattern = f"^{SPACE}*(?!{null_marker_pattern})({_TICKER})"
    return expr(f"nullif(regexp_extract(upper({cell}), r'{ticker_pattern}'), '')")


def is_amendment(form_type: str) -> Column:
    """Return whether a form type is an amendment, such as 10-K/A."""
    return expr(f"endswith({form_type}, '/A')")


def company_name_key(name: str) -> Column:
    """Build a match key that ignores case, punctuation and legal form; null if no words remain."""
    words = regexp_extract_all(expr(f"upper({name})"), lit(r"[\p{L}\p{N}]+"), 0)
    significant_words = F.filter(words, lambda word: ~word.isin(*LEGAL_FORM_WORDS))
    return nullif(array_join(significant_words, " "), lit(""))
