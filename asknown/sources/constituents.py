"""The second membership source: a CSV in which each row lists index members on a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, split, translate

from asknown.functions.dates import parse_iso_date
from asknown.functions.text import clean_ticker

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_member_lists(member_lists: DataFrame, path: str) -> None:
    """Write ``(date_text, tickers)`` rows to a new folder as CSV with a header and quoted fields.

    Line breaks within fields are replaced with spaces, so large files can be split across tasks.
    """
    columns = (
        translate(name, "\r\n", "  ").alias(name) for name in ("date_text", "tickers")
    )
    member_lists.select(*columns).write.csv(path, quoteAll=True, **_CSV_OPTIONS)


def read_member_lists(
    spark: SparkSession,
    path: str,
    date_column: str = "date_text",
    list_column: str = "tickers",
) -> DataFrame:
    """Read the date and ticker list columns by name. Mismatched file headers raise an error."""
    raw_df = spark.read.csv(path, enforceSchema=False, **_CSV_OPTIONS)
    return raw_df.select(date_column, list_column).toDF("date_text", "tickers")


def explode_member_lists(member_lists: DataFrame) -> DataFrame:
    """Return one row per ``list_date`` and cleaned ``ticker``.

    Rows without a valid date and empty list items are dropped.
    """
    dated_lists = member_lists.select(
        parse_iso_date("date_text").alias("list_date"), "tickers"
    ).dropna()
    items = dated_lists.select(
        "list_date", explode(split("tickers", ",")).alias("item")
    )
    return (
        items.select("list_date", clean_ticker("item").alias("ticker"))
        .dropna()
        .distinct()
    )
