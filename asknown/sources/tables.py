"""Schemas and readers for the raw input tables, each a file or folder named ``<table>.parquet``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from asknown.frames import empty_frame
from asknown.functions.dates import exchange_date
from asknown.storage.files import Folder

log = logging.getLogger(__name__)

SCHEMAS = {
    "raw_bars": (
        "ticker string, ts timestamp, open double, high double, low double, close double, "
        "volume bigint, dividends double, stock_splits double, fetched_at timestamp"
    ),
    "raw_splits": "ticker string, ts timestamp, split_ratio double",
    "raw_dividends": "ticker string, ts timestamp, dividend_amount double",
    "filing_subs": (
        "adsh string, cik bigint, name string, form string, period bigint, filed bigint, "
        "prevrpt tinyint, accepted timestamp, quarter string"
    ),
    "filing_nums": (
        "adsh string, tag string, ddate bigint, qtrs tinyint, uom string, value double, "
        "segments string, footnote string, quarter string"
    ),
    "filing_lines": "path string, line_no bigint, line string",
    "index_changes": (
        "seq bigint, date_text string, ticker_added string, name_added string, "
        "ticker_removed string, name_removed string, reason string"
    ),
    "member_lists": "date_text string, tickers string",
    "ticker_map": "seq bigint, cik bigint, ticker string, title string",
    "fetched_docs": "doc_id bigint, kind string, fetched_on date, body string",
    "probes": "probe_id bigint, ticker string, as_of_date date",
    "rebalance_dates": "as_of_date date",
}

# The price provider omits these files when it has no data.
OPTIONAL_TABLES = ("raw_bars", "raw_splits", "raw_dividends")


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema. A missing optional table is read as empty."""
    path = f"{folder}/{table_name}.parquet"
    if table_name in OPTIONAL_TABLES and not Folder(spark, path).exists():
        log.warning("%s does not exist and is read as empty", path)
        return empty_frame(spark, SCHEMAS[table_name])
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_documents(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read files as ``fetched_docs`` rows of the given ``kind``, adding a ``path`` column.

    ``fetched_on`` is derived from each file's modification time.
    """
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("doc_id"),
        lit(kind).alias("kind"),
        exchange_date("_metadata.file_modification_time").alias("fetched_on"),
        col("value").alias("body"),
        col("_metadata.file_path").alias("path"),
    )
