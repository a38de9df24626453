"""Read raw inputs directly from downloaded files, for setups without raw Parquet tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from asknown.operators.identity import build_cik_map
from asknown.plans.bootstrap import BuildReport, build_store
from asknown.plans.inputs import RawInputs
from asknown.reporting import log_findings
from asknown.session import unless_configured
from asknown.sources.change_pages import extract_change_tables
from asknown.sources.company_lists import (
    filter_valid_listings,
    parse_company_entries,
    get_rejected_entries,
)
from asknown.sources.filing_files import LandedFilings
from asknown.sources.tables import SCHEMAS, read_documents
from asknown.sources.ticker_files import TickerFiles
from asknown.storage.files import Folder
from asknown.storage.scratch import materialize, spill
from asknown.storage.store import Store

log = logging.getLogger(__name__)

_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"


def build_from_downloads(
    store: Store, folder: str, run_date: date, **options
) -> BuildReport:
    """Run ``build_store`` on a folder of downloads.

    The folder must contain the subfolders ``prices``, ``filings`` and ``company_lists``, and the
    change log as ``index_changes.parquet`` (preferred) or ``index_changes.html``.
    """
    root = Folder(store.spark, folder)
    parquet_log = "index_changes.parquet"
    inputs = downloaded_inputs(
        store.spark,
        prices=root / "prices",
        filings=root / "filings",
        changes_page=root
        / (parquet_log if root.exists(parquet_log) else "index_changes.html"),
        company_list=root / "company_lists",
    )
    return build_store(store, inputs, run_date, **options)


def downloaded_inputs(
    spark: SparkSession,
    *,
    prices: str,
    filings: str,
    changes_page: str,
    company_list: str,
    first_quarter: str = "",
) -> RawInputs:
    """Build the inputs for ``build_store`` and ``daily_update`` from the four downloads.

    ``prices`` is a folder of per-ticker Parquet files, and ``filings`` has quarter folders at any
    depth. ``changes_page`` is the HTML page with the index's change table, or that table saved as
    Parquet. ``company_list`` is a JSON list of companies and tickers, or a folder of them.

    Invalid files, folders and list entries are skipped and listed in ``rejected``, but an error
    is raised if all quarter folders are invalid. Text files do not support data skipping, so a
    daily update should set ``first_quarter`` to limit the scan.
    """
    changes = _read_change_log(spark, changes_page)
    ticker_files = TickerFiles(spark, prices)
    filing_files = LandedFilings(spark, filings)
    folders = filing_files.folders.where(
        ~col("is_hidden") & (col("quarter") >= first_quarter)
    )
    invalid = folders.where("defect IS NOT NULL").selectExpr("folder || ': ' || defect")
    valid = folders.where("defect IS NULL")
    if (
        log_findings(log, "quarter folder(s) left out", invalid, logging.ERROR)
        and valid.isEmpty()
    ):
        raise RuntimeError(f"every quarter folder below {filings} is unusable")
    submissions, numbers = map(spill, filing_files.tables(valid))

    # The company lists may be many small files, so read them once and pack them into few tasks.
    with unless_configured(spark, _OPEN_COST_CONF, "64k"):
        documents = materialize(read_documents(spark, company_list, "company_map"))
    entries = materialize(parse_company_entries(documents))
    dropped = get_rejected_entries(entries).join(
        documents.select("doc_id", "path"), "doc_id"
    )
    dropped = dropped.selectExpr(
        "concat_ws(': ', path, 'member ' || position, problem)"
    )
    log_findings(log, "company list(s) or member(s) left out", dropped)

    rejected = invalid.union(dropped).union(ticker_files.unreadable).toDF("problem")
    return RawInputs(spark, None, rejected=rejected).replacing(
        **ticker_files.raw_tables(),
        filing_subs=submissions,
        filing_nums=numbers,
        index_changes=changes,
        ticker_map=build_cik_map(filter_valid_listings(entries)),
    )


def _read_change_log(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS["index_changes"]).parquet(path)
    changes = materialize(
        extract_change_tables(read_documents(spark, path, "changes_page"))
    )
    if changes.where("NOT failed").select("doc_id").distinct().count() != 1:
        raise ValueError(f"expected one page with an index change table at {path}")
    return changes.drop("doc_id", "failed").withColumnRenamed("row_no", "seq")
