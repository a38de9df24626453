"""Jobs that parse downloaded documents into stored tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from asknown.operators.membership import (
    index_events,
    membership_timeline,
    normalize_changes,
)
from asknown.reporting import log_findings
from asknown.sources.change_pages import extract_change_tables
from asknown.sources.company_lists import (
    filter_valid_listings,
    parse_company_entries,
    get_rejected_entries,
)
from asknown.storage.scratch import materialize
from asknown.storage.store import DraftRelease, TableLayout

log = logging.getLogger(__name__)

COMPANY_LISTINGS = TableLayout("company_listings", sort_by=("doc_id", "position"))
REJECTED_LISTINGS = TableLayout("rejected_listings")
PAGE_CHANGES = TableLayout("page_changes", sort_by=("doc_id", "seq"))
FAILED_PAGES = TableLayout("failed_pages")
PAGE_TIMELINES = TableLayout("page_timelines", sort_by=("doc_id", "ticker"))


def load_company_lists(
    draft: DraftRelease, documents: DataFrame, force: bool = False
) -> DataFrame:
    """Write and return the flattened company lists, reusing the stored table unless forced.

    Unreadable documents and rejected entries are written to ``rejected_listings``.
    """
    if force or not draft.has(COMPANY_LISTINGS.name):
        entries = materialize(parse_company_entries(documents))
        draft.replace(COMPANY_LISTINGS, filter_valid_listings(entries))
        draft.replace(REJECTED_LISTINGS, get_rejected_entries(entries))
        log_findings(
            log, "document(s) or member(s) rejected", draft.read(REJECTED_LISTINGS.name)
        )
    return draft.read(COMPANY_LISTINGS.name)


def load_page_timelines(
    draft: DraftRelease, documents: DataFrame, force: bool = False
) -> DataFrame:
    """Write and return one membership timeline per change page.

    Pages are parsed once; later runs reuse the ``page_changes`` table unless forced. Pages
    without a change table are written to ``failed_pages`` and logged as errors on every run.
    """
    if force or not draft.has(PAGE_CHANGES.name):
        parsed = materialize(extract_change_tables(documents))
        changes = (
            parsed.where("NOT failed").drop("failed").withColumnRenamed("row_no", "seq")
        )
        draft.replace(PAGE_CHANGES, normalize_changes(changes))
        draft.replace(FAILED_PAGES, parsed.where("failed").select("doc_id"))
    log_findings(
        log,
        "page(s) have no change table",
        draft.read(FAILED_PAGES.name),
        logging.ERROR,
    )
    events = index_events(draft.read(PAGE_CHANGES.name), by=["doc_id"])
    draft.replace(PAGE_TIMELINES, membership_timeline(events, by=["doc_id"]))
    return draft.read(PAGE_TIMELINES.name)
