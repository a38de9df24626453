"""Streaming jobs for filing submissions and their reported numbers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import DataStreamWriter

from asknown.operators.facts import (
    DEFAULT_FORMS,
    DEFAULT_TAGS,
    DOWNLOAD_KEY,
    build_facts,
    filter_dated_facts,
)
from asknown.operators.filings import FILING_ORDER, RECENT_FILINGS
from asknown.operators.joins import apply_bloom_filter, skew_join
from asknown.operators.ordered import top_n_per_group
from asknown.operators.statements import (
    BALANCE_COLUMNS,
    CASH_FLOW_COLUMNS,
    INCOME_COLUMNS,
    LATEST_FILING,
    build_company_history,
    filing_figures,
)
from asknown.storage.scratch import materialize
from asknown.storage.store import DraftRelease, TableLayout, Store
from asknown.storage.tables import append_facts
from asknown.streaming.batches import BucketedTable, publish_batches

SEEN_SUBMISSIONS = TableLayout("seen_submissions", "quarter")
PENDING_NUMBERS = TableLayout("waiting_numbers", "quarter")
RECENT_FIGURES = BucketedTable("recent_figures", "cik")
COMPANY_STATES = BucketedTable("company_states", "cik")

STATE_COLUMNS = (
    "cik",
    *LATEST_FILING,
    *BALANCE_COLUMNS,
    *INCOME_COLUMNS,
    *CASH_FLOW_COLUMNS,
)


def stream_filing_facts(
    submissions: DataFrame,
    numbers: DataFrame,
    store: Store,
    forms: Collection[str] = DEFAULT_FORMS,
    tags: Collection[str] = DEFAULT_TAGS,
) -> DataStreamWriter:
    """Append each reported number to the fact table once both it and its filing have arrived.

    A stream-stream join without a watermark would keep every number in state indefinitely.
    Instead, only unmatched numbers are buffered in ``waiting_numbers``, and each batch reads only
    the quarter partitions it references.
    """
    combined_stream = submissions.selectExpr(
        "quarter", "struct(*) AS submission"
    ).unionByName(
        numbers.where(col("tag").isin(list(tags))).selectExpr(
            "quarter", "struct(adsh, tag, ddate, qtrs, uom, value, quarter) AS number"
        ),
        allowMissingColumns=True,
    )

    def join_numbers_to_filings(draft: DraftRelease, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        quarters = _collect_quarters(batch_df)
        draft.append(
            SEEN_SUBMISSIONS, batch_df.where("number IS NULL").select("submission.*")
        )
        seen_filings = draft.read(SEEN_SUBMISSIONS.name, quarters)
        new_numbers = batch_df.where("number IS NOT NULL").select("number.*")
        pending_numbers = draft.read(
            PENDING_NUMBERS.name, quarters, new_numbers.schema
        ).unionByName(new_numbers)
        match_candidates = apply_bloom_filter(
            pending_numbers, seen_filings, DOWNLOAD_KEY
        )
        append_facts(draft, build_facts(seen_filings, match_candidates, forms, tags))
        # Find missing filings using only the join keys, so each number goes through a single join.
        filing_keys = pending_numbers.select(*DOWNLOAD_KEY).distinct()
        missing_keys = materialize(
            filing_keys.join(seen_filings, list(DOWNLOAD_KEY), "left_anti")
        )
        unmatched_candidates = apply_bloom_filter(
            pending_numbers, missing_keys, DOWNLOAD_KEY
        )
        unmatched_df = skew_join(
            unmatched_candidates,
            seen_filings.hint("shuffle_hash"),
            DOWNLOAD_KEY,
            "left_anti",
        )
        draft.replace_partitions(
            PENDING_NUMBERS, unmatched_df.select(*new_numbers.columns), quarters
        )

    return publish_batches(
        combined_stream, store, "filing_facts", join_numbers_to_filings
    )


def stream_company_states(
    submissions: DataFrame, numbers: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain each company's latest balance sheet and trailing figures in ``company_states``.

    ``numbers`` is a static DataFrame. A company's state depends only on its latest few filings, so
    only their figures are retained. Late-arriving filings are ranked together with them.
    """

    def update_states(draft: DraftRelease, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        batch_numbers = numbers.where(col("quarter").isin(_collect_quarters(batch_df)))
        facts = filter_dated_facts(
            build_facts(
                batch_df, apply_bloom_filter(batch_numbers, batch_df, DOWNLOAD_KEY)
            )
        )
        new_figures = materialize(filing_figures(facts))
        bucket_figures = RECENT_FIGURES.read_buckets_of(draft, new_figures)
        existing_figures = bucket_figures.join(
            new_figures.select("cik").distinct(), "cik", "left_semi"
        )
        recent_figures = materialize(
            top_n_per_group(
                new_figures.unionByName(existing_figures),
                ["cik"],
                FILING_ORDER,
                RECENT_FILINGS,
            )
        )
        RECENT_FIGURES.merge(draft, recent_figures)
        states = build_company_history(recent_figures).where("next_filed_date IS NULL")
        COMPANY_STATES.merge(draft, states.select(*STATE_COLUMNS))

    return publish_batches(submissions, store, COMPANY_STATES.name, update_states)


def _collect_quarters(batch_df: DataFrame) -> list[str]:
    return batch_df.agg(collect_set("quarter")).first()[0]
