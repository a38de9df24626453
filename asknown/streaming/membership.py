"""Streaming job for index membership changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from asknown.operators.bars import distinct_tickers
from asknown.operators.joins import salted_join
from asknown.operators.membership import (
    index_events,
    membership_timeline,
    normalize_changes,
)
from asknown.storage.scratch import materialize
from asknown.storage.store import DraftRelease, Store
from asknown.storage.tables import MEMBERSHIP
from asknown.streaming.batches import BucketedTable, publish_batches

INDEX_EVENTS = BucketedTable("index_events", "ticker")
TIMELINE = BucketedTable(MEMBERSHIP.name, "ticker")


def stream_membership(changes: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the membership timeline. The stream must include the change log from its beginning.

    A late event can split or shift membership intervals, so all events are retained and the
    intervals of each ticker in a batch are rebuilt from its full event history.
    """

    def rebuild_timeline(draft: DraftRelease, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        INDEX_EVENTS.append(draft, batch_df)
        stored_events = INDEX_EVENTS.read_buckets_of(draft, batch_df)
        ticker_events = salted_join(
            stored_events, distinct_tickers(batch_df), ["ticker"], "left_semi"
        )
        TIMELINE.merge(draft, membership_timeline(ticker_events))

    events = index_events(normalize_changes(changes))
    return publish_batches(events, store, MEMBERSHIP.name, rebuild_timeline)
