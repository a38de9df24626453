"""Streaming job for snapshot requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from asknown.operators.snapshots import Lookup
from asknown.storage.store import DraftRelease, TableLayout, Store
from asknown.streaming.batches import publish_batches

# Skip rebalancing: the rows are wide and come directly from the join with the requests.
ANSWERS = TableLayout("answers", rebalance=False)


def stream_snapshots(
    requests: DataFrame, lookup: Lookup, output_store: Store
) -> DataStreamWriter:
    """Append each request's snapshot exactly once to the ``answers`` table in ``output_store``.

    Pass a ``prepared`` lookup so that each batch reads prices only for the requested months.
    """

    def append_snapshots(draft: DraftRelease, batch_df: DataFrame) -> None:
        draft.append(ANSWERS, lookup.snapshots(batch_df, selective=True))

    return publish_batches(requests, output_store, ANSWERS.name, append_snapshots)
