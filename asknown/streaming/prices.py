"""Streaming jobs for raw price bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from asknown.operators.bars import DOWNLOAD_ORDER, IS_VALID
from asknown.plans.prices import upsert_prices
from asknown.sources.market_data import normalize_bars
from asknown.storage.store import DraftRelease, Store
from asknown.streaming.batches import BucketedTable, publish_batches

LATEST_BARS = BucketedTable("latest_bars", "ticker")


def stream_price_upserts(
    raw_bars: DataFrame,
    store: Store,
    splits: DataFrame,
    run_date: date,
    partition_by: str = "date",
) -> DataStreamWriter:
    """Upsert each batch of bars into the price table, including bars for new tickers."""

    def upsert_batch(draft: DraftRelease, bars: DataFrame) -> None:
        upsert_prices(
            draft,
            bars,
            splits,
            run_date,
            admit_new_tickers=True,
            partition_by=partition_by,
        )

    return publish_batches(normalize_bars(raw_bars), store, "prices", upsert_batch)


def stream_latest_bars(raw_bars: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each ticker's latest valid bar and received/rejected counts in ``latest_bars``.

    The state holds one row per ticker, and each batch publishes only the tickers it contains.
    """
    bar_struct = f"struct(date, {', '.join(DOWNLOAD_ORDER)})"
    latest_bars = (
        normalize_bars(raw_bars)
        .groupBy("ticker")
        .agg(
            expr(f"max(if({IS_VALID}, {bar_struct}, NULL)) AS bar"),
            expr("count(*) AS n_received"),
            expr(f"count_if(({IS_VALID}) IS NOT TRUE) AS n_rejected"),
        )
        .select(
            "ticker", "bar.date", "bar.close", "bar.volume", "n_received", "n_rejected"
        )
    )
    writer = publish_batches(latest_bars, store, LATEST_BARS.name, LATEST_BARS.merge)
    return writer.outputMode("update")
