"""Rebuild, upsert and compaction jobs for the price table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, expr, lit, nvl

from asknown.functions.dates import month_label
from asknown.operators.bars import (
    BY_TICKER,
    DOWNLOAD_ORDER,
    distinct_tickers,
    drop_invalid_bars,
    process_prices,
)
from asknown.operators.joins import apply_bloom_filter
from asknown.operators.months import TRADED_DATES
from asknown.plans.deliveries import EmptyDownloadError
from asknown.session import unless_configured
from asknown.storage.month_ends import read_month_ends, refresh_month_ends
from asknown.storage.prices import (
    PRICES,
    record_late_splits,
    read_price_periods,
    read_prices,
    read_prices_by_file,
    replace_prices,
    write_prices,
)
from asknown.storage.scratch import materialize
from asknown.storage.store import DraftRelease, Release, Store
from asknown.storage.tables import SPLITS, read_splits

log = logging.getLogger(__name__)

_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_PRICE_KEY = ["ticker", "date"]
_CAN_CHANGE_SQL = (
    f"is_incoming OR lag(is_incoming, 1, false) OVER ({BY_TICKER}) AS can_change"
)


def rebuild_prices(
    draft: DraftRelease,
    bars: DataFrame,
    splits: DataFrame,
    run_date: date,
    tickers: DataFrame | None = None,
    partition_by: str = "date",
) -> None:
    """Overwrite the price table with the processed bars, optionally limited to ``tickers``."""
    candidate_bars = (
        bars if tickers is None else apply_bloom_filter(bars, tickers, ["ticker"])
    )
    prices = process_prices(candidate_bars, splits, run_date)
    if tickers is not None:
        prices = prices.join(distinct_tickers(tickers), "ticker", "left_semi")
    replace_prices(draft, prices, partition_by)
    draft.replace(SPLITS, _build_split_log(splits, run_date))
    refresh_month_ends(draft)


def upsert_prices(
    draft: DraftRelease,
    bars: DataFrame,
    splits: DataFrame,
    run_date: date,
    admit_new_tickers: bool = False,
    partition_by: str = "date",
) -> None:
    """Upsert new, late-arriving and corrected bars so that the table matches a full rebuild.

    The cost scales with the size of the change. Incoming bars are compared only with adjacent
    stored bars and only changed rows are written, so a typical daily run appends one partition and
    a rerun writes nothing. Each modified month is then read once to refresh its month ends. A
    split does not rewrite any prices.

    ``splits`` must be the full split log. Raises ``EmptyDownloadError`` if it is empty but the
    store has splits.
    """
    if not admit_new_tickers and not draft.partitions(PRICES):
        log.warning("the store has no tickers to update; build it first")
        return
    _update_split_log(draft, _build_split_log(splits, run_date))
    incoming = (
        drop_invalid_bars(bars)
        .where("ticker IS NOT NULL")
        .select(*_PRICE_KEY, *DOWNLOAD_ORDER)
    )
    month_ends = read_month_ends(draft)
    if not admit_new_tickers:
        incoming = incoming.join(distinct_tickers(month_ends), "ticker", "left_semi")
    incoming = materialize(incoming)
    if incoming.isEmpty():
        log.warning(
            "no valid bars to merge: a market holiday, or the data is not posted yet"
        )
        return

    stored = _read_adjacent_stored_bars(draft, incoming, month_ends)
    combined_bars = _stored_to_dated_bars(stored).unionByName(
        incoming.withColumn("is_incoming", lit(True)), allowMissingColumns=True
    )
    changed = materialize(
        process_prices(combined_bars, splits, run_date, carried=("is_incoming", "old"))
        .selectExpr("*", _CAN_CHANGE_SQL)
        .where(f"can_change AND NOT struct({', '.join(stored.columns)}) <=> old")
        .selectExpr(*stored.columns, "old IS NOT NULL AS is_stored")
    )
    updates = changed.where("is_stored").drop("is_stored")
    write_prices(draft, changed.drop("is_stored"), partition_by, updates)
    refresh_month_ends(draft)


def compact_prices(store: Store) -> DataFrame:
    """Compact the price table into monthly partitions and return before/after stats per month.

    The new release is published only if the row count and checksum of every month are
    unchanged.
    """
    with store.update() as draft:
        stats_before = _compute_monthly_stats(draft).selectExpr(
            "month", "struct(*) AS old"
        )
        with unless_configured(store.spark, _ADVISORY_PARTITION_SIZE_CONF, "256m"):
            replace_prices(draft, read_prices(draft, downloads=True), "month")
        stats = materialize(
            _compute_monthly_stats(draft).join(stats_before, "month", "full")
        )
        mismatches = stats.where(
            "NOT (n_rows <=> old.n_rows AND checksum <=> old.checksum)"
        )
        if not mismatches.isEmpty():
            raise RuntimeError(
                "the compacted prices differ from the stored ones; nothing changed"
            )
        refresh_month_ends(draft)
    return stats.selectExpr(
        "* EXCEPT (checksum, n_files, old)",
        "old.n_files n_files_before",
        "n_files n_files_after",
    )


def _build_split_log(splits: DataFrame, run_date: date) -> DataFrame:
    return splits.selectExpr(
        "date", "split_ratio", "ticker", f"date <= DATE '{run_date}' applied"
    )


def _update_split_log(draft: DraftRelease, split_log: DataFrame) -> None:
    """Write the split log if it changed and record tickers with added or removed applied splits."""
    combined = split_log.selectExpr("*", "1 AS n").unionByName(
        read_splits(draft).selectExpr("*", "-1 n")
    )
    changes = materialize(
        combined.groupBy(*split_log.columns).agg(expr("sum(n) n")).where("n != 0")
    )
    any_applied = changes.agg(F.max("applied")).first()[0]
    if any_applied is None:
        return
    if split_log.isEmpty():
        raise EmptyDownloadError("the split log is empty, but the store has splits")
    draft.replace(SPLITS, split_log)
    if any_applied and draft.partitions(PRICES):
        record_late_splits(draft, changes.where("applied"), split_log.where("applied"))


def _read_adjacent_stored_bars(
    draft: DraftRelease, incoming: DataFrame, ends: DataFrame
) -> DataFrame:
    """Read a superset of the stored rows that match or are adjacent to an incoming bar.

    Each bar has up to three such rows, so batches over a third of the table use a full scan.
    """
    n_stored = ends.agg(F.sum(bit_count("days"))).first()[0] or 0
    if 3 * incoming.count() > n_stored:
        return read_prices(draft, downloads=True)
    adjacent_keys = materialize(
        _get_adjacent_bar_keys(incoming, ends).where("is_stored").select(*_PRICE_KEY)
    )
    dates = adjacent_keys.agg(expr("collect_set(string(date))")).first()[0]
    return apply_bloom_filter(
        read_price_periods(draft, dates), adjacent_keys, _PRICE_KEY
    )


def _get_adjacent_bar_keys(incoming: DataFrame, ends: DataFrame) -> DataFrame:
    """Return the keys of incoming bars and their adjacent stored bars, regardless of date distance.

    The bar after an incoming bar is marked ``can_change`` because its price gap is recomputed. The
    preceding bar is only a baseline. In a month with no incoming bars, only the first and last
    bars can be adjacent.
    """
    affected_months = incoming.select(
        "ticker", month_label("date").alias("month")
    ).distinct()
    dates_sql = f"if(is_touched, {TRADED_DATES}, array({TRADED_DATES}[0], date))"
    stored_keys = (
        ends.join(affected_months, "ticker", "left_semi")
        .join(
            affected_months.withColumn("is_touched", lit(True)),
            ["ticker", "month"],
            "left",
        )
        .selectExpr("ticker", f"explode({dates_sql}) AS date", "true AS is_stored")
    )
    return (
        stored_keys.unionByName(incoming.selectExpr(*_PRICE_KEY, "false AS is_stored"))
        .repartition("ticker")
        .groupBy(*_PRICE_KEY)
        .agg(
            expr("any(is_stored) AS is_stored"),
            expr("any(NOT is_stored) AS is_incoming"),
        )
        .selectExpr(
            "*",
            _CAN_CHANGE_SQL,
            f"lead(is_incoming, 1, false) OVER ({BY_TICKER}) AS comes_before",
        )
        .where("can_change OR comes_before")
    )


def _stored_to_dated_bars(stored: DataFrame) -> DataFrame:
    """Convert stored rows to the dated bar schema, keeping each original row in ``old``.

    A row written without download metadata is superseded by any new bar for the same date. Its
    ``stock_splits`` value is unknown, so it can keep an existing gap flag but not gain one.
    """
    return stored.selectExpr(
        "ticker",
        "date",
        "open",
        "high",
        "low",
        "close_unadj AS close",
        "volume",
        "download.fetched_at",
        "download.ts",
        "if(price_gap_flag, 0D, download.stock_splits) AS stock_splits",
        "false AS is_incoming",
        "struct(*) AS old",
    )


def _compute_monthly_stats(release: Release) -> DataFrame:
    prices = read_prices_by_file(release)
    hash_args = ", ".join(
        f"{name}, isnull({name})" for name in prices.columns if name != "file"
    )
    return (
        prices.selectExpr("*", f"xxhash64({hash_args}) AS hash")
        .groupBy(nvl(month_label("date"), lit("undated")).alias("month"))
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT ticker) AS n_tickers"),
            expr("count(DISTINCT date) AS n_dates"),
            expr("sum(close_unadj) AS sum_close"),
            expr("sum(CAST(hash AS decimal(20, 0))) AS checksum"),
            expr("count(DISTINCT file) AS n_files"),
        )
    )
