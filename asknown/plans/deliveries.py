"""Change detection: find the days and quarters of raw data that a store has not ingested yet.

A timestamp watermark would not work, because a download may land any time after it was fetched.
Instead, the store keeps a fingerprint of each ingested period and compares it with the source.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from asknown.functions.dates import month_label, month_start
from asknown.operators.joins import apply_bloom_filter
from asknown.storage.store import DraftRelease, TableLayout, Release

# Keys in a release's ``marks`` for the fingerprints and the date of the last build or update.
MERGED_DAYS = "merged_days"
LOADED_QUARTERS = "loaded_quarters"
LAST_RUN = "last_run"

# In a large market almost every day has a corrected bar, so daily fingerprints are not selective.
# This table also stores a fingerprint per ticker and month.
MERGED_MONTHS = TableLayout("merged_months", "month", ("ticker",))


class EmptyDownloadError(RuntimeError):
    """Raised when a download is empty where the store has data, so it most likely failed."""


def compute_fingerprints(df: DataFrame, period_col: str) -> dict[str, str]:
    """Compute a row count and checksum per day or quarter, without shuffling the input rows."""
    periods = (
        df.where(f"{period_col} IS NOT NULL")
        .groupBy(period_col)
        .agg(_fingerprint_expr(df))
    )
    return dict(periods.selectExpr(f"string({period_col})", "print").collect())


def find_changed_periods(
    release: Release, mark_key: str, incoming: dict[str, str]
) -> list[str]:
    """Return the periods whose fingerprint differs from the one stored under ``mark_key``."""
    stored = release.marks.get(mark_key, {})
    return sorted(
        period for period in incoming if stored.get(period) != incoming[period]
    )


def compute_month_fingerprints(bars: DataFrame) -> DataFrame:
    """Compute the ``merged_months`` fingerprint per ticker and month, ignoring null dates."""
    grouped = bars.where("date IS NOT NULL").groupBy(
        "ticker", month_start("date").alias("month")
    )
    return grouped.agg(_fingerprint_expr(bars)).withColumn(
        "month", month_label("month")
    )


def consume_changed_months(
    draft: DraftRelease, bars: DataFrame, months: Collection[str]
) -> DataFrame:
    """Record the fingerprints for ``months`` and return the bars of each ticker's changed months.

    Bloom filter false positives may add a few unchanged bars, which are harmless in an upsert.
    """
    with_month = bars.withColumn("month", month_label("date"))
    incoming = with_month.where(col("month").isin(list(months)))
    fingerprints = compute_month_fingerprints(incoming.drop("month"))
    previous = draft.read(MERGED_MONTHS.name, months, fingerprints.schema)
    if months:
        draft.replace_partitions(MERGED_MONTHS, fingerprints)
    current = draft.read(MERGED_MONTHS.name, months, fingerprints.schema)
    changed = current.join(previous, fingerprints.columns, "left_anti")
    return apply_bloom_filter(incoming, changed, ["ticker", "month"]).drop("month")


def _fingerprint_expr(df: DataFrame) -> Column:
    hash_args = ", ".join(f"{name}, isnull({name})" for name in df.columns)
    return expr(
        f"count(*) || ':' || sum(shiftright(xxhash64({hash_args}), 32)) AS print"
    )
