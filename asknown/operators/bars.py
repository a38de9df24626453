"""Daily bars: cleaning, quality flags and the stored price table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit

from asknown.operators.asof import known_as_of
from asknown.operators.calendar import Calendar
from asknown.operators.joins import apply_bloom_filter
from asknown.operators.ordered import top_n_per_group
from asknown.operators.partitioning import find_hot_keys, is_large, partition_by_key
from asknown.operators.splits import adjust_close

# A one-day move above this fraction of the previous close is flagged unless a split explains it.
PRICE_GAP_THRESHOLD = 0.5

# A ticker whose last bar is older than this many days no longer counts as trading.
STALE_AFTER_DAYS = 10

# Deduplication keeps the greatest row by these columns, so the result is independent of input order.
DOWNLOAD_ORDER = (
    "fetched_at",
    "ts",
    "close",
    "open",
    "high",
    "low",
    "volume",
    "stock_splits",
)

IS_VALID = "date IS NOT NULL AND close > 0 AND close < double('infinity')"
BY_TICKER = "PARTITION BY ticker ORDER BY date"


def drop_invalid_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a date and a finite, positive close. Other prices are not checked."""
    return bars.where(IS_VALID)


def deduplicate_bars(bars: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Keep the latest valid download per ticker and date, ignoring invalid corrections.

    The result is partitioned by ticker, so downstream windows and joins on ticker need no further
    shuffle. Tickers with too many downloads for one task are first pre-aggregated in parallel to
    one bar per date. Each ``carried`` column takes its maximum over the date's valid downloads.
    """

    def keep_latest(df: DataFrame) -> DataFrame:
        latest = expr(f"max(struct({', '.join(DOWNLOAD_ORDER)})) AS newest")
        daily_bars = df.groupBy("ticker", "date").agg(
            latest, *(F.max(c).alias(c) for c in carried)
        )
        return daily_bars.select("ticker", "date", "newest.*", *carried)

    valid_bars = drop_invalid_bars(bars).select(
        "ticker", "date", *DOWNLOAD_ORDER, *carried
    )
    if hot_tickers := find_hot_keys(bars, "ticker"):
        is_hot = col("ticker").isin(hot_tickers).eqNullSafe(True)
        valid_bars = valid_bars.where(~is_hot).unionByName(
            keep_latest(valid_bars.where(is_hot))
        )
    return keep_latest(partition_by_key(valid_bars, "ticker"))


def latest_bars_for_calendar(bars: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each ticker's latest deduplicated bar as of each calendar date, plus its final bar.

    Lookups on those dates need only these bars, and selecting them directly avoids shuffling the
    bars in between. Large inputs are first pre-filtered with a Bloom filter of the latest dates,
    so each task sorts little more than the downloads for those dates.
    """
    latest = expr(f"max(struct(date, {', '.join(DOWNLOAD_ORDER)})) AS last")
    candidates = calendar.with_due_date(drop_invalid_bars(bars), "date")
    if is_large(bars):
        latest_dates = candidates.groupBy("ticker", "due").agg(
            F.max("date").alias("date")
        )
        candidates = apply_bloom_filter(candidates, latest_dates, ["ticker", "date"])
    return candidates.groupBy("ticker", "due").agg(latest).select("ticker", "last.*")


def flag_zero_volume(bars: DataFrame) -> DataFrame:
    """Add the ``volume_zero`` flag without dropping any bars. A null volume is not flagged."""
    return bars.withColumn("volume_zero", expr("volume <=> 0"))


def flag_price_gaps(
    bars: DataFrame, threshold: float = PRICE_GAP_THRESHOLD
) -> DataFrame:
    """Add ``price_gap_flag``. The bars must be unique per ticker and date."""
    abs_return = f"abs(close / lag(close) OVER ({BY_TICKER}) - 1)"
    is_price_gap = f"({abs_return} > {threshold}D AND stock_splits = 0) IS TRUE"
    return bars.withColumn("price_gap_flag", expr(is_price_gap))


def clean_bars(bars: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Keep the latest valid download per ticker and date, and add both quality flags."""
    return flag_price_gaps(flag_zero_volume(deduplicate_bars(bars, carried)))


def process_prices(
    bars: DataFrame, splits: DataFrame, run_date: date, carried: Sequence[str] = ()
) -> DataFrame:
    """Build price table rows from dated bars, adjusted for the splits known on ``run_date``.

    ``download`` holds each row's source metadata. Later merges need it to distinguish corrections
    from late-arriving older downloads, and to recompute gap flags after a backfill.
    """
    return adjust_close(clean_bars(bars, carried), splits, run_date).selectExpr(
        "date",
        "ticker",
        "open",
        "high",
        "low",
        "close AS close_unadj",
        "close_adj",
        "volume",
        "volume_zero",
        "price_gap_flag",
        "struct(fetched_at, ts, stock_splits) AS download",
        *carried,
    )


def latest_bar(bars: DataFrame, as_of_date: date) -> DataFrame:
    """Return each ticker's latest clean bar dated on or before ``as_of_date``, with ``age_days``."""
    known_bars = deduplicate_bars(known_as_of(bars, "date", as_of_date))
    last_two_bars = top_n_per_group(
        known_bars, ["ticker"], ["date"], n=2, rank="recency"
    )
    latest = (
        flag_price_gaps(flag_zero_volume(last_two_bars))
        .where("recency = 1")
        .drop("recency")
    )
    return latest.withColumn("age_days", datediff(lit(as_of_date), "date"))


def price_date_range(bars: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """Return the first date, last date and count of each ticker's clean bars.

    Tickers that appear only in ``also`` are included with null dates.
    """
    ticker_dates = bars.select("ticker", "date")
    if also is not None:
        ticker_dates = ticker_dates.unionByName(
            also.select("ticker").dropna(), allowMissingColumns=True
        )
    return ticker_dates.groupBy("ticker").agg(
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("count(date) AS n_bars"),
    )


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct tickers in a DataFrame."""
    return df.select("ticker").distinct()
