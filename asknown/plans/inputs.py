"""Raw input tables of a data folder and the DataFrames derived from them."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from asknown.frames import empty_frame
from asknown.functions.dates import exchange_date, parse_event_date, yyyymmdd_to_date
from asknown.operators.bars import (
    clean_bars,
    latest_bars_for_calendar,
    drop_invalid_bars,
    process_prices,
)
from asknown.operators.calendar import Calendar
from asknown.operators.facts import (
    DEFAULT_FORMS,
    DEFAULT_TAGS,
    DOWNLOAD_KEY,
    build_facts,
    filter_dated_facts,
    filter_forms,
    filter_tags,
    filter_periodic_reports,
)
from asknown.operators.filings import distinct_filings
from asknown.operators.joins import skew_join
from asknown.operators.lookups import compute_stale_dates
from asknown.operators.membership import (
    index_events,
    membership_timeline,
    normalize_changes,
)
from asknown.operators.snapshots import Lookup
from asknown.operators.splits import adjust_close
from asknown.operators.statements import filing_figures
from asknown.plans.deliveries import compute_fingerprints
from asknown.sources.market_data import (
    normalize_bars,
    normalize_dividends,
    normalize_splits,
)
from asknown.sources.tables import SCHEMAS, read_table
from asknown.storage.scratch import materialize

Reduction = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class RawInputs:
    """The raw tables under ``folder``, with optional ``overrides`` keyed by table name.

    ``rejected`` records a ``problem`` for each download excluded from the overrides.
    """

    spark: SparkSession
    folder: str | None
    forms: Collection[str] = DEFAULT_FORMS
    tags: Collection[str] = DEFAULT_TAGS
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    rejected: DataFrame | None = None

    def __getitem__(self, table: str) -> DataFrame:
        if table in self.overrides:
            return self.overrides[table]
        if self.folder is None:
            raise KeyError(f"these inputs have no table {table!r}")
        return read_table(self.spark, self.folder, table)

    def replacing(self, **tables: DataFrame) -> RawInputs:
        """Return a copy with the given tables overridden."""
        if unknown := set(tables) - set(SCHEMAS):
            raise ValueError(f"not raw tables: {sorted(unknown)}")
        return replace(self, overrides={**self.overrides, **tables})

    def without(self, *tables: str) -> RawInputs:
        """Return a copy with the given tables empty, for plans that do not need them."""
        return self.replacing(
            **{name: empty_frame(self.spark, SCHEMAS[name]) for name in tables}
        )

    def known_on(self, as_of_date: date) -> RawInputs:
        """Return a copy excluding bars, splits, filings and index changes after ``as_of_date``."""
        date_cols = {
            "raw_bars": exchange_date("ts"),
            "raw_splits": exchange_date("ts"),
            "filing_subs": yyyymmdd_to_date("filed"),
            "index_changes": parse_event_date("date_text"),
        }
        return self.replacing(
            **{
                name: self[name].where(col <= as_of_date)
                for name, col in date_cols.items()
            }
        )

    def closing_on(self, calendar: Calendar) -> RawInputs:
        """Return a copy with only the latest bars as of each date, materialized for reuse."""
        latest_bars = latest_bars_for_calendar(self.bars, calendar)
        raw_bars = latest_bars.selectExpr(
            "* EXCEPT (date)", "double(NULL) AS dividends"
        )
        return self.replacing(raw_bars=materialize(raw_bars))

    @cached_property
    def bars(self) -> DataFrame:
        return normalize_bars(self["raw_bars"])

    @cached_property
    def clean_bars(self) -> DataFrame:
        return clean_bars(self.bars)

    @cached_property
    def splits(self) -> DataFrame:
        return normalize_splits(self["raw_splits"])

    @cached_property
    def dividends(self) -> DataFrame:
        return normalize_dividends(self["raw_dividends"])

    def prices(self, run_date: date) -> DataFrame:
        return process_prices(self.bars, self.splits, run_date)

    @cached_property
    def facts(self) -> DataFrame:
        return build_facts(
            *self._filing_tables, self.forms, self.tags, self._download_key
        )

    def facts_by_quarter(self, quarters: Collection[str]) -> DataFrame:
        """Return the ``facts`` for ``quarters``, partitioned so each task can write one file."""
        tables = (
            df.where(F.col("quarter").isin(list(quarters)))
            for df in self._filing_tables
        )
        return build_facts(
            *tables, self.forms, self.tags, self._download_key, by_quarter=True
        )

    @cached_property
    def quarters(self) -> list[str]:
        """The sorted labels of the quarterly downloads."""
        submissions, _ = self._filing_tables
        return sorted(submissions.agg(collect_set("quarter")).first()[0])

    def quarter_fingerprints(self, quarters: Collection[str]) -> dict[str, str]:
        """Fingerprint the submissions and tag-filtered numbers, reading only ``quarters``."""
        submissions, numbers = self._filing_tables
        filtered_numbers = filter_tags(numbers, self.tags).select(numbers.columns)
        combined = submissions.unionByName(filtered_numbers, allowMissingColumns=True)
        return compute_fingerprints(
            combined.where(F.col("quarter").isin(list(quarters))), "quarter"
        )

    @cached_property
    def day_fingerprints(self) -> dict[str, str]:
        return compute_fingerprints(self.bars, "date")

    @cached_property
    def _filing_tables(self) -> tuple[DataFrame, DataFrame]:
        """The filing tables, opened once so facts and fingerprints agree even if new files land."""
        return self["filing_subs"], self["filing_nums"]

    @property
    def _download_key(self) -> tuple[str, ...]:
        """The join key between filings and numbers, including ``folder`` for landed downloads."""
        numbers = self.overrides.get("filing_nums")
        is_landed = numbers is not None and "folder" in numbers.columns
        return ("folder", *DOWNLOAD_KEY) if is_landed else DOWNLOAD_KEY

    def per_filing(self, reduction: Reduction, dated_only: bool = True) -> DataFrame:
        """Aggregate the numbers per filing with ``reduction``, then join them to the submissions.

        A reduction with map-side aggregation avoids skew even if one filing has most of the rows.
        The result includes all submission columns.
        """
        aggregated = reduction(
            filter_tags(self["filing_nums"], self.tags), self._download_key
        )
        filings = filter_forms(self["filing_subs"], self.forms)
        joined = skew_join(aggregated, filings, self._download_key, "inner")
        return filter_dated_facts(joined) if dated_only else joined

    @cached_property
    def filings(self) -> DataFrame:
        return filter_periodic_reports(self.per_filing(distinct_filings))

    @cached_property
    def figures(self) -> DataFrame:
        """One row of figures per filing. With no key skew, the same tasks aggregate and join."""
        figures = filing_figures(
            filter_tags(self["filing_nums"], self.tags), self._download_key
        )
        filings = filter_forms(self["filing_subs"], self.forms)
        return filter_dated_facts(figures.join(filings, list(self._download_key)))

    @cached_property
    def changes(self) -> DataFrame:
        return normalize_changes(self["index_changes"])

    @cached_property
    def events(self) -> DataFrame:
        return index_events(self.changes)

    @cached_property
    def timeline(self) -> DataFrame:
        return membership_timeline(self.events)

    @cached_property
    def rebalance_dates(self) -> Calendar:
        return Calendar.of(self["rebalance_dates"])

    def lookup(self, run_date: date, strict: bool = False) -> Lookup:
        """Build a snapshot lookup on the raw tables that matches a store built on ``run_date``."""

        def get_closing_prices(calendar: Calendar) -> DataFrame:
            adjusted = adjust_close(
                latest_bars_for_calendar(self.bars, calendar), self.splits, run_date
            )
            return adjusted.withColumnRenamed("close", "close_unadj")

        tables = self.prices(run_date), self.figures, self.timeline, self["ticker_map"]
        lookup = Lookup.of_figures(*tables, splits=self.splits, strict=strict)
        stale_dates = (
            compute_stale_dates(drop_invalid_bars(self.bars)) if strict else None
        )
        return replace(lookup, closing_prices=get_closing_prices, lapses=stale_dates)

    def strict_lookup(self) -> Lookup:
        """Build a snapshot lookup that is free of lookahead and independent of the run date."""
        return self.lookup(date.min, strict=True)
