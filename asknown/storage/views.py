"""Query interfaces for a store: snapshot lookups and SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asknown.operators.snapshots import Lookup
from asknown.storage.figures import read_figures
from asknown.storage.month_ends import read_monthly_prices
from asknown.storage.prices import PRICES, read_prices
from asknown.storage.store import Release, Store
from asknown.storage.tables import (
    FUNDAMENTALS,
    read_cik_map,
    read_membership,
    read_splits,
    read_tables,
)


def open_lookup(release: Release, strict: bool = False) -> Lookup:
    """Create a lookup pinned to ``release`` and unaffected by later releases."""
    readers = read_prices, read_figures, read_membership, read_cik_map, read_splits
    lookup = Lookup.of_figures(*(read(release) for read in readers), strict=strict)
    return lookup.by_month(read_monthly_prices(release))


class StoreViews:
    """Manages the temporary views ``prices``, ``fundamentals``, ``membership`` and ``cik_map``.

    The last two are registered only if their tables exist. All views use the same release.
    """

    def __init__(self, store: Store):
        self.store = store
        self.refresh()

    def refresh(self) -> None:
        """Recreate the views from the latest release."""
        release = self.store.open()
        for name, df in read_tables(release)._asdict().items():
            if release.has(name) or name in (PRICES, FUNDAMENTALS.name):
                df.createOrReplaceTempView(name)
            else:
                self.store.spark.catalog.dropTempView(name)

    def exists(self, view_name: str) -> bool:
        return self.store.spark.catalog.tableExists(view_name)

    def sql(self, sql_query: str, **parameters) -> DataFrame:
        """Run a SQL query, binding its ``:name`` markers to ``parameters``."""
        return self.store.spark.sql(sql_query, args=parameters)
