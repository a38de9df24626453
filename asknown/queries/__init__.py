"""Predefined queries, each a function of ``(spark, data_dir)`` over a folder of raw tables.

Queries that write use a scratch store and return the data read back from it. Queries with exact
results have a reference implementation in a DuckDB ``.sql`` file alongside them, and the tests
compare the two.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from asknown.storage.scratch import create_scratch_folder
from asknown.storage.store import Store

# Default run date for a build. Splits after this date do not adjust the stored prices.
RUN_DATE = date(2024, 12, 31)


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch folder, removed when the application exits."""
    return Store(spark, create_scratch_folder(spark))
