from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from asknown import RawInputs, Store, build_session
from asknown.frames import constant_frame
from tests.examples import collect_sorted, make_raw_rows
from tests.messy import write_messy_tables, write_table


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the sample data directory, or skip the test if TEST_DATA_DIR is not set."""
    return Path(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(data_dir, seed=7)
    return data_dir


@pytest.fixture(scope="session")
def messy(spark, messy_dir) -> RawInputs:
    return RawInputs(spark, str(messy_dir))


@pytest.fixture
def frame(spark):
    """``frame(rows, schema)`` creates a small DataFrame."""
    return partial(constant_frame, spark)


@pytest.fixture
def answer(spark, tmp_path_factory):
    """``answer(query, **rows)`` runs a query on tables built by ``make_raw_rows``.

    Double columns are rounded, and the result is collected with ``collect_sorted``.
    """

    def run_query(query, *columns: str, **rows) -> list:
        data_dir = tmp_path_factory.mktemp("tables")
        for name, table_rows in make_raw_rows(**rows).items():
            write_table(data_dir, name, table_rows)
        result_df = query(spark, str(data_dir))
        rounded_cols = {
            name: F.round(name, 9)
            for name, dtype in result_df.dtypes
            if dtype == "double"
        }
        return collect_sorted(result_df.withColumns(rounded_cols).coalesce(1), *columns)

    return run_query


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """``configure(name, value)`` overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
