from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    assign bucket content count digest doc draw group hex ids kept key label piece random row score
    size spans start text_hash token word
""".split()


@pytest.fixture
def cluttered(frame):
    """Like ``frame``, but adds extra columns to check that operators handle name collisions."""
    extra_cols = {name: lit("extra") for name in CLASHING_COLUMNS}
    return lambda rows, schema: frame(rows, schema).withColumns(extra_cols)


@pytest.fixture
def documents(cluttered):
    """``documents(rows)`` creates a DataFrame from ``(doc_id, text)`` rows."""
    return lambda rows: cluttered(rows, "doc_id long, text string")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
