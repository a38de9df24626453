from __future__ import annotations

import random
import re
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa

from asknown.llm import exact_duplicates as module
from asknown.llm import queries
from asknown.llm.exact_duplicates import (
    drop_exact_duplicates,
    match_equal_records,
    find_exact_duplicates,
)
from tests.comparison import assert_same_table
from tests.llm.brute_force import EDGE_CASE_TEXTS, to_multiset, digest


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_text = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids_by_text.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    return [
        (doc_id, ids[0], len(ids), rank == 0, digest(text))
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_hash_collisions_do_not_merge_distinct_texts():
    contents = [b"a", b"b", b"a", b"", b"c", b"b", b""]
    canonical_indices = match_equal_records(pa.array(contents), np.zeros(7, np.uint64))
    assert [contents[i] for i in canonical_indices] == contents and len(
        set(canonical_indices)
    ) == 4


def test_handles_edge_case_rows(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "a \t\r\n b",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
        " ",
    ]
    rows = [
        *enumerate(texts),
        (3, "x"),
        (None, "x"),
        (None, "alone"),
        (-(2**63), "a  b"),
    ]
    assert to_multiset(find_exact_duplicates(documents(rows))) == to_multiset(
        brute_force_duplicates(rows)
    )
    assert find_exact_duplicates(documents([])).collect() == []


def test_oversized_buckets_are_split_recursively(documents, monkeypatch):
    rng = random.Random(1)
    depths = []
    original_groups = module._MultiPassDeduplicator.groups
    rows = [
        (n, "hot " * 300 if n % 3 == 0 else f"{rng.randrange(2500):>60}")
        for n in range(6000)
    ]

    def spy_groups(deduplicator, records, n_buckets, depth):
        depths.append(depth)
        return original_groups(deduplicator, records, n_buckets, depth)

    monkeypatch.setattr(module._MultiPassDeduplicator, "groups", spy_groups)
    assert to_multiset(
        find_exact_duplicates(documents(rows), bucket_bytes=40_000)
    ) == to_multiset(brute_force_duplicates(rows))
    assert max(depths) >= 1


def test_keeps_one_row_per_text_with_duplicate_ids(documents):
    docs_df = documents(
        [(2, "a b"), (1, "a  b"), (1, "a  b"), (2, "c"), (None, None), (None, None)]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(1, "a  b"), (2, "c"), (None, None)]
    )


def test_duplicate_groups_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        sql = (files("asknown.llm") / "exact_duplicate_groups.sql").read_text()
        expected = pa.table(connection.sql(sql).arrow())
    assert_same_table(
        queries.exact_duplicate_groups(spark, sample_dir).toArrow(), expected
    )
