from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from asknown.llm import queries
from asknown.llm.decontamination import (
    BenchmarkIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.brute_force import (
    EDGE_CASE_ROWS,
    to_multiset,
    brute_force_contamination,
    digest,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("set_bytes", [1 << 20, 300])
def test_find_contamination_matches_brute_force(documents, cluttered, set_bytes):
    rng = random.Random(2)

    def random_text(word_limit: int) -> str:
        words = rng.choices(["a", "B", "é", "É", "c7"], k=rng.randrange(2, word_limit))
        return "".join(word + rng.choice([" ", "_", ".\n"]) for word in words)

    items = [(n, random_text(12)) for n in range(6, 18)]
    items += [
        items[0],
        (9, random_text(12)),
        (None, "IPSUM, dolor!"),
        (30, None),
        (31, "?!"),
        (32, "x"),
    ]
    docs = [*EDGE_CASE_ROWS, *((n, random_text(60)) for n in range(100, 200))]
    hits_df = find_contamination(
        documents(docs), cluttered(items, ITEMS_SCHEMA), 4, set_bytes
    )
    assert to_multiset(hits_df.drop("text_hash")) == to_multiset(
        brute_force_contamination(docs, items, 4)
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr("asknown.llm.words.mix", np.zeros_like)
    index = BenchmarkIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b c", "d e f"]}), 3
    )
    _, hit_words, item_ids = index.scan(pa.array(["a b d e f", "a b", "c d e"]))
    assert hit_words.to_pylist() == [[2, 3, 4], [], []] and item_ids.to_pylist() == [
        ["2"],
        [],
        [],
    ]


def test_handles_empty_tables(documents, cluttered):
    hits_df = find_contamination(documents([(1, "a b")]), cluttered([], ITEMS_SCHEMA))
    assert to_multiset(hits_df.drop("text_hash")) == to_multiset([(1, 2, [], [])])
    assert (
        find_contamination(documents([]), cluttered([(1, "a")], ITEMS_SCHEMA)).collect()
        == []
    )


def test_removes_contaminated_spans_or_documents(documents, cluttered):
    docs_df = documents(
        [(1, "Où? One, two; THREE. So one two three"), (2, "one two"), (3, None)]
    )
    hits_df = find_contamination(
        docs_df, cluttered([(1, "one two three")], ITEMS_SCHEMA)
    )
    assert to_multiset(remove_contaminated_spans(docs_df, hits_df)) == to_multiset(
        [(1, "Où? . So "), (2, "one two"), (3, "")]
    )
    assert to_multiset(drop_contaminated(docs_df, hits_df)) == to_multiset(
        docs_df.where("doc_id > 1")
    )


def test_benchmark_overlap_query_matches_brute_force(spark, sample_dir, sample_texts):
    items = spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            digest(",".join(item_ids)),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in brute_force_contamination(
            sample_texts.items(), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.benchmark_overlap(spark, sample_dir)) == to_multiset(
        expected
    )
