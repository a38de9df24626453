from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from asknown.llm.arrays import byte_view, hash_rows
from asknown.llm.batches import map_slices
from asknown.llm.corpus import most_frequent, sample_excerpts, exclude_documents
from asknown.llm.words import NON_ALPHANUMERIC, split_words
from tests.llm.brute_force import to_multiset, plain_words_of, words_of


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text(" \n\x0b\x00aB.é9_\u00a0", max_size=30), max_size=6)
)
def test_split_words_matches_reference_tokenizers(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    for words, tokenize in (
        (split_words(sliced), words_of),
        (split_words(sliced, NON_ALPHANUMERIC), plain_words_of),
    ):
        assert words.strings.to_pylist() == [
            word for text in texts for word in tokenize(text)
        ]
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]


def test_row_hash_uses_every_byte_and_ignores_row_position():
    rows = [bytes(n) for n in range(40)] + [
        bytes(n) + b"x" + bytes(39 - n) for n in range(40)
    ]
    rows += [b"12345678abcdefgh", b"abcdefgh12345678"]
    hashes = hash_rows(*byte_view(pa.array(rows)))
    assert len(set(hashes)) == len(rows)
    assert np.array_equal(hash_rows(*byte_view(pa.array(rows[::-1]))), hashes[::-1])


def test_windows_do_not_cross_document_boundaries():
    starts, hashes = split_words(pa.array(["a b a b", "a", "b A B"])).windows(2)
    assert starts.tolist() == [0, 1, 2, 5, 6]
    assert (hashes == hashes[0]).tolist() == [True, False, True, False, True]


def test_map_slices_limits_size_without_splitting_rows(frame):
    df = frame([("x" * n,) for n in (40, 40, 40, 500, 40)], "text string").coalesce(1)
    sizes_df = map_slices(
        df, lambda batch: [[batch.num_rows]], "n int", slice_bytes=100
    )
    assert [row.n for row in sizes_df.collect()] == [3, 1, 1]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = spark.range(3000).selectExpr(
        "id doc_id", "repeat(id, 50) text", "id < 200 AS rare"
    )
    sample = to_multiset(sample_excerpts(docs_df, 100, 20, col("rare")))
    assert 70 <= sample.total() <= 100 and {len(text) for _, text in sample} == {20}
    assert 30 <= sum(n for (label, _), n in sample.items() if label == "true") <= 70
    assert (
        to_multiset(sample_excerpts(docs_df.repartition(5), 100, 20, col("rare")))
        == sample
    )
    with pytest.raises(ValueError, match="distinct labels"):
        sample_excerpts(docs_df, 100, 20, col("doc_id"))


def test_most_frequent_never_exceeds_limit(frame):
    counts_df = frame(zip("abcde", (9, 5, 5, 5, 1)), "word string, count long")
    actual = [
        "".join(sorted(most_frequent(counts_df, n)["word"].to_pylist()))
        for n in (3, 4, 9)
    ]
    assert actual == ["a", "abcd", "abcde"]


def test_exclude_documents_drops_by_id_without_shuffle(documents):
    docs_df = documents([(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    remaining_df = exclude_documents(docs_df, docs_df.where("text IN ('a', 'd')"))
    assert remaining_df.columns == docs_df.columns and [
        row.text for row in remaining_df.collect()
    ] == ["c"]
    assert (
        "hashpartitioning"
        not in remaining_df._jdf.queryExecution().executedPlan().toString()
    )
