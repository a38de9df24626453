from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from asknown.llm import queries, varbyte
from asknown.llm.tables import WORD_TOKENIZER, tokenizer_file
from asknown.llm.token_files import (
    DocumentTokenizer,
    read_token_files,
    write_token_files,
)
from tests.llm.brute_force import EDGE_CASE_ROWS, to_multiset, pack_token_ids


def tokenize_sequentially(rows, path, eos_id: int) -> list[tuple]:
    """Encode each full text with ``tokenizers`` and return ``(doc_id, offset, ids)`` tuples."""
    tokenizer = Tokenizer.from_file(str(path))
    offset = 0
    results = []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        results.append((doc_id, offset, ids))
        offset += len(ids)
    return results


def test_varbyte_encoding_layout():
    control, data = varbyte.encode(np.array([255, 256, 65536, 2**32 - 1, 7]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes.fromhex("ff 0001 000001 ffffffff 07 00 00 00")
    with pytest.raises(ValueError, match="do not describe"):
        varbyte.decode(control, data[:-1], 5)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 70_000)))
def test_varbyte_round_trip(values):
    assert (
        varbyte.decode(*varbyte.encode(np.array(values)), len(values)).tolist()
        == values
    )


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip(
    spark, documents, configure, tokenizer_dir, tmp_path, name, by_word
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (2**62, "ΟΔΟΣ <|endoftext|>x \u0301e"),
        *EDGE_CASE_ROWS,
        (3, "x y"),
        (-4, "first"),
    ]
    path = tokenizer_file(name, tokenizer_dir)
    output_dir = str(tmp_path)
    write_token_files(
        documents(rows), DocumentTokenizer(path, 70_000, by_word), output_dir
    )

    expected = tokenize_sequentially(rows, path, 70_000)
    result_df = read_token_files(spark, output_dir)
    assert to_multiset(result_df) == to_multiset(
        (doc_id, offset, len(ids), pack_token_ids(ids))
        for doc_id, offset, ids in expected
    )
    counts = Counter(token for *_, ids in expected for token in ids)
    ranks = spark.read.parquet(f"{output_dir}/ranks").orderBy("rank").take(len(counts))
    assert [row.token_id for row in ranks] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert spark.read.parquet(f"{output_dir}/shards").count() > 1


def test_empty_corpus_round_trips_and_cannot_be_overwritten(
    spark, documents, tokenizer_dir, tmp_path
):
    tokenizer = DocumentTokenizer(
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir), 2, by_word=True
    )
    write_token_files(documents([]), tokenizer, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents([]), tokenizer, str(tmp_path))


def test_by_word_encoding_matches_full_text_encoding(tokenizer_dir):
    rng = random.Random(11)
    path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    parts = [
        *"aJsé7Σ語²”.,'<>=  \n\xa0",
        *map(chr, (0x301, 0x30C, 0x338)),
        "the",
        "<|endoftext|>",
    ]
    texts = pa.array(["".join(rng.choices(parts, k=12)) for _ in range(5000)])
    actual, expected = (
        DocumentTokenizer(path, 2, by_word).encode(texts) for by_word in (True, False)
    )
    assert all(map(np.array_equal, actual, expected))


def test_by_word_encoding_handles_punctuation_after_any_character(tokenizer_dir):
    path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    code_points = range(0x20000)
    texts = pa.array(
        [f"a{chr(code)}!" for code in code_points if not 0xD800 <= code < 0xE000]
    )
    actual, expected = (
        DocumentTokenizer(path, 2, by_word).encode(texts) for by_word in (True, False)
    )
    assert all(map(np.array_equal, actual, expected))


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        DocumentTokenizer(
            tokenizer_file("byte_bpe_50k.json", tokenizer_dir), 2, by_word=True
        )


def test_round_trip_query_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, tokenizer_dir
):
    path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    assert to_multiset(queries.token_file_round_trip(spark, sample_dir)) == to_multiset(
        (doc_id, offset, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, offset, ids in tokenize_sequentially(sample_texts.items(), path, 2)
    )
