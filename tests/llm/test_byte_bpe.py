from __future__ import annotations

import base64
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from asknown.llm import queries
from asknown.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, decode_ids, encode_texts
from asknown.llm.perfect_hash import PerfectHash
from asknown.llm.pieces import PieceCache
from asknown.llm.tables import BYTE_RANKS, tokenizer_file
from tests.llm.brute_force import EDGE_CASE_ROWS, to_multiset, digest, pack_token_ids


@pytest.fixture(scope="module")
def codec(tokenizer_dir) -> BytePairCodec:
    return BytePairCodec.from_file(tokenizer_file(BYTE_RANKS, tokenizer_dir))


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    lines = tokenizer_file(BYTE_RANKS, tokenizer_dir).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 5000])
def test_perfect_hash_finds_only_known_keys(n_keys):
    strings = pa.array([b"%d" % n for n in range(2 * n_keys)])
    assert PerfectHash(strings[:n_keys]).find(strings).tolist() == [
        *range(n_keys),
        *[-1] * n_keys,
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text(st.characters(max_codepoint=0x52F, codec="utf-8"))
    | st.text("aab  \n'sl1.\u2028語🙂")
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [pack_token_ids(expected_ids(text))]
    assert codec.decode(ids).to_pylist() == [text.encode()]


def test_exact_token_match_skips_merges_and_ties_merge_leftmost():
    codec = BytePairCodec(
        {bytes([n]): n for n in range(256)} | {b"aa": 256, b"xyz": 300}
    )
    ids = codec.encode(pa.array(["xyz", "xyzx", "aaa"])).to_pylist()
    assert ids == [
        pack_token_ids([300]),
        pack_token_ids(list(b"xyzx")),
        pack_token_ids([256, 97]),
    ]
    for unknown_id in (257, 301):
        with pytest.raises(ValueError, match="not in the vocabulary"):
            codec.decode(pa.array([pack_token_ids([unknown_id])]))


@pytest.mark.parametrize(
    "max_pieces, max_bytes", [(1, 1000), (4, 1000), (50, 30), (5000, 1000)]
)
def test_piece_cache_returns_correct_ids_at_any_capacity(max_pieces, max_bytes):
    rng = random.Random(0)
    cache = PieceCache(max_pieces, max_bytes)
    cache_misses = []
    for _ in range(100):
        keys = [b"%d" % n for n in rng.sample(range(12), rng.randrange(4))]
        ids = cache.encode(
            pa.array(keys, pa.binary()),
            lambda key: cache_misses.append(key) or list(key),
        )
        assert ids.to_pylist() == [pack_token_ids(list(key)) for key in keys]
    assert (len(cache_misses) == 12) == (max_pieces == 5000)


def test_handles_edge_case_rows(documents, codec, expected_ids):
    rows = [*EDGE_CASE_ROWS, (20, "<|endoftext|>")]
    texts = [(doc_id, text or "") for doc_id, text in rows]
    encoded_df = encode_texts(documents(rows), codec)
    assert to_multiset(encoded_df) == to_multiset(
        (n, len(ids := expected_ids(t)), pack_token_ids(ids)) for n, t in texts
    )
    assert to_multiset(decode_ids(encoded_df, codec)) == to_multiset(
        (n, text.encode()) for n, text in texts
    )
    assert encode_texts(documents([]), codec).collect() == []


def test_round_trip_query_matches_tiktoken(
    spark, sample_dir, sample_texts, expected_ids
):
    assert to_multiset(queries.byte_pair_round_trip(spark, sample_dir)) == to_multiset(
        (
            doc_id,
            len(ids := expected_ids(text)),
            digest(pack_token_ids(ids)),
            digest(text),
        )
        for doc_id, text in sample_texts.items()
    )
