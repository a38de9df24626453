"""Byte-level BPE encoding and decoding. Token ids match tiktoken's for the same ranks.

A regex splits the text into pre-tokens, which are deduplicated per batch and encoded in two stages.
A minimal perfect hash looks up those already in the vocabulary. The rest are merged from bytes
using a linked list and a min-heap, which takes ``O(n log n)`` time even for very long pre-tokens.

Letter and digit classes follow the Unicode version of the ``regex`` package. Text may be split
differently around characters newer than tiktoken's Unicode version, but still decodes losslessly.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from asknown.llm.batches import Columns, map_slices
from asknown.llm.corpus import select_texts
from asknown.llm.perfect_hash import PerfectHash
from asknown.llm.pieces import PieceCache, join_pieces, pack_ids, unpack_ids

# Matches contractions, then letters, digits or symbols (optional leading space), then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairCodec:
    """A byte-level BPE tokenizer. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._whole = PerfectHash(pa.array(list(ranks), pa.large_binary()))
        self._whole_ids = np.array(list(ranks.values()))
        self._cache = PieceCache()

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        matches, offsets = [], [0]
        for text in texts.to_pylist():
            matches += self._pattern.findall(text or "", concurrent=False)
            offsets.append(len(matches))
        pieces = pa.array(matches, pa.large_string()).dictionary_encode()
        unique_pieces = pieces.dictionary.cast(pa.large_binary())

        vocab_indices = self._whole.find(unique_pieces)
        single_token_ids = pack_ids(
            self._whole_ids[vocab_indices], np.arange(len(unique_pieces) + 1)
        )
        needs_merge = pa.array(vocab_indices < 0)
        merged_ids = self._cache.encode(unique_pieces.filter(needs_merge), self._merge)
        ids = pc.replace_with_mask(single_token_ids, needs_merge, merged_ids)
        return join_pieces(ids.take(pieces.indices), np.array(offsets))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row's packed token ids to bytes."""
        ids, offsets = unpack_ids(packed_ids)
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        return join_pieces(tokens, offsets)

    def _merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges until none remain, lowest rank first and leftmost on ties.

        Segments form a doubly linked list indexed by start offset. The heap holds candidate pairs
        as ``(rank, start, middle, end)``; stale entries are skipped when popped.
        """
        get_rank, size = self._ranks.get, len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if next_start[start] != middle or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, -1, start
            if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
                heappush(heap, (rank, prev_start[start], start, end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, end, next_start[end]))

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_start[start]]))
            start = next_start[start]
        return ids


def encode_texts(
    docs_df: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    There are no special tokens. Null or empty text produces no tokens. Duplicate rows and rows with
    a null ``doc_id`` are encoded normally. With ``round_trip``, the ids are also decoded into a
    ``decoded`` column in the same pass. No shuffle is required.
    """
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = broadcast_codec.value.encode(batch["text"])
        columns = [batch["doc_id"], np.diff(unpack_ids(ids)[1]), ids]
        return [*columns, broadcast_codec.value.decode(ids)] if round_trip else columns

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return map_slices(select_texts(docs_df), encode_batch, schema)


def decode_ids(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``decoded``. Null decodes to empty bytes.

    The output is binary because a slice of token ids may not align with character boundaries.
    Out-of-vocabulary ids raise an error.
    """
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], broadcast_codec.value.decode(batch["ids"])

    return map_slices(
        encoded_df.select("doc_id", "ids"), decode_batch, "doc_id long, decoded binary"
    )
