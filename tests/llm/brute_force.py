"""Brute-force reference implementations of the operators, and edge-case test inputs."""

from __future__ import annotations

import re
import struct
from collections import Counter
from collections.abc import Iterable, Mapping
from hashlib import sha256
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "\x00 \x00\x00",
    "It's  THEY'LL\n\n  É é e\u0301 ß \u00a0\u2003 \x1c\x85 日本語 🙂🙂 ٣٤ 1234567",
    "a" * 70_000,
    "lorem ipsum dolor " * 15_000,
]

# The edge-case texts with unique IDs, plus a duplicate row and a row with a null ID.
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id at all")]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def plain_words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def shingles(text: str | None, shingle_size: int) -> set[bytes]:
    words = words_of(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {b" ".join(words[start : start + shingle_size]) for start in starts}


def brute_force_components(
    texts: Mapping[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Compute ``(doc_id, n_shingles, component_id)`` using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        sizes = len(shingles_a), len(shingles_b)
        if (
            min(sizes)
            and 100 * min(sizes) >= threshold_pct * max(sizes)
            and components[a] is not components[b]
        ):
            overlap = len(shingles_a & shingles_b)
            if 100 * overlap >= threshold_pct * (sum(sizes) - overlap):
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id])) for doc_id in texts
    ]


def brute_force_contamination(
    docs: Iterable[tuple], items: Iterable[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Compute ``(doc_id, n_words, hit_words, item_ids)`` using an inverted word n-gram index."""
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = plain_words_of(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_key = "" if item_id is None else str(item_id)
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_key
            )
    ngram_lengths = set(map(len, ngram_index))
    results = []
    for doc_id, text in docs:
        words = plain_words_of(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        results.append((doc_id, len(words), sorted(hit_positions), sorted(item_ids)))
    return results


def assert_gradients(weights: dict, gradients: dict, loss_fn) -> None:
    """Check gradients against central differences along a random direction per weight matrix."""
    rng = np.random.default_rng(0)
    assert set(gradients) == set(weights)
    for name, matrix in weights.items():
        delta = 1e-6 * rng.normal(size=matrix.shape)
        matrix += delta
        loss_plus = loss_fn()
        matrix -= 2 * delta
        loss_minus = loss_fn()
        matrix += delta
        np.testing.assert_allclose(
            (loss_plus - loss_minus) / 2, (gradients[name] * delta).sum(), rtol=1e-4
        )
