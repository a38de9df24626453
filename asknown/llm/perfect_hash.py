"""Minimal perfect hashing using the hash-and-displace method of Belazzougui et al. (2009)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from asknown.llm.arrays import GOLDEN, byte_view, hash_rows, mix


class PerfectHash:
    """A single-probe lookup table that maps ``n`` distinct byte strings to exactly ``n`` slots.

    Keys are hashed into buckets. A bucket with multiple keys stores the seed of a second hash that
    places them without collisions. A singleton bucket stores the bitwise complement of its slot.
    """

    def __init__(self, keys: pa.Array):
        hashes = hash_rows(*byte_view(keys))
        if not 0 < len(keys) == len(np.unique(hashes)):
            raise ValueError("there must be keys, and they must be distinct")
        self._keys = keys
        self._seeds = np.zeros(len(keys), np.int64)
        self._key_at = np.full(len(keys), -1)

        buckets = self._reduce(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        for size in range(bucket_sizes.max(), 1, -1):
            self._displace(np.flatnonzero(bucket_sizes == size), hashes, buckets)
        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(self._key_at < 0)
        self._seeds[buckets[singletons]], self._key_at[free_slots] = (
            ~free_slots,
            singletons,
        )

    def find(self, queries: pa.Array) -> np.ndarray:
        """Return the index of each query string in the keys, or -1 if it is not found."""
        candidates = self._key_at[self._slots(hash_rows(*byte_view(queries)))]
        return np.where(pc.equal(self._keys.take(candidates), queries), candidates, -1)

    def _displace(
        self, pending: np.ndarray, hashes: np.ndarray, buckets: np.ndarray
    ) -> None:
        """Increment the pending keys' bucket seeds until every key maps to a distinct free slot."""
        while len(pending):
            self._seeds[buckets[pending]] += 1
            slots = self._slots(hashes[pending])
            has_collision = (self._key_at[slots] >= 0) | (np.bincount(slots)[slots] > 1)
            needs_retry = np.isin(buckets[pending], buckets[pending[has_collision]])
            self._key_at[slots[~needs_retry]] = pending[~needs_retry]
            pending = pending[needs_retry]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        seeds = self._seeds[self._reduce(hashes)]
        displaced = self._reduce(mix(hashes + seeds.view(np.uint64) * GOLDEN))
        return np.where(seeds < 0, ~seeds, displaced)

    def _reduce(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self._seeds))).view(np.int64)
