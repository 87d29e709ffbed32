"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np

from starsift.llm.arrays import mix64
from starsift.llm.batches import hash_strings


class MinimalPerfectHash:
    """Maps ``n`` distinct keys to slots 0 through ``n - 1`` without collisions, storing one integer per key.

    Keys are hashed into ``n`` buckets. A multi-key bucket stores a seed that maps all its keys to free slots; a
    single-key bucket stores the bitwise complement of a remaining slot. Unknown strings also map to a slot, so the
    caller must compare them with the key stored there.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = hash_strings(keys)
        if not len(hashes) or len(np.unique(hashes)) < len(hashes):
            raise ValueError(
                "A perfect hash needs at least one key, and distinct keys."
            )
        self.size = len(hashes)
        self.seeds = np.zeros(self.size, np.int32)

        hashes = hashes[np.argsort(self._buckets(hashes))]
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(self.size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            self._seat(
                hashes[bucket_sizes == bucket_size].reshape(-1, bucket_size), occupied
            )
        self.seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)

    def slots(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return the slot index for each string."""
        hashes = hash_strings(strings)
        seeds = self.seeds[self._buckets(hashes)]
        return np.where(seeds < 0, ~seeds, self._displace(hashes, seeds))

    def _seat(self, pending_hashes: np.ndarray, occupied: np.ndarray) -> None:
        """Find a seed for each row of hashes. Try each seed on all pending rows at once and retry those that collide."""
        for seed in count():
            if not len(pending_hashes):
                return
            slots = self._displace(pending_hashes, np.array([seed]))
            is_unique = np.bincount(slots.ravel())[slots] == 1
            is_assigned = (is_unique & ~occupied[slots]).all(axis=1)
            occupied[slots[is_assigned]] = True
            self.seeds[self._buckets(pending_hashes[is_assigned, 0])] = seed
            pending_hashes = pending_hashes[~is_assigned]

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.size)).astype(np.int64)

    def _displace(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self._buckets(mix64(hashes + seeds.astype(np.uint64)))
