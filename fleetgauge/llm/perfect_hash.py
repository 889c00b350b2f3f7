"""Minimal perfect hashing via hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from fleetgauge.llm.words import extend_hashes

_SEED_BATCH_SIZE = 32


class PerfectHash:
    """An immutable map from bytes to integers, with one slot per key and one probe per lookup.

    Each key hashes to a bucket. A bucket stores either a seed that rehashes its keys to free slots
    or, for a single-key bucket, the bitwise complement of that key's slot.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        keys = list(entries)
        hashes = _hash_keys(keys)
        if not keys or len(set(hashes.tolist())) < len(keys):
            raise ValueError("A perfect hash needs keys, and their hashes must differ.")
        self._size = len(keys)
        self._buckets = self._displacements(hashes)
        slot_order = np.argsort(self.slots(hashes))
        self._keys = pa.array(keys, pa.large_binary()).take(slot_order)
        self._values = np.fromiter(entries.values(), np.int64)[slot_order]

    def lookup(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = self.slots(_hash_keys(keys))
        is_match = pc.equal(self._keys.take(slots), pa.array(keys, pa.large_binary()))
        return np.where(
            is_match.to_numpy(zero_copy_only=False), self._values[slots], -1
        )

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the single candidate slot for each key hash."""
        entries = self._buckets[hashes % self._size]
        return np.where(
            entries < 0, ~entries, self._scattered(hashes, entries.astype(np.uint64))
        )

    def _scattered(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        mixed = extend_hashes(extend_hashes(seeds, hashes), seeds) >> np.uint64(24)
        return mixed.astype(np.int64) % self._size

    def _displacements(self, hashes: np.ndarray) -> np.ndarray:
        buckets = defaultdict(list)
        for key_hash in hashes.tolist():
            buckets[key_hash % self._size].append(key_hash)
        entries = np.zeros(self._size, dtype=np.int64)
        is_free = np.ones(self._size, dtype=bool)
        collision_buckets = [bucket for bucket in buckets if len(buckets[bucket]) > 1]
        for bucket in sorted(
            collision_buckets, key=lambda bucket: -len(buckets[bucket])
        ):
            entries[bucket], slots = self._first_fit(
                np.array(buckets[bucket], np.uint64), is_free
            )
            is_free[slots] = False
        singleton_buckets = [bucket for bucket in buckets if len(buckets[bucket]) == 1]
        entries[singleton_buckets] = ~np.flatnonzero(is_free)
        return entries

    def _first_fit(
        self, hashes: np.ndarray, is_free: np.ndarray
    ) -> tuple[int, list[int]]:
        for base_seed in count(0, _SEED_BATCH_SIZE):
            seeds = np.arange(base_seed, base_seed + _SEED_BATCH_SIZE, dtype=np.uint64)
            candidate_slots = self._scattered(hashes, seeds[:, None])
            for seed_idx in np.flatnonzero(is_free[candidate_slots].all(axis=1)):
                if len(set(slots := candidate_slots[seed_idx].tolist())) == len(hashes):
                    return base_seed + seed_idx, slots


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
