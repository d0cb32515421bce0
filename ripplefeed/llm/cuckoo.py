"""Cuckoo filter: a compact probabilistic set that supports deletion and has no false negatives."""

from __future__ import annotations

import random

import numpy as np

SLOTS = 4
TAG_TYPE = np.dtype("<u2")
# Maximum load factor of a new filter, leaving headroom for later insertions.
INITIAL_LOAD = 0.7
MAX_EVICTIONS = 500


class CuckooFilter:
    """Cuckoo filter with four 16-bit tags per bucket, for uniformly distributed 64-bit keys (Fan et al., 2014).

    The false positive rate is about 1 in 10,000.
    """

    def __init__(self, serialized: bytes):
        self._buckets = np.frombuffer(serialized, TAG_TYPE).reshape(-1, SLOTS).copy()

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter containing `keys`. The number of buckets is a power of two."""
        n_buckets = 1 << int(len(keys) / (SLOTS * INITIAL_LOAD)).bit_length()
        while not (cuckoo := cls(bytes(n_buckets * SLOTS * TAG_TYPE.itemsize))).insert(
            keys
        ):
            n_buckets *= 2
        return cuckoo

    def __bytes__(self) -> bytes:
        return self._buckets.tobytes()

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely absent."""
        tags, primary, alternate = self._places(keys)
        return (
            (self._buckets[primary] == tags[:, None])
            | (self._buckets[alternate] == tags[:, None])
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys not already present. Return False on overflow, which loses keys and requires a rebuild."""
        rng = random.Random(0)
        for tag, primary, alternate in zip(
            *(values.tolist() for values in self._places(keys))
        ):
            bucket = primary if 0 in self._buckets[primary].tolist() else alternate
            for _ in range(MAX_EVICTIONS):
                slots = self._buckets[bucket].tolist()
                slot = slots.index(0) if 0 in slots else rng.randrange(SLOTS)
                self._buckets[bucket, slot], tag = tag, slots[slot]
                if not tag:
                    break
                bucket = self._other_bucket(bucket, tag)
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys, which must have been inserted. Removing an absent key could delete another key's tag."""
        for tag, primary, alternate in zip(
            *(values.tolist() for values in self._places(keys))
        ):
            bucket = primary if tag in self._buckets[primary].tolist() else alternate
            self._buckets[bucket, self._buckets[bucket].tolist().index(tag)] = 0

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Tags start at 1 because 0 is reserved for empty slots.
        tags = (keys >> 32) % np.iinfo(TAG_TYPE).max + 1
        primary = keys & (len(self._buckets) - 1)
        return tags, primary, self._other_bucket(primary, tags)

    def _other_bucket(self, bucket, tag):
        return (bucket ^ (tag * 0x9E3779B1 >> 12)) & (len(self._buckets) - 1)
