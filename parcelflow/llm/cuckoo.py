"""Cuckoo filters over 64-bit keys, with bulk operations in numpy.

A filter answers "certainly not present" or "probably present" and, unlike a Bloom filter,
forgets keys that are removed.  Each key leaves a 16-bit fingerprint in one of two buckets of
four slots.  A missing key is taken for present in about one of 8,000 cases.
"""

from __future__ import annotations

import numpy as np

from parcelflow.llm.words import mix

SLOTS = 4


class CuckooFilter:
    """A filter for about ``capacity`` keys; ``slots`` restores a stored one."""

    def __init__(self, capacity: int = 0, slots: bytes | None = None):
        if slots is None:
            n = 1 << max(2, int(np.ceil(np.log2(max(capacity, 1) / SLOTS / 0.85))))
            self.slots = np.zeros((n, SLOTS), np.uint16)
        else:
            self.slots = np.frombuffer(slots, np.uint16).reshape(-1, SLOTS).copy()

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h = mix(np.asarray(keys).view(np.uint64))
        marks = ((h >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        first = (h & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(marks) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, a, b = self._places(keys)
        return ((self.slots[a] == marks[:, None]) | (self.slots[b] == marks[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Adds distinct keys; False if the filter is too full, which leaves it unusable."""
        marks, bucket, _ = self._places(keys)
        rng = np.random.default_rng(len(marks))
        for turn in range(500):
            if not len(marks):
                return True
            order = np.argsort(bucket, kind="stable")
            marks, bucket = marks[order], bucket[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = self.slots[bucket] == 0
            fits = rank < free.sum(axis=1)
            slot = np.argmax(np.cumsum(free, axis=1) == rank[:, None] + 1, axis=1)
            self.slots[bucket[fits], slot[fits]] = marks[fits]
            marks, bucket = marks[~fits], bucket[~fits]
            if turn:  # one of those left over in each bucket takes the slot of an earlier mark
                turned, who = np.unique(bucket, return_index=True)
                victim = rng.integers(0, SLOTS, len(turned))
                evicted = self.slots[turned, victim].copy()
                self.slots[turned, victim] = marks[who]
                marks[who] = evicted
            bucket = self._other(bucket, marks)
        return not len(marks)

    def remove(self, keys: np.ndarray) -> None:
        """Forgets distinct keys, all of which must have been inserted."""
        marks, a, b = self._places(keys)
        for mark, *buckets in zip(marks.tolist(), a.tolist(), b.tolist(), strict=True):
            for bucket in buckets:
                found = np.flatnonzero(self.slots[bucket] == mark)
                if len(found):
                    self.slots[bucket, found[0]] = 0
                    break
