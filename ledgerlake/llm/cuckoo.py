"""A cuckoo filter: a small set of fingerprints that answers "surely not" or "maybe", and can forget."""

from __future__ import annotations

import numpy as np

from ledgerlake.llm.texts import scramble

SLOTS = 4


class CuckooFilter:
    """Holds 64-bit keys as 16-bit fingerprints in one of two buckets each."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(3, int(keys / SLOTS / 0.8).bit_length())
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.table.tobytes()

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets; either bucket follows from the other and the fingerprint."""
        mixed = scramble(keys.astype(np.int64).view(np.uint64))
        prints = (mixed % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        one = (mixed >> np.uint64(20)).astype(np.int64) & (len(self.table) - 1)
        return prints, one, one ^ self.shift(prints)

    def shift(self, prints: np.ndarray) -> np.ndarray:
        return scramble(prints.astype(np.uint64)).astype(np.int64) & (len(self.table) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, one, two = self.places(keys)
        return (self.table[one] == prints[:, None]).any(1) | (self.table[two] == prints[:, None]).any(1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys; False if the filter is too full, and then it has to be built anew."""
        random = np.random.default_rng(len(keys))
        for mark, one, two in zip(*self.places(keys)):
            for _ in range(500):
                for bucket in (one, two):
                    free = np.flatnonzero(self.table[bucket] == 0)
                    if len(free):
                        self.table[bucket, free[0]] = mark
                        break
                else:
                    bucket, slot = (one, two)[random.integers(2)], random.integers(SLOTS)
                    mark, self.table[bucket, slot] = self.table[bucket, slot], mark
                    one = bucket
                    two = bucket ^ int(self.shift(np.array([mark], np.uint16))[0])
                    continue
                break
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that were added before."""
        for mark, one, two in zip(*self.places(keys)):
            for bucket in (one, two):
                found = np.flatnonzero(self.table[bucket] == mark)
                if len(found):
                    self.table[bucket, found[0]] = 0
                    break
