"""A cuckoo filter of SHA-256 digests (Fan et al., 2014)."""

import random
from collections.abc import Collection

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 200
_EMPTY_SLOT = 0


class CuckooFilter:
    """Stores a 16-bit fingerprint of each digest in one of two four-slot buckets.

    There are no false negatives, and the false positive rate is about 1 in 8,000. Either bucket can
    be derived from the other and the fingerprint, so fingerprints can be relocated and deleted.
    """

    def __init__(self, slots: list[int]):
        self.slots = slots
        self.mask = len(slots) // _SLOTS_PER_BUCKET - 1

    @classmethod
    def holding(
        cls, digests: Collection[bytes], num_buckets: int = 16
    ) -> "CuckooFilter":
        """Build a filter of ``digests``, doubling ``num_buckets`` (a power of 2) until they fit."""
        while True:
            cuckoo_filter = cls([_EMPTY_SLOT] * (num_buckets * _SLOTS_PER_BUCKET))
            if all(map(cuckoo_filter.add, digests)):
                return cuckoo_filter
            num_buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, "<u2").tolist())

    def to_bytes(self) -> bytes:
        return np.array(self.slots, "<u2").tobytes()

    @property
    def nests(self) -> int:
        return self.mask + 1

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, buckets = self._locate(digest)
        return self._find(fingerprint, buckets) is not None

    def add(self, digest: bytes) -> bool:
        """Insert a digest, returning False on overflow.

        An overflow drops a fingerprint, so the filter must then be rebuilt from its digests.
        """
        fingerprint, buckets = self._locate(digest)
        slot = self._find(_EMPTY_SLOT, buckets)
        if slot is None:
            rng = random.Random(fingerprint)
            bucket = buckets[0]
            for _ in range(_MAX_KICKS):
                victim_slot = bucket * _SLOTS_PER_BUCKET + rng.randrange(
                    _SLOTS_PER_BUCKET
                )
                fingerprint, self.slots[victim_slot] = (
                    self.slots[victim_slot],
                    fingerprint,
                )
                bucket = self._other(bucket, fingerprint)
                if (slot := self._find(_EMPTY_SLOT, (bucket,))) is not None:
                    break
            else:
                return False
        self.slots[slot] = fingerprint
        return True

    def remove(self, digest: bytes) -> None:
        """Remove a previously added digest. Any other could delete a colliding fingerprint."""
        self.slots[self._find(*self._locate(digest))] = _EMPTY_SLOT

    def _locate(self, digest: bytes) -> tuple[int, tuple[int, int]]:
        fingerprint = int.from_bytes(digest[:4]) % 0xFFFF + 1
        bucket = int.from_bytes(digest[4:12]) & self.mask
        return fingerprint, (bucket, self._other(bucket, fingerprint))

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x5BD1E995 >> 7) & self.mask

    def _find(self, fingerprint: int, buckets: tuple[int, ...]) -> int | None:
        for bucket in buckets:
            bucket_slots = self.slots[
                bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
            ]
            if fingerprint in bucket_slots:
                return bucket * _SLOTS_PER_BUCKET + bucket_slots.index(fingerprint)
        return None
