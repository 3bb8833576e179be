"""A cuckoo filter (Fan et al., 2014) that stores one shard's digests as 16-bit fingerprints and supports deletion."""

import random
from array import array
from collections.abc import Collection

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


class FilterOverflowError(Exception):
    """No free slot was found for a fingerprint. It has been dropped, so the filter must be rebuilt from its keys."""


class CuckooFilter:
    """Approximate set membership with no false negatives and a false positive rate of about 1 in 10,000."""

    def __init__(self, slots: bytes = bytes(2 * _SLOTS_PER_BUCKET * 16)):
        self._slots = array("H", slots)
        self.buckets = len(self._slots) // _SLOTS_PER_BUCKET

    @classmethod
    def of(cls, digests: Collection[bytes]) -> "CuckooFilter":
        """Build a filter from distinct digests, with a load factor of at most 50%."""
        n_buckets = 2 << (len(digests) // _SLOTS_PER_BUCKET).bit_length()
        while True:
            cuckoo_filter = cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))
            try:
                for digest in digests:
                    cuckoo_filter.insert(digest)
                return cuckoo_filter
            except FilterOverflowError:
                n_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, candidate_buckets = self._locate(digest)
        return any(
            fingerprint in self._bucket(candidate) for candidate in candidate_buckets
        )

    def insert(self, digest: bytes) -> None:
        """Add a digest, evicting fingerprints to their alternate buckets if both candidate buckets are full."""
        fingerprint, candidate_buckets = self._locate(digest)
        if any(
            self._replace(candidate, 0, fingerprint) for candidate in candidate_buckets
        ):
            return
        bucket = candidate_buckets[0]
        rng = random.Random(fingerprint)
        for _ in range(_MAX_KICKS):
            slot = bucket * _SLOTS_PER_BUCKET + rng.randrange(_SLOTS_PER_BUCKET)
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, 0, fingerprint):
                return
        raise FilterOverflowError

    def delete(self, digest: bytes) -> None:
        """Remove a digest. Deleting one that was never inserted may remove a colliding digest's fingerprint."""
        fingerprint, candidate_buckets = self._locate(digest)
        if not any(
            self._replace(candidate, fingerprint, 0) for candidate in candidate_buckets
        ):
            raise KeyError(digest.hex())

    def _locate(self, digest: bytes) -> tuple[int, tuple[int, int]]:
        fingerprint = int.from_bytes(digest[:2], "big") or 1
        bucket = int.from_bytes(digest[2:10], "big") % self.buckets
        return fingerprint, (bucket, self._other(bucket, fingerprint))

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 32)) % self.buckets

    def _bucket(self, bucket: int) -> array:
        return self._slots[
            bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
        ]

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._bucket(bucket)
        if old in fingerprints:
            self._slots[bucket * _SLOTS_PER_BUCKET + fingerprints.index(old)] = new
        return old in fingerprints
