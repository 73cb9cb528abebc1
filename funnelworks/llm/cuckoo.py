"""A cuckoo filter (Fan et al., CoNEXT 2014) over 16-byte digests. Uses about 2 bytes per key and supports deletion."""

from collections.abc import Sequence

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
_BUILD_LOAD_FACTOR = 0.8


class CuckooFilter:
    """Approximate membership filter with no false negatives and a false positive rate of about 1 in 8,000."""

    def __init__(self, table: bytes) -> None:
        self._buckets = (
            np.frombuffer(table, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def of(cls, keys: Sequence[bytes]) -> "CuckooFilter":
        """Build the smallest filter that holds the given distinct keys within the target load factor."""
        num_buckets = (
            1 << int(len(keys) / (_SLOTS_PER_BUCKET * _BUILD_LOAD_FACTOR)).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
        ).insert(keys):
            num_buckets *= 2
        return cuckoo_filter

    def __len__(self) -> int:
        return np.count_nonzero(self._buckets)

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, keys: Sequence[bytes]) -> np.ndarray:
        fingerprints, primary, alternate = self._locate(keys)
        return (
            (self._buckets[primary] == fingerprints[:, None])
            | (self._buckets[alternate] == fingerprints[:, None])
        ).any(axis=1)

    def insert(self, keys: Sequence[bytes]) -> bool:
        """Insert keys in bulk. Return False if the filter overflowed and must be rebuilt."""
        rng = np.random.default_rng(0)
        fingerprints, buckets, _ = self._locate(keys)
        if len(fingerprints) > np.count_nonzero(self._buckets == 0):
            return False
        for attempt in range(_MAX_EVICTIONS):
            pending = ~self._replace(buckets, np.zeros_like(fingerprints), fingerprints)
            fingerprints = fingerprints[pending]
            buckets = buckets[pending]
            if not len(fingerprints):
                return True
            if attempt:
                # Both buckets were full. Swap in one pending fingerprint per bucket and relocate the evicted one.
                full_buckets, swap_indices = np.unique(buckets, return_index=True)
                slots = rng.integers(_SLOTS_PER_BUCKET, size=len(full_buckets))
                self._buckets[full_buckets, slots], fingerprints[swap_indices] = (
                    fingerprints[swap_indices],
                    self._buckets[full_buckets, slots],
                )
            buckets = self._other_bucket(buckets, fingerprints)
        return False

    def delete(self, keys: Sequence[bytes]) -> None:
        """Delete previously inserted keys. Deleting any other key may remove a colliding key's fingerprint."""
        fingerprints, primary, alternate = self._locate(keys)
        zeros = np.zeros_like(fingerprints)
        pending = ~self._replace(primary, fingerprints, zeros)
        if not self._replace(
            alternate[pending], fingerprints[pending], zeros[pending]
        ).all():
            raise KeyError("the filter does not hold this key")

    def _locate(
        self, keys: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's fingerprint and two buckets. Fingerprints are never 0, which marks an empty slot."""
        halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
        fingerprints = halves[:, 0] % 0xFFFF + 1
        primary = halves[:, 1] % len(self._buckets)
        return fingerprints, primary, self._other_bucket(primary, fingerprints)

    def _other_bucket(
        self, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return buckets ^ (((fingerprints * 0x9E3779B97F4B) >> 16) % len(self._buckets))

    def _replace(
        self, buckets: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Replace one occurrence of ``old`` with ``new`` in each bucket and return a mask of the successes.

        When several requests target the same value in the same bucket, the n-th request gets the n-th matching slot.
        """
        requests = buckets << 16 | old
        order = np.argsort(requests, kind="stable")
        request_ranks = np.empty_like(order)
        request_ranks[order] = np.arange(len(order)) - np.searchsorted(
            requests[order], requests[order]
        )
        slot_found = (self._buckets[buckets] == old[:, None]).cumsum(
            axis=1, dtype=np.int8
        ) > request_ranks[:, None]
        replaced = slot_found[:, -1]
        self._buckets[buckets[replaced], slot_found[replaced].argmax(axis=1)] = new[
            replaced
        ]
        return replaced
