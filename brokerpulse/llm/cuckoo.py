"""A vectorized cuckoo filter that operates on arrays of keys.

Each key is stored as a 16-bit fingerprint in one of two buckets. Either bucket can be derived from
the other and the fingerprint (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014).
There are no false negatives, and the false positive rate is about 1 in 8,000.
"""

import numpy as np

SLOTS_PER_BUCKET = 4

_TARGET_LOAD_FACTOR = 0.9
_MAX_KICKS = 500
_HASH_MULTIPLIER = 0x5BD1E995


class FilterFullError(Exception):
    """The keys do not fit. The filter is unchanged; resizing it requires the original keys."""


class CuckooFilter:
    """Keys must be well-mixed 64-bit hashes. A key inserted twice is stored twice."""

    def __init__(self, slots: bytes):
        self._slots = np.frombuffer(slots, "<u2").reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def with_room_for(cls, capacity: int) -> "CuckooFilter":
        num_buckets = (
            1 << int(capacity / (SLOTS_PER_BUCKET * _TARGET_LOAD_FACTOR)).bit_length()
        )
        return cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __len__(self) -> int:
        return np.count_nonzero(self._slots)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(keys)
        candidate_slots = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fingerprints)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def offer(self, keys: np.ndarray) -> np.ndarray:
        """Probe the keys as if sequentially, inserting each miss. Return a boolean mask of hits."""
        fingerprints, buckets = self._locate(keys)
        lower_buckets = np.minimum(buckets, self._other(buckets, fingerprints))
        # A key is also a hit if an earlier key in this batch has the same fingerprint and buckets.
        first_indices = _first_occurrence_indices(lower_buckets << 16 | fingerprints)
        hits = np.ones(len(keys), bool)
        hits[first_indices] = self.contains(keys[first_indices])
        self.insert(keys[~hits])
        return hits

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys in rounds of one fingerprint per bucket, evicting an entry if it is full."""
        if len(self) + len(keys) > self._slots.size:
            raise FilterFullError
        slots = self._slots.copy()
        rng = np.random.default_rng(0)
        fingerprints, buckets = self._locate(keys)
        for _ in range(_MAX_KICKS):
            indices = _first_occurrence_indices(buckets)
            target = buckets[indices]
            is_empty = slots[target] == 0
            random_slot = rng.integers(SLOTS_PER_BUCKET, size=len(indices))
            slot = np.where(is_empty.any(axis=1), is_empty.argmax(axis=1), random_slot)
            slots[target, slot], fingerprints[indices] = (
                fingerprints[indices],
                slots[target, slot],
            )
            buckets[indices] = self._other(target, fingerprints[indices])
            fingerprints, buckets = (
                fingerprints[fingerprints > 0],
                buckets[fingerprints > 0],
            )
            if not len(fingerprints):
                self._slots = slots
                return
        raise FilterFullError

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys known to be inserted. A false positive would remove another key's entry."""
        slots = self._slots.copy()
        fingerprints, buckets = self._locate(keys)
        while len(fingerprints):
            in_bucket = (slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            indices = _first_occurrence_indices(buckets)
            matches = slots[buckets[indices]] == fingerprints[indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("a key to delete is not in the filter")
            slots[buckets[indices], matches.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, indices)
            buckets = np.delete(buckets, indices)
        self._slots = slots

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's nonzero fingerprint (0 marks an empty slot) and primary bucket."""
        return (keys >> 32) % 0xFFFF + 1, keys % len(self._slots)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ fingerprints * _HASH_MULTIPLIER >> 8) % len(self._slots)


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_index=True)[1]
