"""A minimal perfect hash over byte strings, built with the hash-and-displace method (Belazzougui et al., 2009)."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmill.llm.batches import hash_spans, mix64

_KEYS_PER_BUCKET = 2
_SEEDS_PER_TRY = 32


class PerfectHash:
    """Maps ``n`` distinct keys to slots ``0..n-1`` and supports vectorized lookups without probing.

    A string's hash selects a bucket. Each bucket stores either a seed that maps its keys to slots without collisions
    or, if it has a single key, the bitwise complement of that key's slot.
    """

    def __init__(self, keys: Sequence[bytes]):
        strings = pa.array(keys, pa.large_binary())
        hashes = _hash_strings(strings)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError(
                "a perfect hash needs keys, and no two of them may hash alike"
            )
        self._seeds = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int64)
        bucket_ids = (hashes % len(self._seeds)).astype(np.int64)
        bucket_sizes = np.bincount(bucket_ids, minlength=len(self._seeds))
        bucket_hashes = np.split(
            hashes[np.argsort(bucket_ids)], np.cumsum(bucket_sizes)
        )
        occupied = np.zeros(len(keys), bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            self._seeds[bucket] = _claim_free_slots(bucket_hashes[bucket], occupied)
        self._seeds[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
        self.keys = strings.take(np.argsort(self._slots(hashes, len(keys))))

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in ``keys``, or -1 if absent. Bytes are compared to rule out false positives."""
        slots = self._slots(_hash_strings(strings), len(self.keys))
        return np.where(pc.equal(self.keys.take(slots), strings), slots, -1)

    def _slots(self, hashes: np.ndarray, n_slots: int) -> np.ndarray:
        seeds = self._seeds[hashes % len(self._seeds)]
        return np.where(seeds < 0, ~seeds, _compute_slots(hashes, seeds, n_slots))


def _hash_strings(strings: pa.LargeBinaryArray) -> np.ndarray:
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return hash_spans(data.to_pybytes(), offsets[:-1], offsets[1:])


def _compute_slots(hashes: np.ndarray, seeds: np.ndarray, n_slots: int) -> np.ndarray:
    return (mix64(hashes + seeds.view(np.uint64)) % n_slots).astype(np.int64)


def _claim_free_slots(hashes: np.ndarray, occupied: np.ndarray) -> int:
    """Return the first seed that maps the hashes to distinct free slots, and mark those slots as occupied."""
    for first_seed in count(step=_SEEDS_PER_TRY):
        seeds = np.arange(first_seed, first_seed + _SEEDS_PER_TRY)
        slots = _compute_slots(hashes, seeds[:, None], len(occupied))
        for candidate in np.flatnonzero(~occupied[slots].any(axis=1)):
            if len(set(slots[candidate].tolist())) == len(hashes):
                occupied[slots[candidate]] = True
                return seeds[candidate]
