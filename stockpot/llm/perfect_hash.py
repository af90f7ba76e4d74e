"""Minimal perfect hashing using hash-and-displace, which maps n keys one-to-one onto n slots.

Based on Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (ESA 2009). Keys are
hashed into buckets of about two keys each. Each bucket stores a *pilot*: the first seed that maps all
of its keys to free slots or, for a single-key bucket, the bitwise complement of a remaining free slot.
"""

import itertools

import numpy as np

from stockpot.llm.arrays import splitmix64_finalize

PILOT_DTYPE = np.dtype("<i4")


def pilot_count(n_keys: int) -> int:
    """Return the number of buckets (one pilot each) for ``n_keys`` keys."""
    return n_keys // 2 + 1


def compute_buckets(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each 64-bit hash."""
    return (hashes % np.uint64(pilot_count(n_keys))).astype(np.int64)


def compute_slots(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the slot of each hash, given its bucket's pilot. Unknown keys map to an arbitrary slot."""
    return np.where(
        pilots < 0,
        ~pilots,
        (
            splitmix64_finalize(hashes ^ splitmix64_finalize(pilots))
            % np.uint64(n_keys)
        ).astype(np.int64),
    )


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find each bucket's pilot for distinct hashes. Large buckets are placed first, while most slots are free."""
    n_keys = len(hashes)
    if len(np.unique(hashes)) < n_keys:
        raise ValueError("the keys of a perfect hash must differ")
    buckets = compute_buckets(hashes, n_keys)
    keys_by_bucket = np.argsort(buckets, kind="stable")
    bucket_sizes = np.bincount(buckets)[buckets[keys_by_bucket]]
    pilots = np.zeros(pilot_count(n_keys), PILOT_DTYPE)
    is_occupied = np.zeros(n_keys, bool)
    slot_owners = np.zeros(n_keys, int)

    for size in range(bucket_sizes.max(initial=0), 1, -1):
        pending_keys = keys_by_bucket[bucket_sizes == size].reshape(-1, size)
        for pilot in itertools.count():
            if not len(pending_keys):
                break
            candidate_slots = compute_slots(
                hashes[pending_keys], np.array([pilot]), n_keys
            )
            is_free = ~is_occupied[candidate_slots].any(axis=1)
            slot_owners[candidate_slots[is_free]] = pending_keys[is_free]
            is_placed = is_free & (slot_owners[candidate_slots] == pending_keys).all(
                axis=1
            )
            is_occupied[candidate_slots[is_placed]] = True
            pilots[buckets[pending_keys[is_placed, 0]]] = pilot
            pending_keys = pending_keys[~is_placed]
    pilots[buckets[keys_by_bucket[bucket_sizes == 1]]] = ~np.flatnonzero(~is_occupied)
    return pilots
