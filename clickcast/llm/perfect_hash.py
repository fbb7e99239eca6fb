"""A minimal perfect hash function built with the hash-and-displace algorithm.

Keys are hashed into buckets of two on average. Each bucket stores one pilot: the index of the hash
function that maps its keys to free slots or, for a single-key bucket, the bitwise complement of a
free slot. ``n`` keys fill exactly ``n`` slots, and each lookup reads one pilot.
"""

import numpy as np

from clickcast.llm.hashing import splitmix64_mix

PILOT_DTYPE = np.dtype("<i4")


def n_buckets(n_keys: int) -> int:
    return (n_keys + 1) // 2


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    return (splitmix64_mix(keys) % np.uint64(n_buckets(n_keys))).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Compute each key's slot from its bucket's pilot. Unknown keys map to an arbitrary slot."""
    displaced = splitmix64_mix(
        keys ^ splitmix64_mix(pilots.astype(np.uint64) + np.uint64(1))
    )
    return np.where(
        pilots < 0, ~pilots, (displaced % np.uint64(n_keys)).astype(np.int64)
    )


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct unsigned 64-bit keys, placing the largest buckets first."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("A perfect hash needs distinct keys")
    buckets = compute_buckets(keys, n_keys)
    sizes = np.bincount(buckets, minlength=n_buckets(n_keys))
    keys_by_bucket = keys[np.argsort(buckets, kind="stable")]
    offsets = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            bucket_keys = keys_by_bucket[offsets[pending, None] + np.arange(size)]
            slots = compute_slots(bucket_keys, pilots[pending, None], n_keys)
            # When keys collide on a slot, the first key takes priority.
            is_first = np.zeros(slots.size, bool)
            is_first[np.unique(slots, return_index=True)[1]] = True
            collision_free = (is_first.reshape(slots.shape) & ~occupied[slots]).all(
                axis=1
            )
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
