"""A minimal perfect hash function over distinct 64-bit keys.

Based on Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress". Keys are hashed
into small buckets, and each bucket stores a pilot: a hash seed that maps its keys to free slots.
A single-key bucket stores that key's slot instead, encoded as a negative number. The function
uses two bytes per key, and each lookup reads one pilot.
"""

import numpy as np

from tallyhouse.llm.batches import prefix_sums, splitmix64

_KEYS_PER_BUCKET = 2


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``num_keys`` keys."""
    return num_keys // _KEYS_PER_BUCKET + 1


def get_buckets(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's bucket index, which selects its pilot."""
    return (splitmix64(keys) % np.uint64(bucket_count(num_keys))).astype(np.int64)


def get_slots(keys: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the slot of each key, given its pilot. An unknown key maps to another key's slot."""
    hashed = (splitmix64(keys, pilots) % np.uint64(num_keys)).astype(np.int64)
    return np.where(pilots < 0, -1 - pilots, hashed)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map ``n`` distinct keys one-to-one onto slots 0 to ``n - 1``.

    The largest buckets are placed first, while most slots are free. All buckets of the same size
    try a pilot at once, and those that collide retry with the next one.
    """
    num_keys = len(keys)
    buckets = get_buckets(keys, num_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    grouped_keys = keys[np.argsort(buckets)]
    offsets = prefix_sums(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), np.int32)
    occupied = np.zeros(num_keys, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending):
            pilots[pending] += 1
            bucket_keys = grouped_keys[offsets[pending, None] + np.arange(bucket_size)]
            slots = get_slots(bucket_keys, pilots[pending, None], num_keys)
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            placed = (is_first_occurrence.reshape(slots.shape) & ~occupied[slots]).all(
                axis=1
            )
            occupied[slots[placed]] = True
            pending = pending[~placed]
    pilots[bucket_sizes == 1] = -1 - np.flatnonzero(~occupied)
    return pilots
