"""A word-level suffix array over one shard of training text, with batched pattern search."""

import numpy as np

_KEY_BITS = 62


def _pack_sort_keys(
    values: np.ndarray, bits: int, count: int, stride: int = 1
) -> np.ndarray:
    """At each position, pack ``count`` values, ``stride`` apart, into an order-preserving key."""
    keys = np.zeros(len(values), np.int64)
    for step in range(count):
        keys <<= bits
        shifted = values[step * stride :]
        keys[: len(shifted)] |= shifted
    return keys


class SuffixArray:
    """The suffixes of a sequence of word IDs, sorted by their first ``depth`` words.

    IDs range from 1 to ``vocab_size``. Zero is a sentinel that separates texts, ends the sequence
    and never matches. Sorting generalizes prefix doubling (Manber and Myers): each pass packs as
    many ranks from the previous pass as fit in a machine word, so 13 words take two or three sorts.
    """

    def __init__(self, word_ids: np.ndarray, vocab_size: int, depth: int):
        self._bits = max(vocab_size.bit_length(), 1)
        self._per_key = _KEY_BITS // self._bits
        self._depth = depth
        self._keys = keys = _pack_sort_keys(word_ids, self._bits, self._per_key)
        prefix_length = self._per_key
        order = np.argsort(keys)
        while prefix_length < depth:
            ranks = np.empty(len(keys), np.int64)
            ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0)
            bits = max(int(ranks.max()).bit_length(), 1)
            count = min(63 // bits, -(-depth // prefix_length))
            keys = _pack_sort_keys(ranks, bits, count, prefix_length)
            prefix_length = prefix_length * count
            order = np.argsort(keys)
        self.positions = order[np.count_nonzero(word_ids == 0) :]

    def _first_not_below(
        self, query_keys: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self._keys[self.positions[middle] + offset] < query_keys[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low

    def search(
        self, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search for patterns ``word_ids[start : start + length]`` of up to ``depth`` words.

        Returns the matching range of ``positions`` for each pattern.
        """
        query_keys = _pack_sort_keys(word_ids, self._bits, self._per_key)
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.positions))
        for offset in range(0, self._depth, self._per_key):
            active = np.flatnonzero((low < high) & (lengths > offset))
            unused_bits = self._bits * np.maximum(
                offset + self._per_key - lengths[active], 0
            )
            key = query_keys[starts[active] + offset] >> unused_bits
            bounds = (low[active], high[active])
            low[active] = self._first_not_below(key << unused_bits, offset, *bounds)
            high[active] = self._first_not_below(
                (key + 1) << unused_bits, offset, *bounds
            )
        return low, high
