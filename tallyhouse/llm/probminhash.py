"""Weighted word shingles, their probability Jaccard similarity, and signatures that estimate it.

Based on Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability)
Jaccard Similarity". When no shingle repeats, the similarity equals the ordinary Jaccard index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import prefix_sums, concat_ranges, splitmix64, split_words

_REGISTER_BITS = 24


class Shingles(NamedTuple):
    """Each text's distinct shingles, delimited by ``bounds``: sorted hashes, weights summing to 1."""

    bounds: np.ndarray
    hashes: np.ndarray
    shares: np.ndarray

    def of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of one text."""
        span = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return self.hashes[span], self.shares[span]


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash every n-gram of ``width`` lowercased words, weighted by its frequency in the text.

    A shorter or empty text produces a single shingle.
    """
    words = split_words(texts)
    dict_encoded = words.values.dictionary_encode()
    vocab = pc.utf8_lower(dict_encoded.dictionary).cast(pa.binary()).to_numpy(False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    word_offsets = words.offsets.to_numpy()
    padded = np.insert(
        word_hashes[dict_encoded.indices.to_numpy()],
        np.repeat(word_offsets[1:], width),
        0,
    )
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step, factor in enumerate(
        splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    ):
        window_hashes += padded[step : step + len(window_hashes)] * factor

    shingle_counts = np.maximum(np.diff(word_offsets) - width + 1, 1)
    hashes = window_hashes[
        concat_ranges(word_offsets[:-1] + width * np.arange(len(texts)), shingle_counts)
    ]
    offsets = prefix_sums(shingle_counts)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_run_start = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    offsets = np.searchsorted(run_starts, offsets)
    weights = np.diff(run_starts) / np.repeat(shingle_counts, np.diff(offsets))
    return Shingles(offsets, hashes[run_starts[:-1]], weights)


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Return one signature per text. Registers match with probability equal to the similarity.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each arrival
    goes to a random register, which keeps the earliest shingle. A shingle stops once its arrival
    time exceeds that of every register of its text, so a long text costs about one arrival per
    shingle, not one per register. All shingles in the batch advance together, in growing blocks.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * n_registers, np.inf)
    signatures = np.zeros(n_texts * n_registers, np.uint64)
    text_idx = np.repeat(np.arange(n_texts), np.diff(shingles.bounds))
    hashes = shingles.hashes
    rates = shingles.shares
    elapsed = np.zeros(len(text_idx))
    n_drawn = 0
    while len(text_idx):
        block_size = max(1, n_drawn // 2)
        bits = splitmix64(hashes, np.arange(n_drawn, n_drawn + block_size)[:, None] + 1)
        uniform = ((bits >> _REGISTER_BITS).view(np.int64) + 0.5) / 2 ** (
            64 - _REGISTER_BITS
        )
        times = elapsed - np.cumsum(np.log(uniform), axis=0) / rates
        register_idx = (
            bits.view(np.int64) & (2**_REGISTER_BITS - 1)
        ) * n_registers >> _REGISTER_BITS
        flat_idx = (text_idx * n_registers + register_idx).ravel()
        arrivals = times.ravel()
        np.minimum.at(min_times, flat_idx, arrivals)
        earliest_idx = np.flatnonzero(arrivals == min_times[flat_idx])
        signatures[flat_idx[earliest_idx]] = hashes[earliest_idx % len(hashes)]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, n_registers).max(axis=1)[text_idx]
        )
        text_idx = text_idx[active]
        hashes = hashes[active]
        rates = rates[active]
        elapsed = times[-1][active]
        n_drawn += block_size
    return signatures.reshape(n_texts, n_registers)


def compute_band_keys(shingles: Shingles, bands: int, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` registers, together with its index, to one key."""
    registers = splitmix64(
        compute_signatures(shingles, bands * band_size),
        np.arange(1, bands * band_size + 1),
    )
    return (
        registers.reshape(-1, bands, band_size)
        .sum(axis=2, dtype=np.uint64)
        .view(np.int64)
    )


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over shared shingles ``i``.

    Sorting the shingles by ``x / y`` reduces each inner sum to two prefix sums.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    right_idx = np.searchsorted(right_hashes[:-1], left_hashes)
    is_shared = right_hashes[right_idx] == left_hashes
    x = left_weights[is_shared]
    y = right_weights[right_idx[is_shared]]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    return float(np.sum(1 / ((1 - x.sum() + x.cumsum()) / x + (1 - y.cumsum()) / y)))
