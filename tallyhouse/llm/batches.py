"""Working on texts inside a task, one bounded Arrow batch at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

BatchFunction = Callable[[pa.Array], pa.Array]

MEGABYTE = 1 << 20
ID_LISTS = pa.list_(pa.int32())

# Even an empty text has results, so it counts towards the size of a batch.
_BYTES_PER_ROW = 256


def sanitize_text(column: str = "text") -> Column:
    """A text column in which null is the empty text, and broken UTF-8 is U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def text_digest() -> Column:
    """Sixteen bytes that stand for the ``whole_text``."""
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32)).alias("digest")


def slice_by_bytes(limit: int, *columns: pa.Array) -> Iterator[slice]:
    """Divide rows into runs whose texts take about ``limit`` bytes. A text is never cut."""
    sizes = sum(
        pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns
    )
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes + _BYTES_PER_ROW) // limit)) + 1
    return starmap(slice, pairwise([0, *cuts, len(sizes)]))


def split_batch(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Copy out the ``byte_runs`` of a batch, one at a time."""
    return (
        pa.concat_arrays([texts[run]]).cast(pa.string())
        for run in slice_by_bytes(limit, texts)
    )


def map_texts(
    prepare: Callable[[], BatchFunction], result_type: str, limit: int = 4 * MEGABYTE
) -> Column:
    """Compute a value from each row's ``text``; the row's other columns stay in the JVM.

    ``prepare`` runs once in each task that has rows, and returns the function for its batches.
    """

    def on_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = None
        for batch in batches:
            work = work or prepare()
            yield from map(work, split_batch(batch, limit))
        # The process outlives the task, and Arrow would keep its peak memory for it.
        pa.default_memory_pool().release_unused()

    return arrow_udf(on_texts, result_type)(sanitize_text())


def prefix_sums(lengths: np.ndarray) -> np.ndarray:
    """Return where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the positions in some ranges, one range after the other."""
    bounds = prefix_sums(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def to_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Group values into the lists that lie between consecutive bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def get_utf8_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of each text, and the bytes of all of them, without copying these."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return bounds - bounds[0], np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]


def to_string_array(bounds: np.ndarray, data: np.ndarray) -> pa.StringArray:
    """Read the bytes between consecutive bounds as texts."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts at ASCII white space. No word is empty."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    bounds = parts.offsets.to_numpy()
    empty_before = np.searchsorted(np.flatnonzero(~is_word), bounds)
    return to_list_array(bounds - empty_before, parts.values.filter(is_word))


def encode_distinct(chunks: pa.ListArray, encode: BatchFunction) -> pa.ListArray:
    """Encode each distinct chunk once, and put the ids together again by position."""
    coded = chunks.values.dictionary_encode()
    ids = encode(coded.dictionary).take(coded.indices)
    return to_list_array(ids.offsets.to_numpy()[chunks.offsets.to_numpy()], ids.values)


def splitmix64(values: np.ndarray, stream: np.ndarray | int = 0) -> np.ndarray:
    """Map 64-bit values to random-looking ones, differently in each stream (SplitMix64)."""
    bits = values + np.atleast_1d(stream).astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    return bits ^ (bits >> np.uint64(31))
