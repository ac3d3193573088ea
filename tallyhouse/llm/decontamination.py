"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds suffix arrays over its documents in shards of a few megabytes, and binary-searches
them for every benchmark item suffix that meets the minimum match length. Each occurrence is
extended to the longest exact match at that position. The benchmark is broadcast in blocks based on
its measured size. With a single block, documents are not shuffled; with more, they are shuffled
once to join the matches from the other blocks.

A word is a sequence of digits, ASCII letters (case-insensitive) and non-ASCII characters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import (
    MEGABYTE,
    to_list_array,
    to_string_array,
    map_texts,
    concat_ranges,
    split_words,
    text_digest,
    get_utf8_buffers,
    sanitize_text,
)
from tallyhouse.llm.frames import save
from tallyhouse.llm.suffix_array import SuffixArray
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import skew_aware_join

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
BLOCK_BYTES = 16 * MEGABYTE

_SHARD_BYTES = 4 * MEGABYTE
_MATCH_FIELDS = ["start", "length", "item_id", "item_start"]
_SEARCH_RESULT_SCHEMA = "n_words long, matches array<struct<start long, length long, item_id string, item_start long>>"
_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated", "matches")
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


def _words(texts: pa.Array) -> pa.ListArray:
    offsets, data = get_utf8_buffers(texts)
    return split_words(
        to_string_array(offsets, data.tobytes().translate(_NORMALISATION_TABLE))
    )


def _encode_words(
    words: pa.ListArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat word ids and text offsets. Id 0 marks unknown words and the end of each text."""
    word_ids = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy() + 1
    offsets = words.offsets.to_numpy()
    return np.insert(word_ids, offsets[1:], 0), offsets + np.arange(len(offsets))


class _BenchmarkIndex:
    """Precomputed suffixes for a block of benchmark items, reused to search each document shard."""

    def __init__(self, items: pa.Table, window: int):
        self._ids = items["item_id"].combine_chunks().cast(pa.string())
        self._window = window
        words = _words(items["text"].combine_chunks().cast(pa.string()))
        self._vocabulary = pc.unique(words.values)
        self._words, self._item_starts = _encode_words(words, self._vocabulary)
        lengths = words.value_lengths().to_numpy().astype(np.int64)
        widths = np.minimum(lengths, window)
        suffix_counts = np.where(lengths > 0, lengths - widths + 1, 0)
        self._starts = concat_ranges(self._item_starts[:-1], suffix_counts)
        self._widths = np.repeat(widths, suffix_counts)

    def _match_starts(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix indices and shard positions of matches that cannot be extended left."""
        suffix_array = SuffixArray(shard, len(self._vocabulary), self._window)
        low, high = suffix_array.search(self._words, self._starts, self._widths)
        suffixes = np.flatnonzero(low < high)
        match_positions = []
        for suffix in suffixes:
            positions = suffix_array.positions[low[suffix] : high[suffix]]
            prev_word = self._words[self._starts[suffix] - 1]
            match_positions.append(
                positions[shard[positions - 1] != prev_word] if prev_word else positions
            )
        counts = np.fromiter(map(len, match_positions), np.int64)
        return np.repeat(suffixes, counts), np.concatenate(
            [np.empty(0, np.int64), *match_positions]
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        shard, text_starts = _encode_words(_words(texts), self._vocabulary)
        suffixes, positions = self._match_starts(shard)
        order = np.argsort(positions)
        suffixes = suffixes[order]
        positions = positions[order]
        starts = self._starts[suffixes]
        lengths = self._widths[suffixes]
        active = np.arange(len(positions))
        while len(active):
            next_word = self._words[starts[active] + lengths[active]]
            active = active[
                (next_word != 0)
                & (next_word == shard[positions[active] + lengths[active]])
            ]
            lengths[active] += 1

        offsets = np.searchsorted(positions, text_starts)
        item_idx = np.searchsorted(self._item_starts, starts, side="right") - 1
        doc_positions = positions - np.repeat(text_starts[:-1], np.diff(offsets))
        fields = [
            doc_positions,
            lengths,
            self._ids.take(item_idx),
            starts - self._item_starts[item_idx],
        ]
        matches = to_list_array(
            offsets, pa.StructArray.from_arrays(fields, _MATCH_FIELDS)
        )
        n_words = np.diff(text_starts) - 1
        return pa.StructArray.from_arrays([n_words, matches], ["n_words", "matches"])


def _iter_block_searches(
    benchmark_df: DataFrame, window: int, block_bytes: int
) -> Iterator[tuple[Column, bool]]:
    """Broadcast the benchmark one block at a time, yielding ``(search_expr, is_last)`` for each."""
    sc = benchmark_df.sparkSession.sparkContext
    items = benchmark_df.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    )
    checkpoint = save(items.distinct())
    n_blocks = checkpoint.size // block_bytes + 1
    for block_idx in range(n_blocks):
        block_df = checkpoint.rows.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_idx
        )
        block_bc = sc.broadcast(block_df.toArrow())
        search_expr = map_texts(
            lambda block_bc=block_bc: _BenchmarkIndex(block_bc.value, window),
            _SEARCH_RESULT_SCHEMA,
            _SHARD_BYTES,
        )
        yield search_expr, block_idx == n_blocks - 1


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by ``start``."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        n_new_words = end - greatest(acc["end"], match["start"])
        return struct((acc["words"] + n_new_words).alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), merge_match
    )["words"]


def _match_benchmark(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int,
    threshold_pct: int,
    block_bytes: int,
) -> DataFrame:
    """Return the contamination result columns, with each input row nested in a ``row`` struct."""
    df = docs_df.select(struct("*").alias("row"), "text")
    block_hit_dfs = []
    for search_expr, is_last in _iter_block_searches(benchmark_df, window, block_bytes):
        result_df = df.select("row", text_digest(), inline(array(search_expr)))
        if not is_last:
            # Scan once per block so that an executor holds only one block at a time.
            hits_df = result_df.filter(size("matches") > 0).select("digest", "matches")
            block_hit_dfs.append(save(hits_df.dropDuplicates(["digest"])).rows)
    matches = col("matches")
    if block_hit_dfs:
        prior_hits_df = (
            union_all(block_hit_dfs)
            .groupBy("digest")
            .agg(collect_list(matches).alias("more"))
        )
        result_df = skew_aware_join(result_df, prior_hits_df, ["digest"], "left")
        matches = coalesce(concat(matches, flatten("more")), matches)
    df = result_df.select("row", "n_words", sort_array(matches).alias("matches"))
    n_hit = col("n_hit")
    return df.withColumn("n_hit", _count_covered_words(col("matches"))).withColumns(
        {
            "item_ids": sort_array(array_compact(array_distinct("matches.item_id"))),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= threshold_pct * col("n_words")),
        }
    )


def detect_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATION_THRESHOLD_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``contaminated`` and ``matches`` to each row.

    A match is a maximal word sequence shared by ``text`` and a benchmark item ``(item_id, text)``.
    It must span at least ``window`` words, or the entire item if that is shorter. Each match holds
    the ``item_id`` as a string, plus its ``start`` in the document, ``length`` and ``item_start``,
    measured in words. A document is contaminated if matches cover at least ``threshold_pct``
    percent of its words.

    Null and empty texts have no words and never match. Duplicate items count once. Items with a
    null id produce hits but are omitted from ``item_ids``. Duplicate documents are kept, either
    input may be empty, and existing columns with the same names as result columns are overwritten.
    """
    result_df = _match_benchmark(
        docs_df.drop(*_RESULT_COLUMNS), benchmark_df, window, threshold_pct, block_bytes
    )
    return result_df.select("row.*", *_RESULT_COLUMNS)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATION_THRESHOLD_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag, leaving all columns unchanged."""
    result_df = _match_benchmark(
        docs_df, benchmark_df, window, threshold_pct, block_bytes
    )
    return result_df.filter(~col("contaminated")).select("row.*")
