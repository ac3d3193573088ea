"""Counts of words, symbols and repetition in a text, as Spark SQL expressions.

Each is computed per row, in at most ``O(n log n)`` time for ``n`` words.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# In Java regexes, whitespace is the space character and U+0009 to U+000D.
_WORD = r"\S+"
_SYMBOL = "[#*$%&|<>]"
_WINDOW = 3
_POSITION_BITS = 31


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` and its nested lambdas reference it."""
    return transform(array(value), lambda x: body(x))[0]


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    def is_duplicate(entry: Column, pos: Column) -> Column:
        return key(entry).isin(
            key(get(sorted_array, pos - 1)), key(get(sorted_array, pos + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers that pack each trigram's hash and position finds the few candidates cheaply.
    Candidates are then sorted by their text, so hash collisions do not affect the result.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [get(words, pos + step) for step in range(_WINDOW)]

    def pack_hash_and_position(pos: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(pos)), _POSITION_BITS).bitwiseOR(pos)

    def to_ngram_struct(entry: Column) -> Column:
        pos = entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(concat_ws(" ", *get_ngram(pos)).alias("text"), pos.alias("at"))

    hashed = sort_array(
        transform(sequence(lit(0), size(words) - _WINDOW), pack_hash_and_position)
    )
    candidates = let(
        hashed,
        lambda entries: _filter_adjacent_duplicates(
            entries, lambda x: shiftright(x, _POSITION_BITS)
        ),
    )
    sorted_by_text = sort_array(transform(candidates, to_ngram_struct))
    duplicates = let(
        sorted_by_text,
        lambda entries: _filter_adjacent_duplicates(entries, lambda x: x["text"]),
    )
    covered_positions = transform(
        duplicates, lambda x: sequence(x["at"], x["at"] + _WINDOW - 1)
    )
    count = size(array_distinct(flatten(covered_positions)))
    return when(size(words) > _WINDOW, count).otherwise(0)


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(lines, lambda entries: size(entries) - size(array_distinct(entries)))


def text_counts(text: Column) -> Column:
    """Return a struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""

    def compute_counts(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": count_duplicate_lines(text),
            "n_repeat_words": count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(regexp_extract_all(text, lit(_WORD), 0), compute_counts)


def fails_base_rules(counts: Column) -> Column:
    """Return whether a text is too short or too repetitive to be worth scoring."""
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive
