"""DataFrame utilities shared by the text operators."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    expr,
    inline,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.operators.frames import column
from tallyhouse.operators.sizing import Checkpoint, checkpoint

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Arrow's buffers grow by doubling. This leaves room for a batch's last row within 4 MB.
_ARROW_BATCH_BYTES = 3 << 20
_BYTES_PER_TASK = 16 << 20
_MAX_BLOOM_FILTER_WORDS = 8 << 20


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless a limit is already configured.

    By default a batch can reach 64 MB, and each task holds several copies off-heap. The setting
    is left on the session because Spark reads it only when a DataFrame is executed.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


def save(df: DataFrame, **aggregates: Column) -> Checkpoint:
    """Checkpoint ``df`` to the shared directory, collect metrics and clean up its shuffle files.

    The result is coalesced according to its size, regardless of how many tasks wrote it.
    """
    with releasing_shuffles(df.sparkSession):
        saved = checkpoint(df, **aggregates)
    num_partitions = max(
        saved.size // _BYTES_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    return replace(saved, rows=saved.rows.coalesce(num_partitions))


def bloom_might_contain(keys_df: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate from the ``key`` column of a checkpointed DataFrame.

    Apply it before a join to avoid shuffling unmatched rows. At its 64 MB cap it still rejects most
    of them for 300 million keys; beyond that, extra false positives only affect performance.
    """
    num_words = min(keys_df.count() // 4 + 1, _MAX_BLOOM_FILTER_WORDS)
    key_hash = xxhash64(key)
    word_index = shiftrightunsigned(key_hash, 12) % num_words
    mask = expr(
        "shiftleft(1L, int(hashed & 63)) | shiftleft(1L, int(hashed >> 6 & 63))"
    )
    hashed_df = keys_df.select(word_index.alias("word"), key_hash.alias("hashed"))
    word_masks = hashed_df.groupBy("word").agg(bit_or(mask).alias("mask")).toArrow()
    bits = np.zeros(num_words, np.int64)
    bits[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    broadcast_bits = keys_df.sparkSession.sparkContext.broadcast(bits)

    def might_contain(hashes: pa.Array) -> pa.Array:
        values = hashes.to_numpy()
        words = broadcast_bits.value[(values.view(np.uint64) >> 12) % num_words]
        return pa.array(
            (words >> (values & 63)) & (words >> (values >> 6 & 63)) & 1 == 1
        )

    return arrow_udf(might_contain, "boolean")(key_hash)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and append its fields, replacing columns with the same names."""
    fields = inline(array(struct))
    other_columns = df.drop(*df.select(fields).columns).columns
    return df.select(*map(column, other_columns), fields)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample the ``limit`` rows with the lowest key hashes, independent of partitioning."""
    rank = xxhash64(key) / 2.0**64 + 0.5
    candidates = df.filter(rank <= (2 * limit + 100) / max(df.count(), 1))
    return candidates.orderBy(rank, *df.columns).limit(limit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
