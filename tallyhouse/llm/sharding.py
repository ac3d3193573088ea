"""A uniform shuffle into shards of exact sizes, with a single exchange.

Based on Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment". In a uniform
permutation, the row counts sent from each input partition to each destination follow a
multivariate hypergeometric distribution. That matrix is sampled first; each partition then randomly
assigns its rows to destinations, and each destination puts the rows it receives in random order.

A destination is a segment (a range of slots within one shard), so even a few very large shards are
distributed across all tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, floor, row_number, spark_partition_id, struct
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.llm.batches import prefix_sums
from tallyhouse.llm.frames import get_shuffle_partitions
from tallyhouse.operators.sizing import checkpoint

_ROUTING_COLUMNS = ("segment", "first_slot", "order")


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return per-category counts of an exact multivariate hypergeometric sample.

    Supports any population size, whereas NumPy's sampler is limited to a billion items. Each item
    is sampled independently, and any shortfall or excess is corrected the same way until none is
    left. Every step treats items equally, so all subsets of ``sample_size`` are equally likely.
    """
    counts = np.zeros_like(category_sizes)
    while shortfall := sample_size - int(counts.sum()):
        pool = category_sizes - counts if shortfall > 0 else counts
        counts += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return counts


def sample_transfer_counts(
    src_sizes: np.ndarray, dst_sizes: np.ndarray, src_idx: int, seed: int
) -> np.ndarray:
    """Return the number of rows that source partition ``src_idx`` sends to each destination.

    The sources are bisected repeatedly, and each split is seeded by its index range. All tasks
    therefore agree on the same transfer matrix without it ever being materialized.
    """
    start, end, counts = 0, len(src_sizes), dst_sizes
    while end - start > 1:
        middle = (start + end) // 2
        rng = np.random.default_rng([seed, start, end])
        lower_counts = sample_multivariate_hypergeometric(
            rng, counts, int(src_sizes[start:middle].sum())
        )
        if src_idx < middle:
            end, counts = middle, lower_counts
        else:
            start, counts = middle, counts - lower_counts
    return counts


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _count_partition_rows(df: DataFrame) -> np.ndarray:
    counts = dict(df.groupBy(spark_partition_id()).count().collect())
    return np.array([counts.get(i, 0) for i in range(max(counts, default=0) + 1)])


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` in it, from a uniform permutation.

    Shard sizes differ by at most one row. Values are never inspected, so null, empty, long and
    duplicate rows are treated like any other; empty input gives empty output. Existing ``shard`` and
    ``slot`` columns are overwritten. The result is deterministic for a given seed and partitioning.
    The input is checkpointed first so a retried task sees the counted rows in the same order.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    checkpointed = checkpoint(
        df.drop("shard", "slot").select(struct("*").alias("row"))
    ).rows
    src_sizes = _count_partition_rows(checkpointed)
    segments_per_shard = -(-get_shuffle_partitions(df.sparkSession) // n_shards)
    sizes = np.array(
        [
            _split_evenly(n, segments_per_shard)
            for n in _split_evenly(src_sizes.sum(), n_shards)
        ]
    )
    first_slots = (sizes.cumsum(axis=1) - sizes).ravel()

    def assign_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        if partition_id >= len(src_sizes):
            return
        offsets = prefix_sums(
            sample_transfer_counts(src_sizes, sizes.ravel(), partition_id, seed)
        )
        rng = np.random.default_rng([seed, partition_id, partition_id + 1])
        positions = rng.permutation(offsets[-1])
        for batch in batches:
            batch_positions = positions[: len(batch)]
            positions = positions[len(batch) :]
            segments = np.searchsorted(offsets, batch_positions, side="right") - 1
            routing_values = [
                segments,
                first_slots[segments],
                rng.integers(2**63, size=len(batch)),
            ]
            yield pa.record_batch(
                [batch["row"], *routing_values], ["row", *_ROUTING_COLUMNS]
            )

    schema = StructType(
        [
            *checkpointed.schema,
            *(StructField(name, LongType()) for name in _ROUTING_COLUMNS),
        ]
    )
    routed = checkpointed.mapInArrow(assign_segments, schema).withColumn(
        "segment", col("segment").cast("int")
    )
    slot_offset = row_number().over(Window.partitionBy("segment").orderBy("order")) - 1
    return routed.repartitionById(sizes.size, "segment").select(
        "row.*",
        floor(col("segment") / segments_per_shard).cast("int").alias("shard"),
        (col("first_slot") + slot_offset).alias("slot"),
    )


def write_shards(sharded: DataFrame, target: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order gives slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        target
    )
