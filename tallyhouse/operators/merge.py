"""Incremental merges of a batch into a stored table."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, to_json

from tallyhouse.operators.joins import join_on
from tallyhouse.operators.sizing import checkpoint
from tallyhouse.sources.tables import StoredTable

MergeStrategy = Callable[[DataFrame, DataFrame], DataFrame]
"""Computes the new contents of the affected slices from their existing rows and a batch."""


def upsert_strategy(keys: Sequence[str]) -> MergeStrategy:
    """Return a strategy that upserts batch rows by key, using null-safe equality."""

    def upsert(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        unchanged_df = join_on(
            existing_df, batch_df.select(*keys), keys, "left_anti", null_safe=keys
        )
        return unchanged_df.unionByName(batch_df)

    return upsert


def aggregate_strategy(keys: Sequence[str], **aggregates: Column) -> MergeStrategy:
    """Return a strategy that aggregates existing and batch rows by key, summing by default."""

    def aggregate(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        agg_exprs = [
            aggregates.get(name, F.sum(name)).cast(data_type).alias(name)
            for name, data_type in batch_df.dtypes
            if name not in keys
        ]
        return existing_df.unionByName(batch_df).groupBy(*keys).agg(*agg_exprs)

    return aggregate


def merge_batch(
    table: StoredTable,
    batch_df: DataFrame,
    strategy: MergeStrategy,
    progress: Mapping[str, object] | None = None,
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge a batch with one row per key, reading and rewriting only the affected slices.

    The first batch creates the table. Later batches fail on a schema mismatch before anything is
    written. ``derive`` adds stored columns that are computed from the merged ones, such as a mean.
    ``progress`` is committed atomically with the rows, so a caller that checks it applies each
    batch exactly once.
    """
    if not table.exists:
        table.replace(derive(batch_df), progress)
        return
    table.require_same_schema(derive(batch_df))

    def apply_merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return derive(
            strategy(existing_df.select(*batch_df.columns), incoming_df).select(
                *batch_df.columns
            )
        )

    if table.layout.slice_by is None:
        table.replace(apply_merge(table.read(), batch_df), progress)
        return
    slices = to_json(collect_set(table.layout.slice_by.cast("string")))
    checkpointed = checkpoint(batch_df, slices=slices)
    affected_slices = json.loads(checkpointed.measured["slices"])
    table.replace_slices(
        apply_merge(table.read(affected_slices), checkpointed.rows),
        affected_slices,
        progress,
    )
