"""Joins for skewed data, where a single key accounts for a large share of the rows.

Spark's adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
directly from a shuffle, which is not the case when one side is aggregated by the join key.
``skew_aware_join`` forces that shuffle. ``lookup_join`` detects and salts hot keys itself, which
also handles keys that are hot on both sides. The join strategy never affects result rows or types.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    from_json,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse.operators.frames import drop_null_rows
from tallyhouse.operators.sizing import (
    Checkpoint,
    estimate_size_bytes,
    is_small,
    measure_size_bytes,
)

HOT_KEY_ROWS_CONF = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Any key outside the 1,000 most frequent accounts for at most 0.1% of the rows. It is still joined
# correctly, just without salting.
_MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_TASK_COLUMN = "_task"
_FOUND_COLUMN = "_found"


def resolve_join_key_schema(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> StructType:
    """Return the join key schema, widened to the common types of both sides."""
    widened_schema = rows.select(*keys).union(lookup.select(*keys)).schema
    return StructType(
        [StructField(field.name, field.dataType) for field in widened_schema]
    )


def _join_key_expr(key: StructType, prefix: str = "") -> Column:
    """Build the join key struct, widened because equal values of two types hash differently."""
    return struct(*(prefix + name for name in key.names)).cast(key)


def find_hot_keys(rows: DataFrame, key: StructType) -> list[str]:
    """Return, as JSON, the keys with more rows than ``spark.tallyhouse.hotKeyRows``.

    They are estimated from a sample. A wrong guess costs time but never changes a result.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts_df = (
        rows.select(*key.names)
        .sample(fraction=fraction, seed=0)
        .groupBy(*key.names)
        .count()
    )
    hot_keys_df = counts_df.filter(col("count") >= threshold * fraction).orderBy(
        desc("count")
    )
    json_keys_df = hot_keys_df.select(
        to_json(_join_key_expr(key), _LOSSLESS_JSON_OPTIONS)
    )
    return [json_key for (json_key,) in json_keys_df.take(_MAX_HOT_KEYS)]


def _key_isin(key: StructType, json_keys: Sequence[str]) -> Column:
    return _join_key_expr(key).isin(
        [
            from_json(lit(json_key), key, _LOSSLESS_JSON_OPTIONS)
            for json_key in json_keys
        ]
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Inner, left, semi or anti join on named keys, using null-safe equality for ``null_safe``.

    The left columns come first, in their original order. Extra conditions in ``also`` reference
    the right side's keys as ``_right_<name>``.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            col(key).eqNullSafe(col(right_key))
            if key in null_safe
            else col(key) == col(right_key)
        )
        for key, right_key in right_aliases.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), [*conditions, *also], how
    )
    return joined_df.drop(*right_aliases.values())


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join so that AQE can split any skewed partition of ``rows``.

    The key's hash is added to the join condition. No upstream or downstream aggregate shares that
    partitioning, so none requires a key to stay in one partition. The join is lazy, and filters
    on the result are still pushed down to the scan.
    """
    key = resolve_join_key_schema(rows, lookup, keys)
    same_hash = xxhash64(_join_key_expr(key)) == xxhash64(
        _join_key_expr(key, "_right_")
    )
    return join_on(rows, lookup, keys, how, also=[same_hash])


def join_lookup(
    rows: DataFrame, lookup: Checkpoint, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a checkpoint with unique keys: broadcast it if small, else use a skew-aware join."""
    if lookup.is_small:
        return join_on(rows, broadcast(lookup.rows), keys, how)
    return skew_aware_join(rows, lookup.rows.hint("merge"), keys, how)


def _repartition_with_salt(
    rows: DataFrame,
    key: StructType,
    should_salt: Column,
    should_replicate: Column,
    fans_out: bool,
) -> DataFrame:
    """Repartition by key, salting rows or replicating them to all partitions as flagged.

    The salt is the source partition ID, so even identical rows are separated and task retries
    route them deterministically. When a row can have many matches (``fans_out``), a whole source
    partition is too much for one task, so a hash of the row is added to the salt.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = spark_partition_id() + (
        pmod(F.hash(*rows.columns), num_partitions) if fans_out else 0
    )
    partition_id = (
        pmod(F.hash(_join_key_expr(key)), num_partitions)
        + when(should_salt, salt).otherwise(0)
    ) % num_partitions
    target_ids = when(
        should_replicate, sequence(lit(0), lit(num_partitions - 1))
    ).otherwise(array(partition_id))
    return rows.withColumn(_TASK_COLUMN, explode(target_ids)).repartitionById(
        num_partitions, _TASK_COLUMN
    )


@contextmanager
def shuffled_once(
    rows: DataFrame, key: StructType, hot: Sequence[str]
) -> Iterator[DataFrame]:
    """Pre-partition ``rows`` for repeated ``salted_join`` calls with the same key and hot keys.

    The rows stay partitioned, sorted and persisted on executor disks until the context exits, so
    each join shuffles only its lookup. That lookup must have no hot keys of its own.
    """
    if hot:
        salted_df = _repartition_with_salt(
            rows, key, _key_isin(key, hot), lit(False), fans_out=True
        )
        partitioned_df = salted_df.sortWithinPartitions(*key.names, _TASK_COLUMN)
    else:
        partitioned_df = rows.repartition(*key.names).sortWithinPartitions(*key.names)
    try:
        # Spark uses the partitioning of a persisted DataFrame only after it is materialized.
        partitioned_df.persist(StorageLevel.DISK_ONLY).count()
        yield partitioned_df.hint("merge")
    finally:
        partitioned_df.unpersist()


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: StructType,
    how: str,
    hot: Sequence[str],
    hot_in_lookup: Sequence[str] = (),
    null_safe: Sequence[str] = (),
    fans_out: bool = True,
) -> DataFrame:
    """Shuffle join, salting hot keys to distribute their rows evenly across all partitions.

    Only the matching rows on the other side are replicated. A key that is hot on both sides is
    salted in ``rows``.
    """
    if not hot and not hot_in_lookup:
        return join_on(rows, lookup, key.names, how, null_safe)
    if how in ("left_semi", "left_anti"):
        # Spark would push these joins below the repartition and shuffle the rows twice.
        lookup = lookup.select(*key.names).distinct()
        hot_in_lookup = ()
    is_matched = isnotnull(_FOUND_COLUMN)
    is_hot = _key_isin(key, hot)
    is_hot_in_lookup_only = _key_isin(key, hot_in_lookup) & ~is_hot
    joined_df = join_on(
        (
            rows
            if _TASK_COLUMN in rows.columns
            else _repartition_with_salt(
                rows, key, is_hot, is_hot_in_lookup_only, fans_out
            )
        ),
        _repartition_with_salt(
            lookup, key, is_hot_in_lookup_only, is_hot, fans_out
        ).withColumn(_FOUND_COLUMN, lit(True)),
        [*key.names, _TASK_COLUMN],
        "inner" if how == "inner" else "left",
        null_safe,
    )
    # A replicated row has a match in some partition, so its unmatched copies must be dropped.
    keep_condition = {
        "left": is_matched | ~is_hot_in_lookup_only,
        "left_anti": ~is_matched,
    }.get(how, is_matched)
    return joined_df.filter(keep_condition).drop(_TASK_COLUMN, _FOUND_COLUMN)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    lookup_size: int | None = None,
    lookup_repeats: bool = False,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table that is usually the smaller side.

    The lookup is broadcast if it is small enough; otherwise the hot keys are salted.
    ``lookup_size`` is a measured upper bound in bytes that overrides Spark's estimate.
    Set ``lookup_repeats`` if the lookup can have hot keys of its own. Duplicates compress so well
    that file sizes are misleading, so the size of such a lookup is always measured.
    """
    null_safe = keys if nulls_match else ()
    if lookup_size is None:
        lookup_size = (
            measure_size_bytes(lookup)
            if lookup_repeats
            else estimate_size_bytes(lookup)
        )
    if is_small(rows.sparkSession, lookup_size):
        return join_on(rows, broadcast(lookup), keys, how, null_safe)
    if not nulls_match:
        lookup = drop_null_rows(lookup, keys)
        rows = drop_null_rows(rows, keys) if how in ("inner", "left_semi") else rows
    key = resolve_join_key_schema(rows, lookup, keys)
    hot = find_hot_keys(rows, key)
    hot_in_lookup = find_hot_keys(lookup, key) if lookup_repeats else ()
    # Without the hint, Spark would still broadcast a lookup with duplicates on its own estimate.
    hinted_lookup = lookup.hint("merge") if lookup_repeats else lookup
    return salted_join(
        rows, hinted_lookup, key, how, hot, hot_in_lookup, null_safe, lookup_repeats
    )


def flag_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Flag child rows whose key is null or has no parent. Duplicate parents cause no fan-out."""
    parent_keys_df = (
        parent_df.select(key).distinct().withColumn(flag_column, lit(False))
    )
    joined_df = skew_aware_join(child_df, parent_keys_df, [key], "left")
    return joined_df.select(
        *child_df.columns, coalesce(flag_column, lit(True)).alias(flag_column)
    )


def join_within_date_range(
    anchors_df: DataFrame,
    events_df: DataFrame,
    key: str,
    anchor_date: str,
    event_date: str,
    days_before: int,
    days_after: int = 0,
) -> DataFrame:
    """Join each anchor row to events with the same key in a date range around the anchor date.

    Joining on the key alone would compare every anchor of a hot key with all of that key's
    events. Instead, each anchor is exploded to one row per day in its range and joined on key and
    date, so every generated pair belongs in the result.
    """
    num_days = days_before + days_after + 1
    if num_days < 1:
        raise ValueError("The range of days is empty.")
    offsets = explode(sequence(lit(-days_before), lit(days_after)))
    exploded_df = anchors_df.withColumn("_offset", offsets)
    anchor_days_df = exploded_df.withColumn(
        event_date, date_add(anchor_date, "_offset")
    ).drop("_offset")
    size_bytes = 2 * num_days * measure_size_bytes(anchors_df)
    keys = [key, event_date]
    return lookup_join(
        events_df,
        anchor_days_df,
        keys,
        "inner",
        lookup_size=size_bytes,
        lookup_repeats=True,
    )
