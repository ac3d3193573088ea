"""Exact distinct counts that avoid collecting a group's values in a single task."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.operators.frames import alias_columns, union_all
from tallyhouse.operators.joins import join_lookup, lookup_join
from tallyhouse.operators.sizing import Checkpoint, checkpoint, union_checkpoints

# Log base for bucketing sets into tiers by width, which is min(owner count, item count).
_TIER_FACTOR = 32


@dataclass(frozen=True)
class CategoricalColumn:
    """A string column whose values mostly come from a list of at most 63 common values."""

    column: str
    usual: Sequence[str]

    def count_usual(self) -> Column:
        """Return an aggregate that counts the distinct common values using a bitmask."""
        bits = [
            when(col(self.column) == value, 1 << i)
            for i, value in enumerate(self.usual)
        ]
        return bit_count(bit_or(coalesce(*bits, lit(0)))).cast("bigint")


def summarise_with_distinct(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    distinct_columns: Mapping[str, CategoricalColumn],
) -> DataFrame:
    """Aggregate by non-null key, adding exact distinct counts of categorical columns.

    ``count_distinct`` would replicate every row once per column and shuffle the copies. Instead,
    common values are aggregated as a bitmask in the key's main group. Only rows with a rare value
    are replicated, into a group for that value, and the input is scanned once.
    """
    rare_values = [
        when(~col(c.column).isin(*c.usual), col(c.column))
        for c in distinct_columns.values()
    ]
    all_copy_ids = lit(list(range(len(rare_values) + 1)))
    copy_ids = when(isnull(coalesce(*rare_values)), lit([0])).otherwise(all_copy_ids)
    copy_id = col("_copy")
    value = coalesce(
        *(when(copy_id == i, rare_value) for i, rare_value in enumerate(rare_values, 1))
    )
    common_counts = {
        name: category.count_usual() for name, category in distinct_columns.items()
    }
    grouped_df = (
        df.filter(isnotnull(key))
        .withColumn("_copy", explode(copy_ids))
        .groupBy(key, copy_id, value.alias("_value"))
        .agg(*alias_columns(aggregates), *alias_columns(common_counts))
    )
    final_aggs = {
        name: F.max(when(copy_id == 0, col(name)))
        for name in (*aggregates, *distinct_columns)
    }
    for i, name in enumerate(distinct_columns, 1):
        final_aggs[name] += count_if((copy_id == i) & isnotnull("_value"))
    return grouped_df.groupBy(key).agg(*alias_columns(final_aggs))


def _exclude_covered_items(df: DataFrame, parts: Mapping[str, Checkpoint]) -> DataFrame:
    """Drop rows whose item is already in a part referenced by one of their tier columns."""
    for tier, part in parts.items():
        lookup = replace(part, rows=part.rows.withColumnRenamed("set", tier))
        df = join_lookup(df, lookup, lookup.rows.columns, "left_anti")
    return df


@dataclass(frozen=True)
class SetUnions:
    """The union of each owner's sets, stored as a few disjoint parts.

    ``owners`` has one column per tier holding the owner's part ID, which other owners may share.
    ``parts`` maps that column name to the tier's ``(set, *item)`` rows, where ``set`` is a part ID.
    """

    owners: Checkpoint
    parts: Mapping[str, Checkpoint]

    def holdings(self) -> DataFrame:
        """Return one ``(owner, set)`` row for each of an owner's parts."""
        return self.owners.rows.select(
            "owner", explode(array(*self.parts)).alias("set")
        )

    def contents(self) -> Checkpoint:
        """Return the items of all parts."""
        return union_checkpoints(self.parts.values())

    def sizes(self) -> DataFrame:
        """Count the distinct items per owner, as ``(owner, size)``."""
        contents = self.contents()
        counts_df = contents.rows.groupBy("set").count()
        joined_df = lookup_join(
            self.holdings(), counts_df, ["set"], "inner", lookup_size=contents.size
        )
        return joined_df.groupBy("owner").agg(F.sum("count").alias("size"))

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose item is not in the union for their ``owner``."""
        with_parts_df = join_lookup(df, self.owners, ["owner"], "left")
        return _exclude_covered_items(with_parts_df, self.parts).select(*df.columns)


def _part_digest(tier: int) -> Column:
    """Return an aggregate that hashes an owner's sets in this and all wider tiers to 128 bits."""
    hashes = (when(col("tier") >= tier, xxhash64(lit(seed), "set")) for seed in (0, 1))
    return concat_ws(":", lit(tier), *(F.hex(bit_xor(set_hash)) for set_hash in hashes))


def union_sets(
    holdings: DataFrame, contents: Checkpoint, item: Sequence[str]
) -> SetUnions:
    """Compute the union of each owner's sets without replicating wide sets per owner.

    ``holdings`` has distinct ``(owner, set)`` rows and ``contents`` has distinct ``(set, *item)``
    rows. Joining them is quadratic for a wide set (many owners and many items), so sets are
    bucketed into tiers by the smaller of those two counts. Owners with the same sets in the widest
    tier share one item list. Those that also match in the next tier share the list of items that
    tier adds, and so on. Owners with no items are excluded.
    """
    inputs = {"owners": holdings, "items": contents.rows}
    set_refs_df = union_all(
        df.select("set", lit(1).alias(name)) for name, df in inputs.items()
    )
    widths_df = set_refs_df.groupBy("set").agg(
        least(*map(count, inputs)).alias("width")
    )
    tier_expr = log(float(_TIER_FACTOR), "width").cast("int").alias("tier")
    tiers = checkpoint(
        widths_df.filter(col("width") > 0).select("set", tier_expr),
        used=to_json(collect_set("tier")),
    )
    tier_columns = {
        n: f"part{n}"
        for n in sorted(json.loads(tiers.measured["used"]) or [0], reverse=True)
    }
    tiered_df = join_lookup(holdings, tiers, ["set"])
    part_ids = {name: _part_digest(tier) for tier, name in tier_columns.items()}
    owners = checkpoint(tiered_df.groupBy("owner").agg(*alias_columns(part_ids)))

    with_parts_df = join_lookup(tiered_df, owners, ["owner"])
    parts = {}
    for tier, name in tier_columns.items():
        sets_df = (
            with_parts_df.filter(col("tier") == tier)
            .select(*parts, name, "set")
            .distinct()
        )
        candidates_df = lookup_join(
            sets_df,
            contents.rows,
            ["set"],
            "inner",
            lookup_size=contents.size,
            lookup_repeats=True,
        )
        new_items_df = _exclude_covered_items(
            candidates_df.select(*parts, name, *item), parts
        )
        parts[name] = checkpoint(
            new_items_df.select(col(name).alias("set"), *item).distinct()
        )
    return SetUnions(owners, parts)
