"""Tests comparing operators with brute-force results on the small- and large-table code paths."""

import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    date_add,
    java_method,
    least,
    lit,
    spark_partition_id,
    when,
)

from tallyhouse.operators.distinct import union_sets
from tallyhouse.operators.graph import find_reachable_nodes, transitive_closure
from tallyhouse.operators.joins import (
    skew_aware_join,
    join_within_date_range,
    lookup_join,
)
from tallyhouse.operators.ordering import ascending, running_total
from tallyhouse.operators.sizing import checkpoint
from tallyhouse.operators.statistics import numeric_stats, sigma_outliers
from tests.comparing import assert_same_rows, get_physical_plan
from tests.faults import simulate_shuffle_loss
from tests.sessions import LARGE_TABLE_SETTINGS, create_session
from tests.shuffles import measure_shuffles


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_nested_loop_join(any_spark, how, nulls_match):
    rows = [(1, 0)] * 40 + [(None, 0)] * 30 + [(key, key) for key in range(20)]
    lookup = [(1, "a"), (1, "b"), (None, "n"), (2, "c"), (99, "z")] + [
        (3, "d"),
        (98, "y"),
    ] * 12
    lookup.sort(key=str)
    expected = []
    for key, value in rows:
        matches = [
            (key, value, v)
            for k, v in lookup
            if k == key and (nulls_match or k is not None)
        ]
        expected += {
            "inner": matches,
            "left": matches or [(key, value, None)],
            "left_semi": [(key, value)] if matches else [],
            "left_anti": [] if matches else [(key, value)],
        }[how]
    left_df = any_spark.createDataFrame(rows, "key int, value int")
    right_df = any_spark.createDataFrame(lookup, "key bigint, label string").coalesce(2)
    joined_df = lookup_join(
        left_df, right_df, ["key"], how, nulls_match=nulls_match, lookup_repeats=True
    )
    assert_same_rows(joined_df, expected)


def test_join_strategies_agree_on_composite_keys_with_nulls(any_spark):
    """(1, null) and (null, 1) have the same hash, but only the latter is a hot lookup key."""
    df = any_spark.createDataFrame(
        [("x", 1, None), ("y", None, 1)], "name string, a int, b int"
    )
    lookup_df = any_spark.createDataFrame(
        [(None, 1, 7)] * 30, "a bigint, b bigint, value int"
    )
    joined_df = lookup_join(
        df, lookup_df, ["a", "b"], nulls_match=True, lookup_repeats=True
    )
    assert joined_df.dtypes == [*df.dtypes, ("value", "int")]
    assert "from_json" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, [("x", 1, None, None)] + [("y", None, 1, 7)] * 30)


def test_fan_out_join_balances_hot_key_from_single_partition(large_spark):
    df = large_spark.range(0, 4_000, numPartitions=1).withColumn(
        "key", least("id", lit(0))
    )
    lookup_df = large_spark.range(5).select(least("id", lit(0)).alias("key"))
    joined_df = lookup_join(df, lookup_df, ["key"], "inner", lookup_repeats=True)
    rows_per_partition = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "id").collect()
    )
    assert (
        sum(rows_per_partition.values()) == 20_000
        and max(rows_per_partition.values()) < 1.2 * 20_000 / 4
    )


def test_aqe_splits_skewed_partitions_in_join_with_aggregate(spark):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    session = create_session(spark, LARGE_TABLE_SETTINGS | low_skew_thresholds)
    key = when(col("id") % 50 > 0, 7).otherwise(col("id"))
    df = session.range(0, 30_000, numPartitions=8).withColumn("key", key)
    joined_df = skew_aware_join(df, df.groupBy("key").count(), ["key"], "left")
    assert len(joined_df.collect()) == 30_000 and "skew=true" in get_physical_plan(
        joined_df
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_duplicate_hot_key_rows_are_balanced_across_partitions(large_spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id")).alias("key")
    df = large_spark.range(0, 30_000, numPartitions=16).select(key)
    lookup_df = df.groupBy("key").count()
    joined_df = lookup_join(df, lookup_df, ["key"]).select(
        spark_partition_id(), "count"
    )
    rows_per_partition = Counter(row[0] for row in joined_df.collect())
    assert sum(rows_per_partition.values()) == 30_000
    assert max(rows_per_partition.values()) < 1.1 * 30_000 / 4


def test_hot_lookup_key_is_balanced_across_partitions(large_spark):
    key = when(col("id") % 3 == 0, 7).otherwise(col("id")).alias("id")
    lookup_df = large_spark.range(0, 30_000, numPartitions=16).select(
        key, lit(1).alias("one")
    )
    joined_df = lookup_join(
        lookup_df[["id"]].distinct(), lookup_df, ["id"], lookup_repeats=True
    )
    rows_per_partition = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "one").collect()
    )
    assert sum(rows_per_partition.values()) == 30_000
    assert max(rows_per_partition.values()) < 1.1 * 30_000 / 4


def test_partitioning_is_deterministic_after_shuffle_loss(large_spark):
    key = when(col("id") % 3 == 0, 7).otherwise(col("id")).alias("key")
    df = large_spark.range(3_000).select("id", key).repartition(4, "id")
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    with_partition_id_df = joined_df.withColumn("task", spark_partition_id())
    rows_before = with_partition_id_df.collect()
    simulate_shuffle_loss(large_spark)
    assert_same_rows(with_partition_id_df, rows_before)


def test_checkpoint_is_not_recomputed_after_shuffle_loss(spark):
    random_uuid = java_method(lit("java.util.UUID"), lit("randomUUID")).alias("value")
    checkpointed = checkpoint(spark.range(100).select(random_uuid).distinct())
    rows_before = checkpointed.rows.collect()
    simulate_shuffle_loss(spark)
    assert_same_rows(checkpointed.rows, rows_before)
    assert checkpointed.size == 100 * (8 + 36)
    assert list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*/part-*"))


@pytest.mark.parametrize(("before", "after"), [(7, 0), (0, 0), (3, 5), (-2, 4)])
def test_date_range_join_matches_nested_loop_join(any_spark, before, after):
    dates = [None, *(date(1970, 1, 1) + timedelta(days=n) for n in range(-12, 12))]
    rng = Random(3)
    anchors, events = (
        [(rng.choice([1, 1, 2, None]), rng.choice(dates)) for _ in range(80)]
        for _ in range(2)
    )
    expected = [
        (key, anchor, event)
        for key, anchor in anchors
        for event_key, event in events
        if key
        and key == event_key
        and anchor
        and event
        and -before <= (event - anchor).days <= after
    ]
    joined_df = join_within_date_range(
        any_spark.createDataFrame(anchors, "key int, anchor date"),
        any_spark.createDataFrame(events, "key int, event date"),
        "key",
        "anchor",
        "event",
        before,
        after,
    )
    assert_same_rows(joined_df.select("key", "anchor", "event"), expected)


def test_date_range_join_avoids_comparing_duplicates_just_out_of_range(any_spark):
    def make_duplicates(date_col, day):
        df = any_spark.range(300_000, numPartitions=4)
        key = least("id", lit(0)).cast("int")
        return df.select(key.alias("key"), date_add(lit(day), key).alias(date_col))

    anchors_df = make_duplicates("anchor", date(1970, 1, 2))
    events_df = make_duplicates("event", date(1970, 1, 3))
    assert (
        join_within_date_range(
            anchors_df, events_df, "key", "anchor", "event", 7
        ).count()
        == 0
    )


def test_running_total_accumulates_across_range_partitions(any_spark):
    rng, rows = Random(4), []
    for group, size in (("a", 300), (None, 50), ("b", 1)):
        weights = [rng.randrange(-3, 9) for _ in range(size)]
        rows += zip(
            [group] * size, [*range(size - 1), None], weights, accumulate(weights)
        )
    shuffled_rows = [row[:3] for row in rng.sample(rows, len(rows))]
    df = any_spark.createDataFrame(shuffled_rows, "part string, step int, weight int")
    totals_df = running_total(df, ascending("step"), col("weight"), "sum", ["part"])
    assert_same_rows(totals_df, rows)


def reference_distances(edges, start_nodes):
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(start_nodes)
    for node in queue:
        for source, target in edges:
            if source == node and target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


_rng = Random(5)
GRAPHS = {
    "long chain": [(n, n + 1) for n in range(37)],
    "ring with a self-link": [(n, (n + 1) % 9) for n in range(9)] + [(0, 0), (1, 2)],
    "hub": [
        (_rng.choice([0, _rng.randrange(40)]), _rng.randrange(40)) for _ in range(90)
    ],
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_graph_traversals_match_reference_bfs(any_spark, links):
    edges_df = any_spark.createDataFrame(links, "source int, target int")
    start_nodes = {source for source, _ in links}
    expected_closure = [
        (a, b, depth)
        for a in start_nodes
        for b, depth in reference_distances(links, [a]).items()
        if depth
    ]
    assert_same_rows(transitive_closure(edges_df).rows, expected_closure)

    seeds_by_label = {"x": [0], "y": [3, 30, 99]}
    seeds = [
        (label, node) for label, nodes in seeds_by_label.items() for node in nodes * 2
    ]
    reachable = find_reachable_nodes(
        any_spark.createDataFrame(seeds, "label string, node int"), edges_df
    )
    expected = [
        (label, node, depth)
        for label, nodes in seeds_by_label.items()
        for node, depth in reference_distances(links, nodes).items()
    ]
    assert_same_rows(reachable.rows, expected)


@pytest.mark.parametrize("sources", [1, 1_000], ids=["hub", "no hub"])
def test_long_chain_does_not_reshuffle_graph_every_iteration(large_spark, sources):
    edges = [(n % sources, 10_000 + n) for n in range(5_000)] + [
        (-n, -n - 1) for n in range(22)
    ]
    edges_df = large_spark.createDataFrame(edges, "source int, target int")
    seeds_df = large_spark.range(sources).toDF("node")
    get_persistent_rdds = large_spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_persistent_rdds())
    shuffle_metrics = measure_shuffles(
        lambda: find_reachable_nodes(seeds_df, edges_df).rows
    )
    expected = [(n, 0) for n in range(sources)] + [
        (node, max(1, -node)) for _, node in edges
    ]
    assert_same_rows(shuffle_metrics.result, expected)
    assert len(edges) < shuffle_metrics.rows < 8 * len(edges)
    assert set(get_persistent_rdds()) <= rdd_ids_before


@pytest.mark.parametrize("way_back", [(-6, 0), (-9, 7), (-14, -2), (-14, -9)])
def test_long_chain_preserves_depths_of_visited_nodes(any_spark, way_back):
    edges = (
        [(0, n) for n in range(1, 300)] + [(-n, -n - 1) for n in range(14)] + [way_back]
    )
    edges_df = any_spark.createDataFrame(edges, "source int, target int")
    reachable = find_reachable_nodes(any_spark.range(1).toDF("node"), edges_df)
    assert_same_rows(reachable.rows, reference_distances(edges, [0]).items())


def test_converging_traversals_treat_null_as_terminal_node(any_spark):
    edges = [(n, 0) for n in range(1, 30)] + [(0, 50), (50, None), (None, 60)] * 2
    seeds = [(n, str(n)) for n in range(2, 30)] + [(1, None)]
    reachable = find_reachable_nodes(
        any_spark.createDataFrame([*seeds, (None, "x")], "node int, label string"),
        any_spark.createDataFrame(edges, "source int, target int"),
    )
    expected = [
        (label, n, d)
        for seed, label in seeds
        for d, n in enumerate([seed, 0, 50, None])
    ]
    assert_same_rows(reachable.rows, [*expected, ("x", None, 0)])


def test_union_sets_matches_python_set_union(any_spark):
    rng = Random(6)
    items_by_set = {0: set(range(60)), 1: set(range(58)), 2: set()}
    items_by_set |= {set_id: set(rng.sample(range(90), 6)) for set_id in range(3, 15)}
    assignments = {
        (owner, set_id)
        for owner in range(40)
        for set_id in rng.sample(range(15), owner % 4 + 1)
    }
    items_by_set[15] = set(range(50, 100))
    assignments = sorted(
        assignments | {(n, 1) for n in range(33)} | {(n, 15) for n in range(3, 37)}
    )
    expected = defaultdict(set)
    for owner, set_id in assignments:
        expected[owner] |= items_by_set[set_id]

    items = [
        (set_id, item) for set_id, members in items_by_set.items() for item in members
    ]
    unions = union_sets(
        any_spark.createDataFrame(assignments, "owner int, set int"),
        checkpoint(any_spark.createDataFrame(items, "set int, item int")),
        ["item"],
    )
    assert_same_rows(
        unions.sizes(), [(owner, len(s)) for owner, s in expected.items() if s]
    )
    probes = [(owner, item) for owner in range(42) for item in (0, 59, 70, 200)]
    unmatched_df = unions.outside(
        any_spark.createDataFrame(probes, "owner int, item int")
    )
    expected_unmatched = [
        (owner, item) for owner, item in probes if item not in expected[owner]
    ]
    assert_same_rows(unmatched_df, expected_unmatched)


COLUMNS = {
    "two far apart": ["-5000.01", "7000.02"],
    "mostly one value": ["3.00"] * 50 + ["1.00", "9.00", "9.50"],
    "dense around the middle": [f"{10**12 + n}.01" for n in range(200)],
    "around zero": ["-0.01", "0.00", "0.01", "0.02"],
}


@pytest.mark.parametrize("texts", COLUMNS.values(), ids=COLUMNS)
def test_numeric_stats_match_exact_arithmetic(any_spark, texts):
    values = [Decimal(text) for text in texts]
    df = any_spark.createDataFrame([(v,) for v in [*values, None]], "x decimal(18,2)")
    stats = numeric_stats(df, "x").first()
    assert stats[:3] == (len(values), min(values), max(values))
    assert stats.median_value == statistics.median(values)
    assert stats.mean_value == pytest.approx(float(statistics.mean(values)))
    assert stats.stddev_value == pytest.approx(float(statistics.stdev(values)))


@pytest.mark.parametrize("values", [[0.1], [0.1] * 30])
def test_constant_column_has_no_outliers(spark, values):
    assert sigma_outliers(
        spark.createDataFrame([(v,) for v in values], "x double"), "x"
    ).isEmpty()
