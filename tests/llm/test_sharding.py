"""Test that sharding is uniform, produces exact sizes and is deterministic after executor loss."""

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import jobs
from tallyhouse.llm.sharding import (
    sample_multivariate_hypergeometric,
    sample_transfer_counts,
    shuffle_into_shards,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.faults import simulate_shuffle_loss
from tests.llm.texts import documents, make_edge_case_rows


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    population = np.array([6, 4])
    observed = Counter(
        sample_multivariate_hypergeometric(rng, population, 5)[0] for _ in range(8_000)
    )
    for successes in range(1, 6):
        expected = comb(6, successes) * comb(4, 5 - successes) / comb(10, 5)
        assert observed[successes] / 8_000 == pytest.approx(expected, abs=0.02)


def test_separately_sampled_transfer_counts_preserve_totals_for_a_trillion_rows():
    source_sizes = np.array([4, 0, 1, 3, 2]) * 10**11
    target_sizes = np.array([5, 0, 3, 2]) * 10**11
    matrix = np.array(
        [
            sample_transfer_counts(source_sizes, target_sizes, n, seed=3)
            for n in range(5)
        ]
    )
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_edge_case_rows_get_contiguous_slots_in_balanced_shards(spark, shards):
    rows = make_edge_case_rows()
    conflicting_columns = dict.fromkeys(["shard", "slot", "row", "segment"], lit("x"))
    sharded = shuffle_into_shards(
        documents(spark, rows).withColumns(conflicting_columns), shards
    ).collect()
    assert_same_rows([row[:-2] for row in sharded], [(*row, "x", "x") for row in rows])
    expected_positions = [(n % shards, n // shards) for n in range(len(rows))]
    assert_same_rows([(row.shard, row.slot) for row in sharded], expected_positions)


def test_order_is_random_with_one_exchange_and_stable_after_executor_loss(spark):
    sharded = shuffle_into_shards(spark.range(0, 6_000, numPartitions=5), 2)
    assert get_physical_plan(sharded).count(") Exchange") == 1
    baseline = sharded.collect()
    assert np.abs(np.corrcoef(np.array(baseline).T)[0, 1:]).max() < 0.05
    simulate_shuffle_loss(spark)
    assert_same_rows(sharded, baseline)


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(documents(spark, []), 16).collect() == []


def test_written_shards_match_computed_assignments(spark, sample_source, target):
    written = jobs.shard_documents(spark, sample_source, target=target)
    assert_same_rows(written, jobs.shard_documents(spark, sample_source).collect())
