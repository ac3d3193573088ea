"""Tests for data quality checks on valid and invalid rows, and for approximation error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, time
from decimal import Decimal
from itertools import product
from pathlib import Path
from random import Random

import pytest

from tallyhouse.domain import RUN_DATE
from tallyhouse.operators import checks, discovery, profiling
from tallyhouse.plans.quality import jobs
from tallyhouse.plans.quality.feeds import Feed
from tallyhouse.plans.warehouse.jobs import warehouse_build
from tallyhouse.sources.readers import read_bank_sources, read_source
from tallyhouse.sources.schemas import BANK_SOURCES
from tallyhouse.sources.tables import StoredTable
from tests.comparing import assert_same_rows
from tests.shuffles import measure_shuffles
from tests.tables import (
    make_alert_row,
    customer,
    append_source_file,
    make_query_row,
    make_transaction_row,
)


@pytest.fixture
def clean_source(source_of):
    return source_of(
        bank_customers=[customer()],
        bank_transactions=[make_transaction_row()],
        compliance_alerts=[make_alert_row()],
    )


@pytest.fixture(params=["sample_source", "awkward_source", "empty_source"])
def any_source(request):
    return request.getfixturevalue(request.param)


def test_all_declared_checks_pass_on_clean_data(spark, clean_source, target):
    warehouse_build(spark, clean_source, target=target)
    staging_results_df = jobs.staging_test_suite(spark, clean_source)
    mart_results_df = jobs.mart_test_suite(spark, clean_source, target=target)
    assert_same_rows(
        staging_results_df.union(mart_results_df).select("status"), [("pass",)] * 67
    )


def test_suite_failure_counts_match_individual_checks(any_spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, ""),
        (2, "x"),
        (9, "x"),
        (9, None),
        (None, None),
        (None, None),
    ]
    df = any_spark.createDataFrame(rows, "id bigint, kind string")
    expected = [
        (checks.NotNull("kind"), 3),
        (checks.Unique("id"), 3),
        (checks.AcceptedValues("kind", ["a", "b"]), 2),
        (checks.UniqueCombination(["id", "kind"]), 2),
        (checks.Relationship("id", any_spark.range(2), "id"), 4),
    ]
    assert [check.failures(df).count() for check, _ in expected] == [
        n for _, n in expected
    ]
    results_df = checks.CheckSuite(
        {"t": df}, {"t": [check for check, _ in expected]}
    ).results()
    assert_same_rows(
        results_df.select("check_name", "failures"), [(c.name, n) for c, n in expected]
    )


@pytest.mark.parametrize(
    ("check_time", "statuses"),
    [(time(0), ["pass", "warn", "error"]), (time(1), ["warn", "error", "error"])],
)
def test_freshness_thresholds_are_inclusive(spark, source_of, check_time, statuses):
    source = source_of(
        bank_customers=[customer(onboarding_date="2026-04-24")],
        bank_transactions=[make_transaction_row(transaction_date="2026-04-23")],
        compliance_alerts=[make_alert_row(alert_date=None)],
    )
    freshness_df = jobs.source_freshness(spark, source, check_time=check_time).orderBy(
        "table_name"
    )
    assert [row.status for row in freshness_df.collect()] == statuses


def test_threshold_checks_at_exact_boundaries(spark, source_of):
    rows = (
        [make_transaction_row(amount="-1")] * 25
        + [make_transaction_row(customer_id=None)]
        + [make_transaction_row()] * 74
    )
    source = source_of(
        bank_customers=[customer(total_aum="1000000000")] * 1000,
        bank_transactions=rows,
        compliance_alerts=[make_alert_row(customer_id=2)] + [make_alert_row()] * 19,
    )
    results_df = jobs.threshold_checks(spark, source)
    assert_same_rows(
        results_df.filter("status <> 'pass'"), [("alert_orphan_rate", 0.05, "error")]
    )


def test_deviation_equal_to_tolerance_is_uniform(spark):
    df = spark.createDataFrame(
        [("a",)] * 21 + [(" b",)] * 19 + [("other",)], "kind string"
    )
    uniformity_df = profiling.uniformity(df, {"kind": ["a", "b", "c"]})
    assert_same_rows(uniformity_df, [("kind", 2, 0.05, True)])


def test_union_of_clean_and_quarantined_rows_equals_source(
    spark, awkward_source, target
):
    for _ in range(2):
        quarantined_df = jobs.transaction_quarantine(
            spark, awkward_source, target=target
        )
    clean_df = StoredTable(spark, target, "clean_transactions").read()
    source_rows = read_source(spark, awkward_source, "bank_transactions").collect()
    assert 0 < clean_df.count() < len(source_rows)
    assert_same_rows(clean_df.union(quarantined_df.drop("reasons")), source_rows)


def test_daily_mart_reconciles_until_source_changes(
    spark, clean_source, empty_source, target
):
    warehouse_build(spark, clean_source, target=target)
    assert jobs.reconcile_daily_mart(spark, clean_source, target=target).isEmpty()

    append_source_file(
        clean_source,
        "bank_transactions",
        [make_transaction_row(), make_transaction_row(branch_city=None)],
    )
    columns = ["branch_city", "raw_count", "transaction_count", "count_diff"]
    undercount_df = jobs.reconcile_daily_mart(spark, clean_source, target=target)
    assert_same_rows(
        undercount_df.select(*columns), [("London", 2, 1, 1), (None, 1, 0, 1)]
    )
    overcount_df = jobs.reconcile_daily_mart(spark, empty_source, target=target)
    assert_same_rows(overcount_df.select(*columns), [("London", 0, 1, -1)])


def test_stored_bytes_match_total_file_size(spark, awkward_source):
    for row in jobs.table_overview(spark, awkward_source).collect():
        files = Path(awkward_source, f"{row.table_name}.parquet").iterdir()
        assert row.stored_bytes == sum(file.stat().st_size for file in files)
    in_memory_df = spark.createDataFrame([(RUN_DATE,)], "day date")
    assert (
        profiling.table_overview(in_memory_df, "day", RUN_DATE).first().stored_bytes
        is None
    )


def test_approx_distinct_counts_are_within_five_percent(spark, any_source):
    tables = {
        name: df.toArrow() for name, df in read_bank_sources(spark, any_source).items()
    }
    estimates = jobs.distinct_counts_approx(spark, any_source).collect()
    assert len(estimates) == 23
    for row in estimates:
        values = tables[row.table_name][row.column_name].drop_null()
        exact_count = len(values.unique())
        assert row.non_null_count == len(values)
        assert abs(row.approx_distinct - exact_count) <= 0.05 * exact_count


def test_approx_quantiles_are_input_values_within_rank_error(spark, any_source):
    amounts_by_group = defaultdict(list)
    transactions_df = read_source(spark, any_source, "bank_transactions")
    for row in transactions_df.dropna(subset="amount").collect():
        key = tuple(
            text and text.strip(" ") for text in (row.currency, row.transaction_type)
        )
        amounts_by_group[key].append(row.amount)
    estimates = (
        jobs.amount_quantiles_approx(spark, any_source).orderBy("percentile").collect()
    )
    assert len(estimates) == 5 * len(amounts_by_group)
    previous_quantiles = {}
    for currency, transaction_type, percentile, count, amount in estimates:
        amounts = sorted(amounts_by_group[currency, transaction_type])
        probability = percentile / 100
        assert count == len(amounts) and amount in amounts
        assert bisect_left(amounts, amount) <= (probability + 0.001) * count + 1
        assert bisect_right(amounts, amount) >= (probability - 0.001) * count - 1
        assert amount >= previous_quantiles.get((currency, transaction_type), amount)
        previous_quantiles[currency, transaction_type] = amount


def test_failed_check_stores_failing_rows(spark, clean_source, target):
    append_source_file(
        clean_source, "bank_transactions", [make_transaction_row(customer_id=9)]
    )
    results_df = jobs.staging_test_suite(spark, clean_source, target=target)
    assert results_df.filter("status = 'fail'").count() == 1
    orphans_df = StoredTable(
        spark, target, "stg_transactions.customer_id.relationships"
    ).read()
    assert_same_rows(orphans_df.select("customer_id"), [(9,)])


def test_future_dated_row_does_not_mask_stale_feed(spark, source_of):
    stale_row = make_transaction_row(
        transaction_date="2027-01-01", loaded_at="2026-04-20"
    )
    source = source_of(bank_transactions=[stale_row])
    check_times = [
        datetime(2026, 4, 19),
        datetime(2026, 4, 21),
        datetime(2026, 4, 25, 0, 30),
    ]
    feeds = [Feed("bank_transactions", error_hours=None)]
    freshness_df = jobs.load_freshness(
        spark, source, check_times=check_times, feeds=feeds
    )
    expected = [(None, "error"), (24.0, "pass"), (120.5, "warn")]
    assert_same_rows(freshness_df.select("age_hours", "status"), expected)


def test_reconciliation_reports_unexplained_difference_for_corrupt_mart(
    spark, clean_source, target
):
    append_source_file(clean_source, "bank_customers", [customer()])
    append_source_file(
        clean_source,
        "bank_transactions",
        [make_transaction_row(amount="7", customer_id=9)],
    )
    warehouse_build(spark, clean_source, target=target)
    mart = StoredTable(spark, target, "mart_customer_risk_profile")
    mart.replace(mart.read().limit(1))
    reconciliation_df = jobs.layer_reconciliation(
        spark, clean_source, stored_marts=target
    )
    amount_row = reconciliation_df.filter(
        "measure = 'total_transaction_amount'"
    ).first()
    assert amount_row[2:] == (107, 7, 100, 100, -100)
    assert {row.mart for row in reconciliation_df.collect() if row.unexplained} == {
        mart.name
    }


def test_profiles_preserve_decimal_precision_of_max_value(spark, source_of):
    source = source_of(query_history=[make_query_row(cloud_credits="0.048790")])
    operator_profile_df = profiling.column_profile(
        read_source(spark, source, "query_history")
    )
    for profile_df in (
        operator_profile_df,
        jobs.any_table_profile(spark, source, tables=["query_history"]),
    ):
        credits_row = profile_df.filter("column_name = 'cloud_credits'").first()
        assert credits_row.max_number == Decimal("0.04879")


def test_key_collisions_are_detected_without_shuffling_full_rows(spark, source_of):
    rng = Random(7)
    accepted_values = BANK_SOURCES["bank_transactions"].accepted
    samples = (
        {name: rng.choice(values) for name, values in accepted_values.items()}
        for _ in range(5_000)
    )
    source = source_of()
    append_source_file(
        source,
        "bank_transactions",
        [make_transaction_row(**categories) for categories in samples],
    )
    baseline = measure_shuffles(
        read_source(spark, source, "bank_transactions").drop("loaded_at").distinct
    )
    measurement = measure_shuffles(lambda: jobs.key_collisions(spark, source))
    assert_same_rows(
        measurement.result,
        [("bank_transactions", 1, 5_000, len(baseline.result), "mixed")],
    )
    assert 0 < measurement.size < 0.6 * baseline.size


def test_key_collisions_distinguish_raw_strings_and_skip_null_keys(spark, source_of):
    # Synthetic strings chosen to resemble accepted values and their short encodings.
    texts = [
        None,
        "",
        " ",
        "Open",
        "Open ",
        "open",
        "Low",
        "1",
        "0:",
        "1:1",
        ",",
        "1,1",
        "x,1:x",
    ]
    distinct_rows = [make_alert_row(*pair) for pair in product([*texts, "x"], repeat=2)]
    duplicate_rows = [
        make_alert_row(None, "", alert_id=2, loaded_at=f"2026-01-0{day}")
        for day in (5, 6)
    ]
    mixed_rows = [
        make_alert_row(status, alert_id=3) for status in ("Open", "Open", None)
    ]
    non_colliding_rows = [make_alert_row(alert_id=key) for key in (None, None, 4)]
    source = source_of(
        compliance_alerts=[
            *distinct_rows,
            *duplicate_rows,
            *mixed_rows,
            *non_colliding_rows,
        ]
    )
    expected = [
        (1, len(distinct_rows), len(distinct_rows), "reused"),
        (2, 2, 1, "copies"),
        (3, 3, 2, "mixed"),
    ]
    assert_same_rows(jobs.key_collisions(spark, source).drop("table_name"), expected)


def test_propose_tests_handles_inclusive_limits_and_special_column_names(spark):
    child_rows = [(i % 50, "ab"[i % 2], str(i % 3)) for i in range(99)]
    tables = {
        "parent": spark.range(50).toDF("value"),
        "child": spark.createDataFrame(
            [*child_rows, (77, None, "0")], ["a.b", "rows", "position"]
        ),
    }
    expected = [
        *(
            ("parent", "value", test_name, None, 0)
            for test_name in ("not_null", "unique")
        ),
        *(("child", name, "not_null", None, 0) for name in ("a.b", "position")),
        *(("child", "rows", "accepted_values", value, 0) for value in "ab"),
        ("child", "a.b", "relationships", "parent.value", 1),
    ]
    assert_same_rows(discovery.propose_tests(tables, max_values=2), expected)


def test_relationship_discovery_does_not_reshuffle_non_candidate_columns(any_spark):
    row_count = 5_000
    tables = {
        "log": any_spark.range(row_count).selectExpr(
            "id + 10000 AS id", "string(id) AS text"
        ),
        "codes": any_spark.range(20).selectExpr("id", "string(id) AS code"),
    }
    measurement = measure_shuffles(lambda: discovery.propose_tests(tables))
    relationships = [
        row for row in measurement.result if row.test_name == "relationships"
    ]
    assert_same_rows(relationships, [("codes", "code", "relationships", "log.text", 0)])
    # Both log columns are shuffled for value counts; log.text is then joined only as a parent.
    assert 2 * row_count < measurement.rows < 3.1 * row_count


def test_relationship_discovery_allows_orphans_within_tolerance(any_spark):
    def make_df(values):
        return any_spark.createDataFrame([(value,) for value in values], "name string")

    names = ["", *map(str, range(98))]
    tables = {
        "parent": make_df([*names, None, None]),
        "at_limit": make_df([*names, "longer than any parent", None] * 2),
        "beyond": make_df([*names, "x", "y", *[None] * 100] * 2),
        "blank": make_df(["", ""]),
        "unfilled": make_df([None]),
        "empty": make_df([]),
    }
    relationships_df = discovery.propose_tests(tables).filter(
        "test_name = 'relationships'"
    )
    expected = [("at_limit", "parent.name", 2), ("blank", "parent.name", 0)]
    assert_same_rows(
        relationships_df.select("table_name", "argument", "failing_rows"), expected
    )
