"""Test staging tables and marts against manually calculated expected results."""

import hashlib
from datetime import date
from decimal import Decimal
from itertools import pairwise
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyhouse.functions.numbers import exact_mean, to_cents, money_sum
from tallyhouse.plans.warehouse import jobs, marts
from tests.comparing import assert_same_rows
from tests.tables import (
    make_alert_row,
    customer,
    append_source_file,
    make_transaction_row,
)


def test_surrogate_keys_hash_raw_values(spark, source_of):
    rows = [
        make_transaction_row(" Fee ", "-0.50", customer_id=None, currency=c)
        for c in ("USD", "EUR")
    ]
    staged_df = jobs.stg_transactions(spark, source_of(bank_transactions=rows))
    expected_key = hashlib.md5(
        b"1-2026-01-05-_dbt_utils_surrogate_key_null_- Fee --0.50"
    ).hexdigest()
    columns = ["surrogate_transaction_key", "transaction_type", "is_negative_amount"]
    assert_same_rows(staged_df.select(*columns), [(expected_key, "Fee", True)] * 2)
    assert spark.table("stg_transactions").count() == 2


def test_staging_trims_only_ascii_spaces(spark, source_of):
    ratings = ["  High ", "High\t", "\xa0High", "   ", None]
    source = source_of(
        bank_customers=[customer(risk_rating=rating) for rating in ratings]
    )
    staged_df = jobs.stg_customers(spark, source).select("risk_rating")
    assert_same_rows(staged_df, [("High",), ("High\t",), ("\xa0High",), ("",), (None,)])


def test_negative_fee_increases_net_flow(spark, source_of):
    amounts = {"Deposit": "100", "Withdrawal": "30", "Fee": "-10", "Wire": "80"}
    rows = [make_transaction_row(*pair) for pair in amounts.items()]
    rows.append(make_transaction_row("Deposit", None, branch_city=None))
    mart_df = jobs.mart_daily_transaction_summary(
        spark, source_of(bank_transactions=rows)
    )
    metrics_by_city = {row.branch_city: row[3:] for row in mart_df.collect()}
    assert metrics_by_city == {
        "London": (4, 100, 20, 80, 50),
        None: (1, None, 0, None, None),
    }


@pytest.mark.parametrize(
    ("amount", "count", "places", "expected"),
    [
        ("100.00", 20_001, 2, "0.00"),
        ("100.00", 20_000, 2, "0.01"),
        ("-0.03", 2, 2, "-0.02"),
        ("1000000.00", 2_000_000_000_001, 6, "0.000000"),
        ("99999999999.99", 1, 6, "99999999999.99"),
    ],
)
def test_exact_mean_avoids_double_rounding(spark, amount, count, places, expected):
    mean = exact_mean(lit(Decimal(amount)).cast("decimal(28,2)"), lit(count), places)
    assert spark.range(1).select(mean).first()[0] == Decimal(expected)


@pytest.mark.parametrize("amount", ["99999999999.99", "-99999999999.99", "-0.01"])
def test_money_sum_avoids_integer_overflow(spark, amount):
    amounts_df = spark.range(2_000_000).select(lit(Decimal(amount)).alias("amount"))
    assert amounts_df.agg(money_sum(to_cents("amount"))).first()[
        0
    ] == 2_000_000 * Decimal(amount)


def test_risk_profile_derives_each_risk_category(any_spark, source_of):
    cases = [
        ("Low", [make_alert_row("Closed - SAR Filed")], "Critical"),
        ("Low", [make_alert_row(severity="Critical")] * 3, "Critical"),
        ("Low", [make_alert_row(severity="Critical")] * 2, "Medium"),
        ("High", [make_alert_row()], "High"),
        ("Low", [make_alert_row()] * 5, "High"),
        ("Low", [make_alert_row()] * 4, "Medium"),
        ("Low", [make_alert_row("Escalated")] * 2, "High"),
        ("Low", [make_alert_row("Escalated")], "Low"),
        ("High", [], "Medium"),
        ("Medium", [], "Minimal"),
        (None, [], "Minimal"),
    ]
    source = source_of(
        bank_customers=[
            customer(i, risk_rating=case[0]) for i, case in enumerate(cases)
        ],
        compliance_alerts=[
            a | {"customer_id": i} for i, case in enumerate(cases) for a in case[1]
        ],
    )
    mart_df = jobs.mart_customer_risk_profile(any_spark, source)
    expected = enumerate(case[2] for case in cases)
    assert_same_rows(mart_df.select("customer_id", "derived_risk_category"), expected)


def test_rolling_counts_include_same_day_alerts_and_rates_ignore_null_statuses(
    spark, source_of
):
    days = {1: "01", 2: "30", 3: "30", 4: "31"}
    statuses = {1: "Escalated", 2: "Closed - No Action", 3: None, 4: None}
    alerts = [
        make_alert_row(statuses[i], alert_id=i, alert_date=f"2026-01-{days[i]}")
        for i in days
    ]
    source = source_of(bank_customers=[customer()], compliance_alerts=alerts)
    mart_df = jobs.mart_compliance_dashboard(spark, source, run_date=date(2026, 2, 1))
    metric_columns = [
        "days_open",
        "escalation_rate_by_severity",
        "rolling_30d_alerts_by_segment",
    ]
    expected = [
        (1, 31, 0.5, 1),
        (2, None, 0.5, 3),
        (3, None, 0.5, 3),
        (4, None, 0.5, 3),
    ]
    assert_same_rows(mart_df.select("alert_id", *metric_columns), expected)


def test_rebuild_overwrites_marts(spark, source_of, target):
    source = source_of(
        bank_customers=[customer()], bank_transactions=[make_transaction_row()]
    )
    spark.sql("CREATE DATABASE marts")
    first_result = jobs.warehouse_build(
        spark, source, target=target, database="marts"
    ).collect()
    assert_same_rows(jobs.warehouse_build(spark, source, target=target), first_result)

    append_source_file(source, "bank_transactions", [make_transaction_row()])
    jobs.warehouse_build(spark, source, target=target, database="marts")
    stored_df = marts.stored_mart(spark, target, marts.DAILY_MART).read()
    assert_same_rows(stored_df.select("transaction_count"), [(2,)])
    assert_same_rows(
        spark.newSession().table(f"marts.{marts.DAILY_MART}"), stored_df.collect()
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (jobs.mart_daily_transaction_summary, ["transaction_date"]),
        (jobs.mart_customer_risk_profile, ["risk_rating", "client_segment"]),
        (jobs.incremental_daily_summary, ["transaction_date"]),
        (jobs.alert_status_upsert, ["alert_date", "alert_severity"]),
    ],
)
def test_files_have_sorted_non_overlapping_key_ranges(
    large_spark, awkward_source, job, columns
):
    key_ranges = []
    for file in job(large_spark, awkward_source).inputFiles():
        rows = pq.ParquetFile(urlparse(file).path).read(columns).to_pylist()
        sort_keys = [
            [(row[name] is not None, row[name]) for name in columns] for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        key_ranges.append((sort_keys[0], sort_keys[-1]))
    assert len(key_ranges) > 1
    assert all(
        previous[1] <= current[0] for previous, current in pairwise(sorted(key_ranges))
    )


def test_lookup_columns_have_bloom_filters(spark, sample_source):
    mart_df = jobs.mart_compliance_dashboard(
        spark, sample_source, lookup_by=["surrogate_alert_key"]
    )
    bloom_filter_columns = duckdb.execute(
        "SELECT DISTINCT path_in_schema FROM parquet_metadata(?) WHERE bloom_filter_offset > 0",
        [[urlparse(file).path for file in mart_df.inputFiles()]],
    )
    assert bloom_filter_columns.fetchall() == [("surrogate_alert_key",)]


def test_fast_keys_distinguish_nulls_blanks_zeros_and_swapped_values(spark, source_of):
    variants = [
        make_transaction_row(
            transaction_type,
            amount,
            transaction_id=transaction_id,
            customer_id=customer_id,
        )
        for transaction_type in (None, "", " ", "0")
        for amount in (None, "0", "0.01")
        for transaction_id in (None, 0, 1)
        for customer_id in (None, 0, 1)
    ]
    keyed_rows = jobs.fast_surrogate_key(
        spark, source_of(bank_transactions=variants * 2)
    ).collect()
    keys = {row.fast_key for row in keyed_rows}
    assert len(keyed_rows) == len(keys - {None}) == len(variants)
    assert {row.row_count for row in keyed_rows} == {2}
    single_row = jobs.fast_surrogate_key(
        spark, source_of(bank_transactions=variants[-1:])
    ).first()
    assert (*single_row[:5], 2, single_row.fast_key) in map(tuple, keyed_rows)
