"""Tests for incremental jobs: failure recovery, idempotency and subsequent loads."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_date

from tallyhouse.plain_sql import plain_sql
from tallyhouse.plans.warehouse import incremental, jobs
from tallyhouse.sources.readers import read_source
from tallyhouse.sources.schemas import SchemaError
from tallyhouse.sources.tables import StoredTable
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.faults import Stopped, inject_publish_failure
from tests.tables import make_alert_row, append_source_file, make_transaction_row

OUTPUT_TABLE_BY_JOB = {
    jobs.incremental_transaction_append: "transactions_by_date",
    jobs.incremental_daily_summary: "incremental_daily_summary",
    jobs.alert_status_upsert: "alert_status",
}


@pytest.mark.parametrize("published", [False, True])
@pytest.mark.parametrize("job", OUTPUT_TABLE_BY_JOB)
def test_interrupted_job_recovers_without_data_loss_or_duplicates(
    spark, awkward_source, target, job, published
):
    with inject_publish_failure(2, published), pytest.raises(Stopped):
        job(spark, awkward_source, target=target)
    for _ in range(2):
        result_df = job(spark, awkward_source, target=target)
        assert_matches_sql(result_df, plain_sql(job.__name__), awkward_source)
        assert StoredTable(spark, target, OUTPUT_TABLE_BY_JOB[job]).version == 3


@pytest.mark.parametrize("job", OUTPUT_TABLE_BY_JOB)
def test_target_schema_mismatch_fails_without_writing(
    spark, awkward_source, target, job
):
    mismatched_df = spark.range(1).select(
        lit(date(2020, 1, 1)).alias("transaction_date")
    )
    StoredTable(spark, target, OUTPUT_TABLE_BY_JOB[job]).replace(mismatched_df)
    files_before = set(Path(target).rglob("*"))
    with pytest.raises(SchemaError):
        job(spark, awkward_source, target=target)
    assert set(Path(target).rglob("*")) == files_before


def test_merge_includes_late_arriving_rows_that_append_skips(spark, source_of, target):
    source = source_of(bank_transactions=[make_transaction_row(amount="1")])
    jobs.incremental_daily_summary(spark, source, target=target)
    jobs.incremental_transaction_append(spark, source, target=target)

    late_row = make_transaction_row(amount="2", loaded_at="2026-01-09")
    append_source_file(
        source,
        "bank_transactions",
        [late_row, late_row | {"transaction_date": "2026-01-09"}],
    )
    merged_df = jobs.incremental_daily_summary(spark, source, target=target)
    metrics_df = merged_df.select(
        "transaction_count", "average_transaction_amount", "last_run"
    )
    assert sorted(map(tuple, metrics_df.collect())) == [(1, 2, 2), (2, 1.5, 2)]
    appended_df = jobs.incremental_transaction_append(spark, source, target=target)
    assert_same_rows(appended_df.select("run_number", "row_count"), [(1, 1), (2, 1)])


@pytest.mark.parametrize("job", OUTPUT_TABLE_BY_JOB)
def test_subsequent_run_skips_processed_files(spark, source_of, target, job):
    source = source_of(
        bank_transactions=[make_transaction_row()], compliance_alerts=[make_alert_row()]
    )
    job(spark, source, target=target)
    # Corrupt the processed files, preserving their mtimes, so any attempt to reread them fails.
    for path in Path(source).glob("*/part-0.parquet"):
        mtime_ns = path.stat().st_mtime_ns
        path.write_bytes(b"not parquet")
        os.utime(path, ns=(mtime_ns, mtime_ns))
    assert job(spark, source, target=target).count() == 1
    append_source_file(
        source,
        "bank_transactions",
        [make_transaction_row(transaction_date="2026-01-09")],
    )
    append_source_file(source, "compliance_alerts", [make_alert_row(alert_id=2)])
    assert job(spark, source, target=target).count() == 2


@pytest.fixture(params=["new files", "a rewritten file", "a catalog view"])
def growing_source(request, spark, source_of):
    """Provide a function that appends rows to a table and returns the updated source location."""
    source_dir, all_rows = source_of(), []

    def append_rows(name, rows):
        all_rows.extend(rows)
        if request.param == "a rewritten file":
            replacement_path = Path(
                source_of(**{name: all_rows}), f"{name}.parquet", "part-0.parquet"
            )
            Path(source_dir, f"{name}.parquet", "part-0.parquet").write_bytes(
                replacement_path.read_bytes()
            )
        else:
            append_source_file(source_dir, name, rows)
        if request.param != "a catalog view":
            return source_dir
        spark.read.parquet(
            f"{source_dir}/{name}.parquet"
        ).createOrReplaceGlobalTempView(name)
        return "catalog:global_temp"

    return append_rows


def test_run_during_partial_load_does_not_lose_rows(spark, growing_source, target):
    next_day_row = make_transaction_row(transaction_date="2026-01-06")
    previous_day_row = make_transaction_row(transaction_date="2026-01-04")
    second_batch = [
        make_transaction_row(),
        make_transaction_row(loaded_at="2026-01-05 11:00"),
        next_day_row,
    ]
    for rows in ([make_transaction_row(), previous_day_row], second_batch, []):
        source = growing_source("bank_transactions", rows)
        merged_df = jobs.incremental_daily_summary(spark, source, target=target)
        appended_df = jobs.incremental_transaction_append(spark, source, target=target)
    assert_same_rows(
        merged_df.select("transaction_count", "last_run"), [(1, 1), (3, 2), (1, 2)]
    )
    assert_same_rows(
        appended_df.select("run_number", "row_count"), [(1, 1), (1, 1), (2, 1)]
    )


def test_upsert_handles_out_of_order_loads(spark, growing_source, target):
    for i, loaded_at in enumerate(["2026-04-05", "2026-03-05"]):
        source = growing_source(
            "compliance_alerts", [make_alert_row(alert_id=i, loaded_at=loaded_at)]
        )
        assert jobs.alert_status_upsert(spark, source, target=target).count() == i + 1


def test_append_with_lookback_ingests_late_rows_exactly_once(
    spark, growing_source, target
):
    for dates in (["2026-01-05", "2026-01-04"], ["2026-01-04", "2026-01-03"]):
        rows = [make_transaction_row(transaction_date=day) for day in dates]
        source = growing_source("bank_transactions", rows)
        appended_df = jobs.incremental_transaction_append(
            spark, source, target=target, lookback_days=2
        )
    counts_df = appended_df.select("run_number", F.day("transaction_date"), "row_count")
    assert_same_rows(counts_df, [(1, 5, 1), (1, 4, 1), (2, 4, 1)])


def test_supports_catalog_view_as_source(spark, awkward_source):
    spark.sql("CREATE DATABASE landing")
    parquet_table = f"parquet.`{awkward_source}/bank_transactions.parquet`"
    spark.sql(f"CREATE VIEW landing.bank_transactions AS SELECT * FROM {parquet_table}")
    result_df = jobs.incremental_daily_summary(spark, "catalog:landing")
    assert_matches_sql(
        result_df, plain_sql("incremental_daily_summary"), awkward_source
    )


def test_detects_new_rows_in_file_with_old_mtime(spark, source_of, target):
    source = source_of(bank_transactions=[make_transaction_row()])
    jobs.incremental_daily_summary(spark, source, target=target)
    append_source_file(
        source, "bank_transactions", [make_transaction_row(loaded_at="2026-01-09")]
    )
    os.utime(f"{source}/bank_transactions.parquet/part-1.parquet", (1, 1))
    assert jobs.incremental_daily_summary(spark, source, target=target).first()[3] == 2


@pytest.mark.parametrize(
    ("first_rows", "expected"),
    [([], [(2, 2)]), ([make_transaction_row(transaction_date=None)], [(1, 1)])],
    ids=["an empty target takes everything", "a target without a date takes nothing"],
)
def test_append_without_high_watermark(spark, source_of, first_rows, expected):
    march_rows = [
        make_transaction_row(loaded_at="2026-03-05", transaction_date=d)
        for d in ("2026-03-05", None)
    ]
    source = source_of(
        bank_transactions=first_rows
        + march_rows
        + [make_transaction_row(loaded_at="2026-04-05")]
    )
    appended_df = jobs.incremental_transaction_append(spark, source)
    assert_same_rows(appended_df.groupBy("run_number").sum("row_count"), expected)
    assert_matches_sql(appended_df, plain_sql("incremental_transaction_append"), source)


def test_lookback_includes_already_loaded_dates(spark, target):
    dates_df = spark.range(1, 7).select(make_date(lit(2026), lit(1), "id").alias("day"))
    table = StoredTable(spark, target, "days")
    table.replace(dates_df.filter(F.day("day") <= 4))
    assert incremental.rows_after_latest_date(dates_df, table, "day").count() == 2
    assert (
        incremental.rows_after_latest_date(
            dates_df, table, "day", lookback_days=3
        ).count()
        == 5
    )


def test_alert_upsert_is_order_independent_and_idempotent(
    spark, awkward_source, target
):
    alerts_df = read_source(spark, awkward_source, "compliance_alerts")
    table = incremental.alert_status_table(spark, target)
    for month in (4, 2, 3, 2):
        incremental.upsert_alerts(
            table, alerts_df.filter(F.month("loaded_at") == month)
        )
    assert_matches_sql(table.read(), plain_sql("alert_status_upsert"), awkward_source)


def test_alert_upsert_breaks_ties_between_versions(spark, source_of):
    cases = [
        [
            make_alert_row("Open", loaded_at="2026-04-02"),
            make_alert_row("Closed - SAR Filed"),
        ],
        [
            make_alert_row(" Closed - SAR Filed"),
            make_alert_row("Closed - No Action"),
            make_alert_row("Escalated"),
        ],
        [
            make_alert_row("Under Review"),
            make_alert_row("Open"),
            make_alert_row("Archived"),
        ],
        [make_alert_row("Archived"), make_alert_row("Parked"), make_alert_row(None)],
        [
            make_alert_row(None, "High"),
            make_alert_row(None, "Low"),
            make_alert_row(None, None),
        ],
    ]
    rows = [
        row | {"alert_id": i} for i, case in enumerate(cases) for row in reversed(case)
    ]
    result_df = jobs.alert_status_upsert(spark, source_of(compliance_alerts=rows))
    expected = [
        (alert_id, first["status"] and first["status"].strip(), first["severity"])
        for alert_id, (first, *_) in enumerate(cases)
    ]
    assert_same_rows(
        result_df.select("alert_id", "alert_status", "alert_severity"), expected
    )
