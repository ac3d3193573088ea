"""Tests that streaming matches batch results regardless of row order, batch size or restarts."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plain_sql import plain_sql
from tallyhouse.sources.readers import read_source
from tallyhouse.sources.tables import StoredTable
from tallyhouse.streaming import jobs
from tallyhouse.streaming.runner import Pace
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.faults import inject_publish_failure
from tests.tables import (
    make_alert_row,
    customer,
    append_source_file,
    make_metering_row,
    make_query_row,
    make_transaction_row,
)

SOURCE_TABLE_BY_MERGE_JOB = {
    jobs.stream_transaction_dedup: "bank_transactions",
    jobs.stream_daily_summary: "bank_transactions",
    jobs.stream_rolling_alerts: "compliance_alerts",
    jobs.stream_customer_risk: "compliance_alerts",
    jobs.stream_budget_monitor: "warehouse_metering",
    jobs.stream_cost_guard: "query_history",
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def write_partial_source(source_of, table_name):
    """Write a source with a random two thirds of a table's rows; return it and the other rows."""
    tables = generate_edge_case_tables(seed=2)
    rows = tables.pop(table_name)
    Random(0).shuffle(rows)
    source = source_of(**tables, **{table_name: rows[0::3]})
    append_source_file(source, table_name, rows[1::3])
    return source, rows[2::3]


@pytest.mark.parametrize("published", [False, True])
@pytest.mark.parametrize("job", SOURCE_TABLE_BY_MERGE_JOB)
def test_restart_after_failure_processes_rows_exactly_once(
    spark, source_of, target, job, published
):
    source, remaining_rows = write_partial_source(
        source_of, SOURCE_TABLE_BY_MERGE_JOB[job]
    )
    # Fail in the second micro-batch. The cost guard publishes twice per batch, so that is call 3.
    fail_on_call = 3 if job is jobs.stream_cost_guard else 2
    with inject_publish_failure(fail_on_call, published):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, source, target=target, pace=ONE_FILE_PER_BATCH)
    append_source_file(source, SOURCE_TABLE_BY_MERGE_JOB[job], remaining_rows)
    result_df = job(spark, source, target=target, pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(result_df, plain_sql(job.__name__), source)


def test_audit_trail_is_idempotent_on_batch_replay(spark, source_of, target):
    source, remaining_rows = write_partial_source(source_of, "query_history")
    jobs.stream_statement_guard(spark, source, target=target, pace=ONE_FILE_PER_BATCH)
    # Delete the last micro-batch's commit log entry to simulate a crash during the write.
    for commit_file in Path(target, "guarded_statements/_checkpoint/commits").glob(
        "*1*"
    ):
        commit_file.unlink()
    append_source_file(source, "query_history", remaining_rows)
    result_df = jobs.stream_statement_guard(
        spark, source, target=target, pace=ONE_FILE_PER_BATCH
    )
    assert_matches_sql(result_df, plain_sql("stream_statement_guard"), source)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_dedup_keeps_distinct_transactions_with_colliding_row_keys(spark, source_of):
    rows = [
        make_transaction_row("b-c", account_type="a"),
        make_transaction_row("c", account_type="a-b"),
    ]
    deduped_rows = jobs.stream_transaction_dedup(
        spark, source_of(bank_transactions=rows * 2)
    ).collect()
    assert len(deduped_rows) == 2 and deduped_rows[0].row_key == deduped_rows[1].row_key


def test_negative_credit_correction_reverts_budget_status(spark, source_of, target):
    source = source_of()
    for credits, expected_status in (
        ("80", "warning"),
        ("20", "exceeded"),
        ("-20.000001", "ok"),
    ):
        append_source_file(
            source, "warehouse_metering", [make_metering_row("2026-03-05", credits)]
        )
        budget_df = jobs.stream_budget_monitor(spark, source, target=target)
        assert_same_rows(budget_df.select("budget_status"), [(expected_status,)])


def test_cost_violation_accumulates_across_batches_and_can_be_retracted(
    spark, source_of, target
):
    source = source_of()
    for credits, expected_violations in (("0.01", 0), ("0.000001", 1), ("-0.005", 0)):
        append_source_file(
            source, "query_history", [make_query_row(cloud_credits=credits)]
        )
        assert (
            jobs.stream_cost_guard(spark, source, target=target).count()
            == expected_violations
        )


@pytest.mark.parametrize(
    "job", [jobs.stream_transaction_dedup, jobs.stream_daily_summary]
)
def test_stream_can_start_with_empty_source_directory(spark, tmp_path, target, job):
    (tmp_path / "bank_transactions.parquet").mkdir()
    assert job(spark, str(tmp_path), target=target).count() == 0
    append_source_file(tmp_path, "bank_transactions", [make_transaction_row()])
    assert job(spark, str(tmp_path), target=target).count() == 1


def test_partitioned_source_is_supported(spark, awkward_source, tmp_path):
    df = read_source(spark, awkward_source, "bank_transactions")
    df.write.partitionBy("transaction_date").parquet(
        f"{tmp_path}/bank_transactions.parquet"
    )
    assert read_source(spark, str(tmp_path), "bank_transactions").columns == df.columns
    result_df = jobs.stream_transaction_dedup(spark, str(tmp_path))
    assert_matches_sql(result_df, plain_sql("stream_transaction_dedup"), awkward_source)


def test_small_alert_batch_writes_only_affected_customers(spark, source_of, target):
    alerts = [make_alert_row(customer_id=customer_id) for customer_id in range(600)]
    source = source_of(
        bank_customers=list(map(customer, range(600))), compliance_alerts=alerts
    )
    jobs.stream_customer_risk(spark, source, target=target)
    append_source_file(source, "compliance_alerts", alerts[:40])
    risk_df = jobs.stream_customer_risk(spark, source, target=target)
    table = StoredTable(spark, target, "customer_risk_changes")
    assert table.read(table.changed_slices).count() == 40
    category_counts_df = risk_df.groupBy("derived_risk_category").count()
    assert_same_rows(category_counts_df, [("Medium", 40), ("Low", 560)])
