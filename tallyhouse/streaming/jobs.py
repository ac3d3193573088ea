"""Entry points for the streaming jobs.

Each job resumes from its last checkpoint when given the same target, and returns its output table
on termination. Results are independent of arrival order, batch size and restarts.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import MONTHLY_BUDGET
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.periods import date_partition
from tallyhouse.plans.usage.guardrails import find_guardrail_violations
from tallyhouse.plans.warehouse import incremental
from tallyhouse.plans.warehouse.daily_summary import DAILY_COLUMNS, DAILY_GRAIN
from tallyhouse.plans.warehouse.staging import (
    clean_alerts,
    stage_customers,
    stage_transactions,
)
from tallyhouse.sources.folders import resolve_target
from tallyhouse.sources.readers import read_source, stream_source
from tallyhouse.sources.tables import Layout, StoredTable
from tallyhouse.streaming import totals
from tallyhouse.streaming.runner import (
    Pace,
    append_stream,
    deduplicate_stream,
    merge_stream,
)


def stream_transaction_dedup(
    spark: SparkSession, source: str, *, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest and deduplicate transactions, keeping distinct records that share an ID.

    Duplicates can arrive arbitrarily late, so the deduplication state cannot expire. It is stored
    on executor disks, distributed across shuffle partitions, and costs one lookup per input row.
    """
    source_df = stream_source(spark, source, "bank_transactions", pace.files_per_batch)
    deduplicated_df = deduplicate_stream(source_df.drop("loaded_at"))
    keyed_df = deduplicated_df.withColumn(
        "row_key", surrogate_key(*deduplicated_df.columns)
    )
    table = StoredTable(spark, target, "distinct_transactions")
    return merge_stream(keyed_df, table, table.append_compacting, pace)


def stream_daily_summary(
    spark: SparkSession, source: str, *, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update the daily transaction mart, including late-arriving rows."""
    table = incremental.daily_summary_table(spark, target, "live_daily_summary")

    def merge_batch(batch_df: DataFrame, progress: Mapping[str, int]) -> None:
        incremental.merge_daily_summary(table, batch_df, progress["batch"], progress)

    source_df = stream_source(spark, source, "bank_transactions", pace.files_per_batch)
    transactions_df = stage_transactions(source_df).select(
        *DAILY_GRAIN, "transaction_type", "transaction_amount"
    )
    return merge_stream(transactions_df, table, merge_batch, pace).select(
        *DAILY_COLUMNS
    )


def stream_rolling_alerts(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: Pace = Pace(),
    days: int = 30,
) -> DataFrame:
    """Track alert counts per client segment over a rolling `days`-day window ending on each date."""
    customers_df = stage_customers(read_source(spark, source, "bank_customers"))
    layout = Layout(slice_by=date_partition("window_end", "year"))
    table = StoredTable(spark, target, f"rolling_{days}d_alerts", layout)
    source_df = stream_source(spark, source, "compliance_alerts", pace.files_per_batch)
    alerts_df = clean_alerts(source_df).select(
        "customer_id", "alert_date", "alert_status"
    )
    merge_batch = partial(totals.merge_rolling_alerts, table, customers_df, days)
    return merge_stream(alerts_df, table, merge_batch, pace)


def stream_customer_risk(
    spark: SparkSession, source: str, *, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update each customer's alert counts and risk category as alerts arrive.

    Each micro-batch writes one row per affected customer. These rows are aggregated by customer
    on read, and permanently merged during compaction.
    """
    customers_df = stage_customers(read_source(spark, source, "bank_customers"))
    table = StoredTable(spark, target, "customer_risk_changes")
    source_df = stream_source(spark, source, "compliance_alerts", pace.files_per_batch)
    alerts_df = clean_alerts(source_df).select(
        "customer_id", "alert_date", "alert_status", "alert_severity"
    )
    merge_batch = partial(totals.merge_customer_risk, table, customers_df)
    return totals.get_current_customer_risk(
        merge_stream(alerts_df, table, merge_batch, pace)
    )


def stream_budget_monitor(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: Pace = Pace(),
    budget: int = MONTHLY_BUDGET,
) -> DataFrame:
    """Monitor each warehouse's monthly credit usage against budget as rows and corrections arrive."""
    layout = Layout(slice_by=date_partition("month", "month"))
    table = StoredTable(spark, target, "budget_status", layout)
    source_df = stream_source(spark, source, "warehouse_metering", pace.files_per_batch)
    merge_batch = partial(totals.merge_budget_status, table, Decimal(budget))
    return merge_stream(source_df, table, merge_batch, pace)


def stream_cost_guard(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: Pace = Pace(),
    threshold: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Monitor query history for users who exceed a credit threshold within a clock hour."""
    target = resolve_target(spark, target)
    layout = Layout(slice_by=date_partition("hour_start", "week"))
    hourly_costs_table = StoredTable(spark, target, "hourly_user_costs", layout)
    violations_table = StoredTable(spark, target, "cost_violations", layout)
    source_df = stream_source(spark, source, "query_history", pace.files_per_batch)
    merge_stream(
        source_df.select("query_id", "start_time", "user_name", "cloud_credits"),
        hourly_costs_table,
        partial(totals.merge_hourly_costs, hourly_costs_table, threshold),
        pace,
        afterwards=partial(
            totals.refresh_violations, violations_table, hourly_costs_table, threshold
        ),
    )
    return violations_table.read()


def stream_statement_guard(
    spark: SparkSession, source: str, *, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Keep an audit trail of incoming SQL statements that are destructive or contain PII."""
    source_df = stream_source(spark, source, "query_history", pace.files_per_batch)
    return append_stream(
        find_guardrail_violations(source_df), target, "guarded_statements", pace
    )
