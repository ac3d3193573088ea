"""Running aggregates for streaming jobs, merged into tables one micro-batch at a time."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from tallyhouse.domain import BUDGET_WARNING_PCT
from tallyhouse.functions.alerts import (
    alert_counts,
    derived_risk_category,
    is_escalated,
)
from tallyhouse.functions.periods import truncate_to_hour, truncate_to_month
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import aggregate_strategy, merge_batch
from tallyhouse.operators.sizing import Checkpoint, checkpoint
from tallyhouse.plans.risk.categories import highest_risk_ratings
from tallyhouse.plans.usage.credits import credits_used
from tallyhouse.plans.usage.workload import cloud_credits
from tallyhouse.sources.tables import StoredTable

Progress = Mapping[str, int]


def _filter_customers_to_batch(batch: Checkpoint, customers: DataFrame) -> DataFrame:
    """Semi-join customers to the batch if it is small, to avoid shuffling unaffected customers."""
    if not batch.is_small:
        return customers
    return lookup_join(
        customers, batch.rows, ["customer_id"], "left_semi", lookup_size=batch.size
    )


def merge_rolling_alerts(
    table: StoredTable,
    customers: DataFrame,
    days: int,
    alerts: DataFrame,
    progress: Progress,
) -> None:
    """Merge cleaned alerts into their segment's counts for each trailing window they fall in.

    Alerts are pre-aggregated by segment and day, so only those counts are exploded into windows.
    """
    customer_counts = checkpoint(
        alerts.filter(isnotnull("alert_date"))
        .groupBy("customer_id", "alert_date")
        .agg(
            count("*").alias("alert_count"),
            count_if(is_escalated()).alias("escalated_count"),
        )
    )
    batch_customers = _filter_customers_to_batch(customer_counts, customers)
    segments = batch_customers.groupBy("customer_id", "client_segment").agg(
        count("*").alias("copies")
    )
    metrics = ("alert_count", "escalated_count")
    multiplicity = coalesce("copies", lit(1))
    keys = ["client_segment", "window_end"]
    window_counts = (
        customer_counts.rows.join(segments, "customer_id", "left")
        .groupBy("client_segment", "alert_date")
        .agg(*(F.sum(col(name) * multiplicity).alias(name) for name in metrics))
        .withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("window_end", date_add("alert_date", "offset"))
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    merge_batch(table, window_counts, aggregate_strategy(keys), progress)


def _aggregate_customer_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in alert_counts()),
        F.max("last_alert_date").alias("last_alert_date"),
        F.max("last_batch").alias("last_batch"),
        max_by("risk_rating", "last_batch").alias("risk_rating"),
    )


def merge_customer_risk(
    table: StoredTable, customers: DataFrame, alerts: DataFrame, progress: Progress
) -> None:
    """Append per-customer count deltas from cleaned alerts, with each customer's risk rating."""
    metrics = {
        **alert_counts(),
        "last_alert_date": F.max("alert_date"),
        "last_batch": lit(progress["batch"]).cast("bigint"),
    }
    batch = checkpoint(alerts.groupBy("customer_id").agg(*alias_columns(metrics)))
    changes = batch.rows.join(
        highest_risk_ratings(_filter_customers_to_batch(batch, customers)),
        "customer_id",
    )
    table.append_compacting(changes, progress, _aggregate_customer_changes)


def get_current_customer_risk(changes: DataFrame) -> DataFrame:
    """Return each customer's alert counts and risk category from ``merge_customer_risk`` deltas."""
    risk_df = _aggregate_customer_changes(changes).withColumn(
        "derived_risk_category", derived_risk_category()
    )
    return risk_df.drop("risk_rating", "last_batch")


def merge_budget_status(
    table: StoredTable, budget: Decimal, metering: DataFrame, progress: Progress
) -> None:
    """Merge metering rows into each warehouse's monthly total and derive its budget status."""

    def add_budget_status(df: DataFrame) -> DataFrame:
        spent = col("month_credits")
        warning_threshold = budget * BUDGET_WARNING_PCT / 100
        status = when(spent >= lit(budget), "exceeded").when(
            spent >= lit(warning_threshold), "warning"
        )
        return df.withColumn("budget_status", status.otherwise("ok"))

    monthly_df = metering.groupBy(
        "warehouse_name", truncate_to_month("start_time").alias("month")
    ).agg(
        credits_used().alias("month_credits"),
        F.max("start_time").alias("last_start_time"),
    )
    strategy = aggregate_strategy(
        ["warehouse_name", "month"], last_start_time=F.max("last_start_time")
    )
    merge_batch(table, monthly_df, strategy, progress, derive=add_budget_status)


def _most_expensive_query_id(query_id_col: str, credits_col: str) -> Column:
    """Return the id of the query with the most credits, breaking ties by smallest id."""
    sort_key = struct(
        (-col(credits_col)).alias("negated"), col(query_id_col).alias("id")
    )
    return F.min(when(isnotnull(credits_col), sort_key))["id"]


def merge_hourly_costs(
    table: StoredTable, threshold: Decimal, statements: DataFrame, progress: Progress
) -> None:
    """Update hourly costs per user. All hours are kept, as any may later exceed the threshold."""
    hourly_df = statements.groupBy(
        "user_name", truncate_to_hour("start_time").alias("hour_start")
    ).agg(
        cloud_credits().alias("cloud_credits"),
        count("*").alias("query_count"),
        count_if(col("cloud_credits") > lit(threshold)).alias("costly_queries"),
        _most_expensive_query_id("query_id", "cloud_credits").alias("top_query_id"),
        F.max("cloud_credits").alias("top_credits"),
    )
    strategy = aggregate_strategy(
        ["user_name", "hour_start"],
        top_query_id=_most_expensive_query_id("top_query_id", "top_credits"),
        top_credits=F.max("top_credits"),
    )
    merge_batch(table, hourly_df, strategy, progress)


def refresh_violations(
    violations: StoredTable, hourly: StoredTable, threshold: Decimal
) -> None:
    """Recompute threshold violations for the partitions that the last batch changed."""
    changed_df = hourly.read(hourly.changed_slices)
    violations_df = changed_df.filter(col("cloud_credits") > lit(threshold)).drop(
        "top_credits"
    )
    violations.replace_slices(violations_df, hourly.changed_slices)
