"""The five dashboard datasets, built from raw sources without trimming or deduplication."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, row_number

from tallyhouse.functions.cash_flow import positive_amount
from tallyhouse.functions.numbers import (
    MONEY_TOTAL,
    to_cents,
    money_sum,
    zero_if_null,
    total,
)
from tallyhouse.functions.periods import truncate_to_month
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ordering import ascending


def transaction_volume(transactions: DataFrame, *group_cols: Column) -> DataFrame:
    """Count transactions and sum their positive amounts, overall or per group."""
    return transactions.groupBy(*group_cols).agg(
        count("*").alias("transaction_count"),
        zero_if_null(money_sum(positive_amount(to_cents("amount")))).alias(
            "total_amount"
        ),
    )


def compute_kpis(
    volume: DataFrame, customers: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return the KPIs as a single row. ``volume`` is ``transaction_volume`` output at any grain."""
    counts = [
        customers.agg(count("*").alias("customers")),
        alerts.agg(count("*").alias("alerts")),
    ]
    return union_all([volume, *counts]).agg(
        total("transaction_count").alias("total_transactions"),
        total("customers").alias("total_customers"),
        total("alerts").alias("total_alerts"),
        F.sum(positive_amount(col("total_amount")))
        .cast(MONEY_TOTAL)
        .alias("total_volume"),
    )


def transaction_trend(transactions: DataFrame) -> DataFrame:
    """Return monthly ``transaction_volume``, numbered in chronological order."""
    monthly_volume = transaction_volume(
        transactions, truncate_to_month("transaction_date").alias("month")
    )
    # The unpartitioned window is safe because there is only one row per month.
    return monthly_volume.withColumn(
        "position", row_number().over(Window.orderBy(*ascending("month")))
    )


def alert_breakdown(alerts: DataFrame) -> DataFrame:
    """Count alerts per type, severity and status."""
    return alerts.groupBy("alert_type", "severity", "status").agg(
        count("*").alias("alert_count")
    )


def alert_trend(alerts: DataFrame) -> DataFrame:
    """Count alerts per month and severity."""
    grouped = alerts.groupBy(truncate_to_month("alert_date").alias("month"), "severity")
    return grouped.agg(count("*").alias("alert_count"))


def customer_counts(customers: DataFrame) -> DataFrame:
    """Count distinct customer IDs per risk rating and segment."""
    grouped = customers.groupBy("risk_rating", "client_segment")
    return grouped.agg(count_distinct("customer_id").alias("customer_count"))


def risk_distribution(customers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return ``customer_counts`` with alert totals. Duplicate customer rows multiply the alerts."""
    customer_row_counts = customers.groupBy(
        "risk_rating", "client_segment", "customer_id"
    ).count()
    alert_counts = alerts.groupBy("customer_id").agg(count("*").alias("alerts"))
    return (
        customer_row_counts.join(alert_counts, "customer_id", "left")
        .groupBy("risk_rating", "client_segment")
        .agg(
            count("customer_id").alias("customer_count"),
            total(col("count") * col("alerts")).alias("total_alerts"),
        )
    )
