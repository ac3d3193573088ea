"""Views for investigating alerts and transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff

from tallyhouse.functions.cash_flow import flow_class, net_amount, transaction_direction
from tallyhouse.functions.numbers import (
    MONEY_TOTAL,
    to_cents,
    money_sum,
    zero_if_null,
    safe_divide,
)
from tallyhouse.operators.joins import join_within_date_range


def link_alerts(
    alerts: DataFrame, transactions: DataFrame, days_before: int, days_after: int = 0
) -> DataFrame:
    """Join alerts to transactions by customer and date range, as no foreign key links them."""
    alert_columns = ["alert_id", "alert_date", "customer_id"]
    transaction_columns = ["transaction_id", "transaction_date", "amount"]
    joined_df = join_within_date_range(
        alerts.select(*alert_columns),
        transactions.select("customer_id", *transaction_columns),
        key="customer_id",
        anchor_date="alert_date",
        event_date="transaction_date",
        days_before=days_before,
        days_after=days_after,
    )
    days_before_alert = datediff("alert_date", "transaction_date")
    return joined_df.select(
        *alert_columns, *transaction_columns, days_before_alert.alias("days_before")
    )


def summarise_alert_backlog(enriched_alerts: DataFrame) -> DataFrame:
    """Summarise enriched alerts per segment and severity: volume, age buckets and escalation rate."""
    days_open = col("days_open")
    return enriched_alerts.groupBy("client_segment", "alert_severity").agg(
        count("*").alias("alert_count"),
        count_if(days_open <= 30).alias("open_up_to_30"),
        count_if(days_open.between(31, 90)).alias("open_31_to_90"),
        count_if(days_open > 90).alias("open_over_90"),
        avg(days_open).alias("avg_days_open"),
        F.max(days_open).alias("max_days_open"),
        safe_divide(count_if("is_escalated"), count("is_escalated")).alias(
            "escalation_rate"
        ),
    )


def flows_by_direction(transactions: DataFrame) -> DataFrame:
    """Aggregate staged transactions by type and amount sign, including each type's flow class."""
    direction = transaction_direction().alias("transaction_direction")
    totals_df = transactions.groupBy("transaction_type", direction).agg(
        flow_class().alias("flow_class"),
        count("*").alias("transaction_count"),
        zero_if_null(money_sum(to_cents("transaction_amount"))).alias("total_amount"),
    )
    return totals_df.withColumn(
        "net_flow", net_amount(col("total_amount")).cast(MONEY_TOTAL)
    )
