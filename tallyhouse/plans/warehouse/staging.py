"""Cleaned views of the raw sources. Staging never drops, merges or adds a row.

Surrogate keys are hashed from the raw values, so they stay stable when the cleaning logic changes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim

from tallyhouse.functions.cash_flow import is_negative_amount
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.numbers import MONEY
from tallyhouse.operators.joins import flag_orphans

# Source ids are reused, so these columns form the composite natural keys, hashed in this order.
TRANSACTION_KEY = (
    "transaction_id",
    "transaction_date",
    "customer_id",
    "transaction_type",
    "amount",
)
ALERT_KEY = (
    "alert_id",
    "alert_date",
    "customer_id",
    "alert_type",
    "status",
    "severity",
)


def _trimmed(*columns: str) -> list[Column]:
    return [trim(name).alias(name) for name in columns]


def stage_customers(raw_df: DataFrame) -> DataFrame:
    """Add a surrogate key to customer records, trim strings and rename columns."""
    return raw_df.select(
        surrogate_key("customer_id").alias("surrogate_customer_key"),
        "customer_id",
        *_trimmed("risk_rating", "account_status"),
        "onboarding_date",
        col("total_aum").cast(MONEY).alias("total_assets_under_management"),
        *_trimmed("client_segment"),
    )


def stage_transactions(raw_df: DataFrame) -> DataFrame:
    """Add a surrogate key, trim strings, rename columns and flag negative transaction amounts."""
    return raw_df.select(
        surrogate_key(*TRANSACTION_KEY).alias("surrogate_transaction_key"),
        "transaction_id",
        "transaction_date",
        "customer_id",
        *_trimmed("account_type", "transaction_type"),
        col("amount").cast(MONEY).alias("transaction_amount"),
        is_negative_amount("amount").alias("is_negative_amount"),
        *_trimmed("currency", "branch_city", "business_line"),
    )


def clean_alerts(raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Add a surrogate key to alerts, trim strings and rename columns, without a join.

    ``passthrough_columns`` are included unchanged.
    """
    return raw_df.select(
        surrogate_key(*ALERT_KEY).alias("surrogate_alert_key"),
        "alert_id",
        "alert_date",
        "customer_id",
        *_trimmed("alert_type"),
        trim("status").alias("alert_status"),
        trim("severity").alias("alert_severity"),
        *passthrough_columns,
    )


def stage_alerts(raw_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean alerts and flag those with no matching customer."""
    flag_column = "is_orphan_customer"
    return clean_alerts(
        flag_orphans(raw_df, customers, "customer_id", flag_column), flag_column
    )


def stage_all(
    customers: DataFrame, transactions: DataFrame, alerts: DataFrame
) -> dict[str, DataFrame]:
    """Stage the three raw sources and return them keyed by model name."""
    return {
        "stg_customers": stage_customers(customers),
        "stg_transactions": stage_transactions(transactions),
        "stg_compliance_alerts": stage_alerts(alerts, customers),
    }
