"""The customer risk mart: activity metrics and a derived risk category for each customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull

from tallyhouse.domain import ACCOUNT_TYPES, CURRENCIES
from tallyhouse.functions.alerts import (
    DEFAULT_RISK_RULES,
    RiskRule,
    alert_counts,
    derived_risk_category,
)
from tallyhouse.functions.cash_flow import credit_amount, debit_amount
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.numbers import (
    MONEY,
    exact_mean,
    to_cents,
    money_sum,
    zero_if_null,
)
from tallyhouse.operators.distinct import CategoricalColumn, summarise_with_distinct
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup_join

TRANSACTION_METRICS = (
    "total_transactions",
    "total_transaction_amount",
    "avg_transaction_amount",
    "first_transaction_date",
    "last_transaction_date",
    "distinct_account_types",
    "distinct_currencies",
    "negative_amount_count",
    "total_credits",
    "total_debits",
)
ALERT_METRICS = (
    "total_alerts",
    "critical_alert_count",
    "high_alert_count",
    "escalated_alert_count",
    "sar_filed_count",
    "distinct_alert_types",
    "first_alert_date",
    "last_alert_date",
)


def summarise_transactions(transactions: DataFrame) -> DataFrame:
    """Aggregate staged transactions to one row of ``TRANSACTION_METRICS`` per customer id."""
    cents = to_cents("transaction_amount")
    total_amount = money_sum(cents)
    metrics = {
        "total_transactions": count("*"),
        "total_transaction_amount": zero_if_null(total_amount).cast(MONEY),
        "avg_transaction_amount": exact_mean(total_amount, count(cents), places=2).cast(
            MONEY
        ),
        "first_transaction_date": F.min("transaction_date"),
        "last_transaction_date": F.max("transaction_date"),
        "negative_amount_count": count_if("is_negative_amount"),
        "total_credits": zero_if_null(money_sum(credit_amount(cents))).cast(MONEY),
        "total_debits": zero_if_null(money_sum(debit_amount(cents))).cast(MONEY),
    }
    distinct_columns = {
        "distinct_account_types": CategoricalColumn("account_type", ACCOUNT_TYPES),
        "distinct_currencies": CategoricalColumn("currency", CURRENCIES),
    }
    summary = summarise_with_distinct(
        transactions, "customer_id", metrics, distinct_columns
    )
    return summary.select("customer_id", *TRANSACTION_METRICS)


def summarise_alerts(alerts: DataFrame) -> DataFrame:
    """Aggregate cleaned alerts to one row of ``ALERT_METRICS`` per customer id."""
    metrics = {
        **alert_counts(),
        "high_alert_count": count_if(col("alert_severity") == "High"),
        "distinct_alert_types": count_distinct("alert_type"),
        "first_alert_date": F.min("alert_date"),
        "last_alert_date": F.max("alert_date"),
    }
    summary = (
        alerts.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(*alias_columns(metrics))
    )
    return summary.select("customer_id", *ALERT_METRICS)


def exclude_orphans(summary: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter a per-customer summary to rows with a matching customer."""
    return summary.join(
        customers.select("customer_id").distinct(), "customer_id", "left_semi"
    )


def customer_activity(
    customers: DataFrame, transaction_summary: DataFrame, alert_summary: DataFrame
) -> DataFrame:
    """Join both summaries to every customer row, filling missing counts and sums with zero."""
    activity = transaction_summary.join(alert_summary, "customer_id", "full")
    zero_fill_columns = [
        name
        for name, data_type in activity.dtypes
        if data_type != "date" and name not in ("customer_id", "avg_transaction_amount")
    ]
    return lookup_join(customers, activity, ["customer_id"]).fillna(
        0, zero_fill_columns
    )


def customer_risk_profile(
    customers: DataFrame,
    transactions: DataFrame,
    alerts: DataFrame,
    rules: Sequence[RiskRule] = DEFAULT_RISK_RULES,
) -> DataFrame:
    """Add activity metrics and a risk category to each staged customer row.

    Facts are aggregated per customer before any join to avoid skew: even a customer with a third
    of all transactions yields one row per task. Orphan facts with no matching customer are dropped.
    """
    profile = customer_activity(
        customers.drop("surrogate_customer_key"),
        summarise_transactions(transactions),
        summarise_alerts(alerts),
    )
    return profile.select(
        surrogate_key("customer_id").alias("surrogate_customer_risk_key"),
        "*",
        derived_risk_category(rules).alias("derived_risk_category"),
    )
