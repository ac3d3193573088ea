"""Names, builders and storage layouts for the three warehouse marts."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.warehouse.compliance import compliance_dashboard
from tallyhouse.plans.warehouse.customer_risk import customer_risk_profile
from tallyhouse.plans.warehouse.daily_summary import daily_transaction_summary
from tallyhouse.plans.warehouse.staging import (
    clean_alerts,
    stage_customers,
    stage_transactions,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import Layout, StoredTable

DAILY_MART = "mart_daily_transaction_summary"
ALERT_MART = "mart_compliance_dashboard"
RISK_MART = "mart_customer_risk_profile"

LAYOUTS = {
    DAILY_MART: Layout(cluster_by=["transaction_date"]),
    ALERT_MART: Layout(),
    RISK_MART: Layout(cluster_by=["risk_rating", "client_segment", "customer_id"]),
}


def stored_mart(spark: SparkSession, target: str | None, name: str) -> StoredTable:
    """Open a mart's table in the target directory."""
    return StoredTable(spark, target, name, LAYOUTS[name])


def daily_mart(transactions: DataFrame) -> DataFrame:
    """Compute the daily mart from raw transactions."""
    return daily_transaction_summary(stage_transactions(transactions))


def alert_mart(customers: DataFrame, alerts: DataFrame, run_date: date) -> DataFrame:
    """Compute the alert mart from raw customers and alerts."""
    return compliance_dashboard(
        clean_alerts(alerts), stage_customers(customers), run_date
    )


def risk_mart(
    customers: DataFrame, transactions: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Compute the customer risk mart from the three raw sources."""
    return customer_risk_profile(
        stage_customers(customers),
        stage_transactions(transactions),
        clean_alerts(alerts),
    )


def _mart_builders(
    customers: DataFrame, transactions: DataFrame, alerts: DataFrame, run_date: date
) -> dict[str, Callable[[], DataFrame]]:
    return {
        DAILY_MART: partial(daily_mart, transactions),
        ALERT_MART: partial(alert_mart, customers, alerts, run_date),
        RISK_MART: partial(risk_mart, customers, transactions, alerts),
    }


def compute_marts(
    customers: DataFrame, transactions: DataFrame, alerts: DataFrame, run_date: date
) -> dict[str, DataFrame]:
    """Compute all marts from the raw sources without writing them."""
    return run_concurrently(
        customers.sparkSession,
        _mart_builders(customers, transactions, alerts, run_date),
    )


def build_marts(
    customers: DataFrame,
    transactions: DataFrame,
    alerts: DataFrame,
    run_date: date,
    target: str,
) -> dict[str, DataFrame]:
    """Rebuild all marts concurrently under ``target`` and return the written tables by name."""
    spark = customers.sparkSession
    builders = _mart_builders(customers, transactions, alerts, run_date)

    def build_mart(name: str) -> DataFrame:
        return stored_mart(spark, target, name).replace(builders[name]())

    return run_concurrently(
        spark, {name: partial(build_mart, name) for name in builders}
    )
