"""Entry points for the dashboard's datasets and panels."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import SEVERITIES
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.ordering import (
    ascending,
    descending_with_tiebreakers,
    with_position,
)
from tallyhouse.operators.profiling import control_totals
from tallyhouse.plans.dashboard import datasets, panels
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import resolve_target
from tallyhouse.sources.readers import read_bank_sources, read_source, read_sources
from tallyhouse.sources.tables import StoredTable, publish_view

# The column of each dataset whose sum goes into the refresh manifest.
CONTROL_COLUMNS = {
    "dashboard_kpis": "total_volume",
    "monthly_transaction_trend": "total_amount",
    "alert_breakdown": "alert_count",
    "customer_risk_distribution": "total_alerts",
    "monthly_alert_trend": "alert_count",
}


def dashboard_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Count transactions, customers and alerts, and sum the positive transaction volume."""
    customers, transactions, alerts = read_bank_sources(spark, source).values()
    return datasets.compute_kpis(
        datasets.transaction_volume(transactions), customers, alerts
    )


def monthly_transaction_trend(spark: SparkSession, source: str) -> DataFrame:
    """Give the transaction count and positive volume of each month, oldest first."""
    return datasets.transaction_trend(read_source(spark, source, "bank_transactions"))


def alert_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Count alerts per type, severity and status, largest group first."""
    counts = datasets.alert_breakdown(read_source(spark, source, "compliance_alerts"))
    return with_position(
        counts,
        descending_with_tiebreakers("alert_count", "alert_type", "severity", "status"),
    )


def monthly_alert_trend(spark: SparkSession, source: str) -> DataFrame:
    """Count alerts per month and severity, oldest month first."""
    counts = datasets.alert_trend(read_source(spark, source, "compliance_alerts"))
    return with_position(counts, ascending("month", "severity"))


def customer_risk_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count customers and their alerts per risk rating and segment, most alerts first."""
    customers, alerts = read_sources(
        spark, source, "bank_customers", "compliance_alerts"
    )
    cells = datasets.risk_distribution(customers, alerts)
    return with_position(
        cells,
        descending_with_tiebreakers("total_alerts", "risk_rating", "client_segment"),
    )


def dashboard_refresh(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Store the five datasets that panels read, and list each with a count and control total."""
    target = resolve_target(spark, target)

    def publish(name: str, rows: DataFrame) -> DataFrame:
        return publish_view(StoredTable(spark, target, name).replace(rows), name)

    def refresh(job: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        return publish(job.__name__, job(spark, source))

    customers, alerts = read_sources(
        spark, source, "bank_customers", "compliance_alerts"
    )
    jobs = (
        monthly_transaction_trend,
        alert_breakdown,
        customer_risk_distribution,
        monthly_alert_trend,
    )
    stored = run_concurrently(
        spark, {job.__name__: partial(refresh, job) for job in jobs}
    )
    # The stored trend stands in for the transactions, which are therefore read only once.
    kpis = datasets.compute_kpis(stored["monthly_transaction_trend"], customers, alerts)
    stored["dashboard_kpis"] = publish("dashboard_kpis", kpis)
    totals = {
        name: control_totals(stored[name], CONTROL_COLUMNS[name])
        for name in CONTROL_COLUMNS
    }
    return union_with_label("dataset", totals)


def alert_panel_rollups(
    spark: SparkSession,
    source: str,
    *,
    severities: Sequence[str] | None = ("Critical", "High"),
) -> DataFrame:
    """Total the alerts of the selected severities by type, by severity and by status."""
    breakdown = datasets.alert_breakdown(
        read_source(spark, source, "compliance_alerts")
    )
    return panels.alert_panels(breakdown, severities)


def customer_panel_rollups(
    spark: SparkSession,
    source: str,
    *,
    segments: Sequence[str] | None = ("HNWI", "UHNWI", "Institutional"),
) -> DataFrame:
    """Total the customers of the selected segments by risk rating and by segment."""
    counts = datasets.customer_counts(read_source(spark, source, "bank_customers"))
    return panels.customer_panels(counts, segments)


def alert_trend_pivot(
    spark: SparkSession, source: str, *, severities: Sequence[str] = SEVERITIES
) -> DataFrame:
    """Lay out monthly alert counts with a column per selected severity."""
    trend = datasets.alert_trend(read_source(spark, source, "compliance_alerts"))
    return panels.alert_trend_matrix(trend, severities)


def segment_risk_pivot(
    spark: SparkSession, source: str, *, segments: Sequence[str] | None = None
) -> DataFrame:
    """Lay out the alert totals of each selected segment with a column per risk rating."""
    customers, alerts = read_sources(
        spark, source, "bank_customers", "compliance_alerts"
    )
    return panels.segment_risk_matrix(
        datasets.risk_distribution(customers, alerts), segments
    )


def filter_options(spark: SparkSession, source: str) -> DataFrame:
    """List the severities and segments that the dashboard's filters offer."""
    alerts, customers = read_sources(
        spark, source, "compliance_alerts", "bank_customers"
    )
    return panels.filter_options(alerts, customers)
