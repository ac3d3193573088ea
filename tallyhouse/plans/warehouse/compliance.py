"""The alert mart: alerts enriched with customer attributes and severity and segment metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_date

from tallyhouse.functions.alerts import days_open, is_escalated
from tallyhouse.functions.numbers import safe_divide, sum_if
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import checkpoint, row_size


def enrich_alerts(alerts: DataFrame, customers: DataFrame, run_date: date) -> DataFrame:
    """Add customer attributes, days open and an escalation flag to staged alerts.

    Unmatched alerts are kept with null attributes. Duplicate customer rows duplicate the alert.
    """
    attributes = customers.select(
        "customer_id", "client_segment", "risk_rating", "account_status"
    )
    return lookup_join(alerts, attributes, ["customer_id"], lookup_repeats=True).select(
        "surrogate_alert_key",
        "alert_id",
        "alert_date",
        "customer_id",
        "alert_type",
        "alert_status",
        "alert_severity",
        "client_segment",
        "risk_rating",
        col("account_status").alias("customer_account_status"),
        days_open(run_date).alias("days_open"),
        is_escalated().alias("is_escalated"),
    )


def daily_alert_counts(enriched_alerts: DataFrame) -> DataFrame:
    """Count all alerts, those with a status and those escalated, per segment, severity and date."""
    return enriched_alerts.groupBy(
        "client_segment", "alert_severity", "alert_date"
    ).agg(
        count("*").alias("alerts"),
        count("is_escalated").alias("with_status"),
        count_if("is_escalated").alias("escalated"),
    )


def escalation_rate_by_severity(counts: DataFrame) -> DataFrame:
    """Compute escalation rate per severity from ``daily_alert_counts``, ignoring null statuses."""
    rate = safe_divide(F.sum("escalated"), F.sum("with_status"))
    return counts.groupBy("alert_severity").agg(
        rate.alias("escalation_rate_by_severity")
    )


def rolling_alerts_by_segment(counts: DataFrame, days: int = 30) -> DataFrame:
    """Compute each segment's rolling alert count from ``daily_alert_counts``.

    The window includes the current row's date and has one row per day, so its size is bounded by
    the date range. Alerts with a null date are counted as a separate group.
    """
    window = Window.partitionBy("client_segment").orderBy(unix_date("alert_date"))
    rolling_count = F.sum("alerts").over(window.rangeBetween(1 - days, 0))
    daily_counts = counts.groupBy("client_segment", "alert_date").agg(
        F.sum("alerts").alias("alerts")
    )
    return daily_counts.withColumn(
        f"rolling_{days}d_alerts_by_segment", rolling_count
    ).drop("alerts")


def compliance_dashboard(
    alerts: DataFrame, customers: DataFrame, run_date: date
) -> DataFrame:
    """Enrich staged alerts and add the escalation rate by severity and 30-day count by segment.

    Windowing over individual alerts would put each of the four severities or segments into a single
    task. Instead, both metrics are computed from daily counts, sized separately and joined back.
    The enriched alerts are checkpointed so that the customer join runs only once.
    """
    enriched = checkpoint(enrich_alerts(alerts, customers, run_date)).rows
    counts = daily_alert_counts(enriched)
    lookups = {
        "severity": escalation_rate_by_severity(counts),
        "segment": rolling_alerts_by_segment(counts),
    }
    filters = {name: col("lookup") == name for name in lookups}
    sizes = {name: sum_if(filters[name], row_size(df)) for name, df in lookups.items()}
    checkpointed = checkpoint(union_with_label("lookup", lookups), **sizes)
    for name, df in lookups.items():
        metrics = checkpointed.rows.filter(filters[name]).select(*df.columns)
        size = checkpointed.measured[name]
        join_keys = df.columns[:-1]
        enriched = lookup_join(
            enriched, metrics, join_keys, nulls_match=True, lookup_size=size
        )
    return enriched
