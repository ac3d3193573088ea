"""Entry points for staging sources, building marts and running incremental updates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.domain import RUN_DATE
from tallyhouse.functions.keys import fast_key
from tallyhouse.functions.numbers import MONEY_TOTAL, total
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.profiling import control_totals
from tallyhouse.plans.warehouse import (
    compliance,
    customer_risk,
    incremental,
    marts,
    staging,
)
from tallyhouse.plans.warehouse.daily_summary import DAILY_COLUMNS
from tallyhouse.plans.warehouse.marts import (
    ALERT_MART,
    DAILY_MART,
    RISK_MART,
    stored_mart,
)
from tallyhouse.sources.folders import resolve_target
from tallyhouse.sources.loads import pending_runs
from tallyhouse.sources.readers import read_bank_sources, read_source, read_sources
from tallyhouse.sources.tables import Layout, StoredTable, publish_view

# The column summed for each model's control total in the build manifest.
CONTROL_COLUMNS = {
    "stg_customers": "total_assets_under_management",
    "stg_transactions": "transaction_amount",
    "stg_compliance_alerts": "is_orphan_customer",
    DAILY_MART: "net_flow",
    ALERT_MART: "rolling_30d_alerts_by_segment",
    RISK_MART: "total_transaction_amount",
}

# A new incremental table is backfilled in three runs: older history, last month and this month.
_THIS_MONTH = RUN_DATE.replace(day=1)
CATCH_UP_CUTOFFS = ((_THIS_MONTH - timedelta(days=1)).replace(day=1), _THIS_MONTH)


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    """Publish the customer staging view, with surrogate keys and trimmed strings."""
    raw_df = read_source(spark, source, "bank_customers")
    return publish_view(staging.stage_customers(raw_df), "stg_customers")


def stg_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Publish the transaction staging view, with negative amounts flagged."""
    raw_df = read_source(spark, source, "bank_transactions")
    return publish_view(staging.stage_transactions(raw_df), "stg_transactions")


def stg_compliance_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Publish the alert staging view, with orphan customer ids flagged."""
    alerts, customers = read_sources(
        spark, source, "compliance_alerts", "bank_customers"
    )
    return publish_view(
        staging.stage_alerts(alerts, customers), "stg_compliance_alerts"
    )


def fast_surrogate_key(spark: SparkSession, source: str) -> DataFrame:
    """Hash each transaction natural key to a 64-bit surrogate key, cheaper than the string key."""
    grouped = read_source(spark, source, "bank_transactions").groupBy(
        *staging.TRANSACTION_KEY
    )
    counts_df = grouped.agg(count("*").alias("row_count"))
    return counts_df.withColumn("fast_key", fast_key(*staging.TRANSACTION_KEY))


def alerts_enriched(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Enrich alerts with customer attributes and alert age, without writing a table."""
    alerts, customers = read_sources(
        spark, source, "compliance_alerts", "bank_customers"
    )
    staged_dfs = staging.clean_alerts(alerts), staging.stage_customers(customers)
    return compliance.enrich_alerts(*staged_dfs, run_date)


def customer_transaction_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate transactions by customer id, including ids missing from the customer table."""
    raw_df = read_source(spark, source, "bank_transactions")
    return customer_risk.summarise_transactions(staging.stage_transactions(raw_df))


def customer_alert_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count each customer's alerts by severity and outcome, excluding orphan customer ids."""
    alerts, customers = read_sources(
        spark, source, "compliance_alerts", "bank_customers"
    )
    summary = customer_risk.summarise_alerts(staging.clean_alerts(alerts))
    return customer_risk.exclude_orphans(summary, customers)


def mart_daily_transaction_summary(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the mart of daily volume and cash flow per business line and city."""
    mart_df = marts.daily_mart(read_source(spark, source, "bank_transactions"))
    return stored_mart(spark, target, DAILY_MART).replace(mart_df)


def mart_compliance_dashboard(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
    cluster_by: Sequence[str] = (),
    lookup_by: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the mart of alerts with their age, escalation rate and rolling 30-day count.

    Use ``cluster_by`` and ``lookup_by`` to speed up frequent date filters and id lookups, at the
    cost of a slower build.
    """
    customers, alerts = read_sources(
        spark, source, "bank_customers", "compliance_alerts"
    )
    mart_df = marts.alert_mart(customers, alerts, run_date)
    layout = Layout(cluster_by=cluster_by, lookup_by=lookup_by)
    return StoredTable(spark, target, ALERT_MART, layout).replace(mart_df)


def mart_customer_risk_profile(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the mart of each customer's activity, alerts and risk category."""
    mart_df = marts.risk_mart(*read_bank_sources(spark, source).values())
    return stored_mart(spark, target, RISK_MART).replace(mart_df)


def warehouse_build(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
    database: str | None = None,
) -> DataFrame:
    """Publish staging views, rebuild marts, and return a manifest of counts and control totals.

    All source schemas are validated before any write. Each mart is replaced atomically, so an
    interrupted build is safe to rerun. If ``database`` is set, the marts are also registered in
    that catalog database so that other sessions can query them by name.
    """
    target = resolve_target(spark, target)
    source_dfs = read_bank_sources(spark, source).values()
    staged_dfs = staging.stage_all(*source_dfs)
    mart_dfs = marts.build_marts(*source_dfs, run_date, target)
    manifest = {}
    for materialization, models in (("view", staged_dfs), ("table", mart_dfs)):
        for name, df in models.items():
            totals = control_totals(publish_view(df, name), CONTROL_COLUMNS[name])
            manifest[name] = totals.select(
                lit(materialization).alias("materialized"), "*"
            )
    if database:
        for name in mart_dfs:
            stored_mart(spark, target, name).register(database)
    return union_with_label("model", manifest)


def incremental_transaction_append(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    cutoffs: Sequence[date] = CATCH_UP_CUTOFFS,
    lookback_days: int = 0,
) -> DataFrame:
    """Append transactions after the table's max date, and return totals by run and date.

    This is the cheapest load strategy, but it skips late-arriving rows that fall outside
    ``lookback_days``. Use ``load_lateness_profile`` to see how many rows are missed.
    """
    table = StoredTable(spark, target, "transactions_by_date")
    for run in pending_runs(table, source, "bank_transactions", cutoffs):
        incremental.append_transactions(table, run, lookback_days)
    grouped = table.read().groupBy("run_number", "transaction_date")
    total_amount = total("transaction_amount", MONEY_TOTAL)
    return grouped.agg(
        count("*").alias("row_count"), total_amount.alias("total_amount")
    )


def incremental_daily_summary(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    cutoffs: Sequence[date] = CATCH_UP_CUTOFFS,
) -> DataFrame:
    """Merge newly loaded transactions into the daily mart. The result matches a full rebuild."""
    table = incremental.daily_summary_table(spark, target, "incremental_daily_summary")
    for run in pending_runs(table, source, "bank_transactions", cutoffs):
        incremental.update_daily_summary(table, run)
    return table.read().select(*DAILY_COLUMNS, "last_run")


def alert_status_upsert(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    cutoffs: Sequence[date] = CATCH_UP_CUTOFFS,
) -> DataFrame:
    """Upsert newly loaded alerts and status changes, keeping one current row per alert."""
    table = incremental.alert_status_table(spark, target)
    for run in pending_runs(table, source, "compliance_alerts", cutoffs):
        incremental.upsert_alerts(table, run.rows, run.progress)
    return table.read()
