"""Entry points for cost, workload and guardrail analysis.

Jobs with a ``run_date`` cover the ``days`` days ending on that date. The others read the full log.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import BUDGET_WARNING_PCT, MONTHLY_BUDGET, RUN_DATE
from tallyhouse.functions.periods import Period
from tallyhouse.plans.usage import credits, guardrails, tuning, workload
from tallyhouse.sources.readers import read_period, read_source, read_sources


def usage_summary(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    days: int = 30,
    savings: Sequence[float] = (0.2, 0.3),
) -> DataFrame:
    """Summarise credit usage and project monthly cost before and after savings."""
    period = Period(run_date, days)
    services = read_period(spark, source, "service_metering", period)
    warehouses = read_period(spark, source, "warehouse_metering", period)
    return credits.summarise_credit_usage(services, warehouses, period, savings)


def credits_by_service(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE, days: int = 30
) -> DataFrame:
    """Break down credits by service and service family."""
    services = read_period(spark, source, "service_metering", Period(run_date, days))
    return credits.summarise_by_service(services)


def credits_by_warehouse(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE, days: int = 30
) -> DataFrame:
    """Report credits, percentage of total and active days per warehouse."""
    metering = read_period(spark, source, "warehouse_metering", Period(run_date, days))
    return credits.summarise_by_warehouse(metering)


def daily_credit_trend(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE, days: int = 30
) -> DataFrame:
    """Report warehouse credits per active day and rank the days by usage."""
    metering = read_period(spark, source, "warehouse_metering", Period(run_date, days))
    return credits.daily_trend(metering)


def warehouse_credit_forecast(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    days: int = 30,
    horizon_days: int = 30,
) -> DataFrame:
    """Forecast each warehouse's credit usage from its recent trend."""
    period = Period(run_date, days)
    metering = read_period(spark, source, "warehouse_metering", period)
    return credits.forecast_credits(metering, period, horizon_days)


def budget_breaches(
    spark: SparkSession,
    source: str,
    *,
    budget: int = MONTHLY_BUDGET,
    levels: Sequence[int] = (BUDGET_WARNING_PCT, 100),
) -> DataFrame:
    """Find the first day of each month on which a warehouse reached 80% and 100% of its budget."""
    return credits.budget_breaches(
        read_source(spark, source, "warehouse_metering"), budget, levels
    )


def warehouse_efficiency(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE, days: int = 30
) -> DataFrame:
    """Compare warehouses by credits per statement and mean execution time."""
    period = Period(run_date, days)
    metering = read_period(spark, source, "warehouse_metering", period)
    return workload.efficiency(
        metering, read_period(spark, source, "query_history", period)
    )


def top_users(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    days: int = 30,
    top: int = 10,
) -> DataFrame:
    """Report the top users by statement count, with their credits and mean execution time."""
    statements = read_period(spark, source, "query_history", Period(run_date, days))
    return workload.busiest_users(statements, top)


def query_type_profile(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    days: int = 30,
    top: int = 10,
) -> DataFrame:
    """Profile the most frequent statement types by execution time, data scanned and credits."""
    statements = read_period(spark, source, "query_history", Period(run_date, days))
    return workload.top_statement_types(statements, top)


def user_cost_attribution(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE, days: int = 30
) -> DataFrame:
    """Attribute warehouse credits to users by execution time, and report idle credits separately."""
    period = Period(run_date, days)
    metering = read_period(spark, source, "warehouse_metering", period)
    return workload.attribute_credits(
        metering, read_period(spark, source, "query_history", period)
    )


def warehouse_busy_periods(
    spark: SparkSession, source: str, *, suspend_seconds: int = 60
) -> DataFrame:
    """Find each warehouse's busy periods and the idle gaps that would trigger auto-suspend."""
    return workload.busy_periods(
        read_source(spark, source, "query_history"), suspend_seconds
    )


def auto_suspend_savings(
    spark: SparkSession, source: str, *, delays: Sequence[int] = (60, 300, 600)
) -> DataFrame:
    """Estimate the uptime each warehouse would save with a shorter auto-suspend delay."""
    return workload.compare_suspend_delays(
        read_source(spark, source, "query_history"), delays
    )


def result_cache_candidates(
    spark: SparkSession, source: str, *, cache_seconds: int = 600
) -> DataFrame:
    """Find SELECT statements rerun within the cache TTL, and the time that caching could save."""
    return workload.repeated_selects(
        read_source(spark, source, "query_history"), cache_seconds
    )


def statement_hotspots(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE, days: int = 30
) -> DataFrame:
    """Sum execution time across statements that differ only in literals, to guide tuning."""
    return tuning.find_hotspots(
        read_period(spark, source, "query_history", Period(run_date, days))
    )


def warehouse_concurrency(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE, days: int = 30
) -> DataFrame:
    """Report hourly statement concurrency and credits per warehouse."""
    logs = read_sources(spark, source, "query_history", "warehouse_metering")
    return tuning.hourly_concurrency(*logs, Period(run_date, days))


def pii_scan(spark: SparkSession, source: str) -> DataFrame:
    """Find statements containing social security numbers, e-mail addresses or account numbers."""
    statements = read_source(spark, source, "query_history")
    return guardrails.find_personal_data(
        statements, ["query_id", "user_name"], ["query_text"]
    )


def destructive_statements(spark: SparkSession, source: str) -> DataFrame:
    """Find DROP, TRUNCATE and DELETE commands in the query history."""
    return guardrails.find_destructive_commands(
        read_source(spark, source, "query_history")
    )
