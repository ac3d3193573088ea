"""Credit usage by service, warehouse and day.

Inputs are metering rows, already filtered to the reporting period. Corrections are negative rows
and are included in totals; only rows with positive credits count as activity.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    rank,
    sequence,
    struct,
    substring_index,
)

from tallyhouse.functions.numbers import (
    CREDIT_TOTAL,
    scalar_aggregate,
    percent,
    safe_divide,
    total,
)
from tallyhouse.functions.periods import Period, to_day, truncate_to_month
from tallyhouse.operators.frames import union_all

DAYS_PER_MONTH = 30


def credits_used() -> Column:
    """Return an aggregate expression that sums metered credits."""
    return total("credits_used", CREDIT_TOTAL)


def daily_warehouse_credits(metering: DataFrame) -> DataFrame:
    """Sum credits per warehouse and ``usage_date``, and add an ``active`` flag."""
    grouped = metering.groupBy(
        "warehouse_name", to_day("start_time").alias("usage_date")
    )
    is_active = count_if(col("credits_used") > 0) > 0
    return grouped.agg(credits_used().alias("credits_used"), is_active.alias("active"))


def summarise_activity(metering: DataFrame) -> DataFrame:
    """Count the distinct active days and active warehouses."""
    return metering.filter(col("credits_used") > 0).agg(
        count_distinct(to_day("start_time")).cast("int").alias("active_days"),
        count_distinct("warehouse_name").alias("active_warehouses"),
    )


def summarise_credit_usage(
    services: DataFrame,
    warehouses: DataFrame,
    period: Period,
    savings_rates: Sequence[float],
) -> DataFrame:
    """Return summary metrics for the period and projected monthly cost before and after savings."""
    service_totals = services.groupBy("service_type").agg(
        credits_used().alias("credits_used")
    )
    sort_key = struct((-col("credits_used")).alias("negated"), "service_type")
    spend = service_totals.agg(
        credits_used().alias("spent"), F.min(sort_key).alias("top")
    )

    total_credits = F.max("spent")
    top_service = F.max("top")
    active_days = F.max("active_days")
    projected_credits = total_credits.cast("double") / period.days * DAYS_PER_MONTH
    return union_all([spend, summarise_activity(warehouses)]).agg(
        total_credits.alias("total_credits"),
        active_days.alias("active_days"),
        (period.days - active_days).alias("idle_days"),
        F.max("active_warehouses").alias("active_warehouses"),
        top_service["service_type"].alias("top_service"),
        percent(-top_service["negated"], total_credits).alias("top_service_pct"),
        projected_credits.alias("projected_credits"),
        (projected_credits * (1 - max(savings_rates))).alias("projected_low"),
        (projected_credits * (1 - min(savings_rates))).alias("projected_high"),
    )


def summarise_by_service(services: DataFrame) -> DataFrame:
    """Return credits per service, with the service's and its family's percentage of the total.

    The family is the part of ``service_type`` before the first underscore.
    """
    totals = services.groupBy("service_type").agg(credits_used().alias("credits"))
    with_family = totals.withColumn(
        "service_family", substring_index("service_type", "_", 1)
    )
    family_totals = with_family.groupBy("service_family").agg(
        F.sum("credits").alias("family_credits")
    )
    grand_total = scalar_aggregate(totals, F.sum("credits"))
    return with_family.join(family_totals, "service_family", "left").select(
        "service_type",
        "service_family",
        "credits",
        percent("credits", grand_total).alias("pct_of_total"),
        percent("family_credits", grand_total).alias("family_pct"),
    )


def summarise_by_warehouse(metering: DataFrame) -> DataFrame:
    """Return credits, percentage of total and active days per warehouse."""
    totals = (
        daily_warehouse_credits(metering)
        .groupBy("warehouse_name")
        .agg(credits_used().alias("total_credits"), count_if("active").alias("days"))
    )
    return totals.select(
        "warehouse_name",
        "total_credits",
        percent("total_credits", scalar_aggregate(metering, credits_used())).alias(
            "pct_of_total"
        ),
        col("days").cast("int").alias("days_used"),
        safe_divide("total_credits", "days").alias("credits_per_day"),
    )


def daily_trend(metering: DataFrame) -> DataFrame:
    """Return credits and active warehouse count per active day, ranked by credits descending."""
    daily_totals = (
        daily_warehouse_credits(metering)
        .groupBy("usage_date")
        .agg(
            credits_used().alias("daily_credits"),
            count_if("active").alias("active_warehouses"),
        )
        .filter(col("active_warehouses") > 0)
    )
    # The unpartitioned window is safe: it has one row per day, regardless of input volume.
    return daily_totals.withColumn(
        "peak_rank", rank().over(Window.orderBy(desc("daily_credits")))
    )


def budget_breaches(
    metering: DataFrame, budget: Decimal | int, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Find the first day of each month when a warehouse's spend reached each budget threshold."""
    month_to_date = Window.partitionBy("warehouse_name", "month").orderBy("usage_date")
    return (
        daily_warehouse_credits(metering)
        .withColumn("month", truncate_to_month("usage_date"))
        .withColumn(
            "running", F.sum("credits_used").over(month_to_date).cast(CREDIT_TOTAL)
        )
        .withColumn("level_pct", explode(lit(list(threshold_pcts))))
        .filter(col("running") * 100 >= col("level_pct") * lit(Decimal(budget)))
        .groupBy("warehouse_name", "month", "level_pct")
        .agg(
            F.min("usage_date").alias("breach_date"),
            min_by("running", "usage_date").alias("running_credits"),
        )
    )


def forecast_credits(
    metering: DataFrame, period: Period, horizon_days: int
) -> DataFrame:
    """Fit a linear trend to each warehouse's daily credits and sum it over the forecast horizon.

    Days are indexed from 1. Missing days count as zero and contribute nothing to either sum in the
    least-squares fit, so a single aggregation fits all warehouses.
    """
    day_index = datediff(to_day("start_time"), lit(period.first_day)) + 1
    sums = metering.groupBy("warehouse_name").agg(
        credits_used().alias("period_credits"),
        total(day_index * col("credits_used"), CREDIT_TOTAL).alias("weighted"),
    )
    days = period.days
    period_credits = col("period_credits")
    slope = safe_divide(
        2 * col("weighted") - (days + 1) * period_credits, lit(days * (days**2 - 1) / 6)
    )
    intercept = (
        period_credits.cast("double") / days - col("daily_slope") * (days + 1) / 2
    )
    forecast = aggregate(
        sequence(lit(days + 1), lit(days + horizon_days), lit(1)),
        lit(0.0),
        lambda acc, x: acc
        + greatest(col("intercept") + col("daily_slope") * x, lit(0.0)),
    )
    return (
        sums.withColumn("daily_slope", coalesce(slope, lit(0.0)))
        .withColumn("intercept", intercept)
        .withColumn("forecast_credits", forecast)
        .drop("weighted")
    )
