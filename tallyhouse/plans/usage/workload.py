"""Workload analysis: statement volume, execution time and cost attribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from tallyhouse.functions.numbers import (
    CREDIT_TOTAL,
    zero_if_null,
    scalar_aggregate,
    percent,
    safe_divide,
    total,
)
from tallyhouse.functions.periods import truncate_to_hour, seconds_between, time_bucket
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import descending_with_tiebreakers, top_rows
from tallyhouse.operators.sizing import checkpoint
from tallyhouse.plans.usage.credits import credits_used

BYTES_PER_MB = 1024 * 1024


def mean_seconds() -> Column:
    """Return an aggregate expression for mean execution time in seconds."""
    return avg("execution_ms") / 1000


def cloud_credits() -> Column:
    """Return an aggregate expression that sums the credits billed directly to statements."""
    return total("cloud_credits", CREDIT_TOTAL)


def efficiency(metering: DataFrame, statements: DataFrame) -> DataFrame:
    """Return credits per statement and mean execution time for each metered warehouse.

    Both logs are aggregated before the join; joining first would count credits once per statement.
    """
    credit_totals = metering.groupBy("warehouse_name").agg(
        credits_used().alias("total_credits")
    )
    query_stats = statements.groupBy("warehouse_name").agg(
        count("*").alias("queries"), mean_seconds().alias("avg_query_seconds")
    )
    return credit_totals.join(query_stats, "warehouse_name", "left").select(
        "warehouse_name",
        "total_credits",
        zero_if_null("queries").alias("total_queries"),
        safe_divide("total_credits", "queries").alias("credits_per_query"),
        "avg_query_seconds",
    )


def busiest_users(statements: DataFrame, limit: int) -> DataFrame:
    """Return usage metrics for the top ``limit`` users by statement count."""
    user_stats = statements.groupBy("user_name").agg(
        count("*").alias("total_queries"),
        cloud_credits().alias("cloud_credits"),
        mean_seconds().alias("avg_execution_seconds"),
    )
    return top_rows(
        user_stats, descending_with_tiebreakers("total_queries", "user_name"), limit
    ).select(
        "position",
        "user_name",
        "total_queries",
        percent("total_queries", scalar_aggregate(statements, count("*"))).alias(
            "pct_of_queries"
        ),
        "cloud_credits",
        "avg_execution_seconds",
    )


def top_statement_types(statements: DataFrame, limit: int) -> DataFrame:
    """Return usage metrics for the ``limit`` most frequent statement types."""
    type_stats = statements.groupBy("query_type").agg(
        count("*").alias("query_count"),
        mean_seconds().alias("avg_execution_seconds"),
        (avg("bytes_scanned") / BYTES_PER_MB).alias("avg_mb_scanned"),
        cloud_credits().alias("cloud_credits"),
    )
    return top_rows(
        type_stats, descending_with_tiebreakers("query_count", "query_type"), limit
    )


def attribute_credits(metering: DataFrame, statements: DataFrame) -> DataFrame:
    """Allocate each warehouse hour's credits to users in proportion to their execution time.

    An extra row, with ``is_idle`` true, holds the credits for hours in which no statements ran.
    """
    keys = ["warehouse_name", "hour"]
    metering, statements = (
        df.withColumn("hour", truncate_to_hour("start_time"))
        for df in (metering, statements)
    )
    executed = statements.filter(
        (col("execution_ms") > 0) & isnotnull("warehouse_name")
    )
    hourly_runtime = executed.groupBy(*keys).agg(F.sum("execution_ms").alias("slot_ms"))
    hourly_credits = metering.groupBy(*keys).agg(credits_used().alias("credits"))
    hourly_usage = checkpoint(hourly_credits.join(hourly_runtime, keys, "left"))

    rates = hourly_usage.rows.select(
        *keys, safe_divide("credits", "slot_ms").alias("price")
    ).dropna()
    query_credits = col("execution_ms") * col("price")
    user_credits = (
        lookup_join(executed, rates, keys, "inner", lookup_size=hourly_usage.size)
        .groupBy(lit(False).alias("is_idle"), "user_name")
        .agg(
            count("*").alias("query_count"),
            F.sum(query_credits).alias("attributed_credits"),
        )
    )
    idle_credits = hourly_usage.rows.filter(isnull("slot_ms")).agg(
        lit(True).alias("is_idle"),
        lit(0).alias("query_count"),
        total("credits", "double").alias("attributed_credits"),
    )
    return user_credits.unionByName(idle_credits, allowMissingColumns=True)


def busy_periods(statements: DataFrame, suspend_seconds: int) -> DataFrame:
    """Sessionise each warehouse's statements into periods during which it would not auto-suspend.

    Statements that start in the same ``suspend_seconds`` bucket always share a period, so they are
    pre-aggregated before the shuffle. The window sees one row per bucket, regardless of volume.
    """
    duration = greatest("execution_ms", lit(0)) * expr("INTERVAL '0.001' SECOND")
    buckets = (
        statements.filter(isnotnull("warehouse_name"))
        .groupBy(
            "warehouse_name", time_bucket("start_time", suspend_seconds).alias("slot")
        )
        .agg(
            F.min("start_time").alias("start"),
            F.max(col("start_time") + duration).alias("end"),
            count("*").alias("queries"),
        )
    )
    window = Window.partitionBy("warehouse_name").orderBy("slot")
    previous_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_period = col("gap") > suspend_seconds
    return (
        buckets.withColumn("gap", seconds_between(previous_end, col("start")))
        .withColumn("period", count_if(is_new_period).over(window))
        .groupBy("warehouse_name", "period")
        .agg(
            F.min("start").alias("period_start"),
            F.max("end").alias("period_end"),
            F.sum("queries").alias("query_count"),
            F.max(when(is_new_period, col("gap").cast("double"))).alias(
                "idle_seconds_before"
            ),
        )
        .drop("period")
    )


def compare_suspend_delays(statements: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Estimate each warehouse's uptime and resume count under each auto-suspend delay.

    Busy periods are computed once, using the shortest delay. Uptime is the busy time, plus each
    idle gap capped at the delay, plus one full delay after the last period.
    """
    delay = col("suspend_seconds")
    gap = col("idle_seconds_before")
    busy_seconds = seconds_between(col("period_start"), col("period_end")).cast(
        "double"
    )
    # The first period's gap is null, so ``least`` returns the full delay that follows the last one.
    uptime = F.sum(busy_seconds + least(gap, delay))
    baseline_uptime = F.sum(busy_seconds + least(gap, lit(max(delays))))
    return (
        busy_periods(statements, min(delays))
        .withColumn("suspend_seconds", explode(lit(sorted(set(delays)))))
        .groupBy("warehouse_name", "suspend_seconds")
        .agg(
            count_if(gap.isNull() | (gap > delay)).alias("resume_count"),
            (uptime / 3600).alias("running_hours"),
            percent(baseline_uptime - uptime, baseline_uptime).alias("saving_pct"),
        )
    )


def repeated_selects(statements: DataFrame, ttl_seconds: int) -> DataFrame:
    """Count the runs of each SELECT text that start within the cache TTL of its previous run.

    Within a ``ttl_seconds`` bucket every run but the first is a repeat, so the window needs only
    each bucket's first and last run. The SHA-256 of the full text is shuffled in place of the text.
    """
    selects = statements.filter(
        (col("query_type") == "SELECT") & (col("query_text") != "")
    )
    run = struct("start_time", "query_id", zero_if_null("execution_ms").alias("ms"))
    buckets = selects.groupBy(
        unhex(sha2("query_text", 256)).alias("text"),
        time_bucket("start_time", ttl_seconds).alias("slot"),
    ).agg(
        F.min(run).alias("first"),
        F.max("start_time").alias("last_start"),
        count("*").alias("runs"),
        total("execution_ms").alias("ms"),
    )
    previous_start = lag("last_start").over(Window.partitionBy("text").orderBy("slot"))
    is_cache_hit = (
        seconds_between(previous_start, col("first.start_time")) <= ttl_seconds
    )
    return (
        buckets.withColumn("misses", when(is_cache_hit, 0).otherwise(1))
        .groupBy("text")
        .agg(
            min_by("first.query_id", "slot").alias("first_query_id"),
            F.sum("runs").alias("run_count"),
            F.sum(col("runs") - col("misses")).alias("repeat_count"),
            F.sum(col("ms") - col("misses") * col("first.ms")).alias("repeat_ms"),
        )
        .filter(col("repeat_count") > 0)
        .drop("text")
    )
