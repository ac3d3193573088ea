"""Statistics for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    log1p,
    map_from_arrays,
    percentile_approx,
    signum,
    sqrt,
    stddev,
    struct,
    var_pop,
    when,
)

from tallyhouse.functions.numbers import scalar_aggregate, safe_divide, total
from tallyhouse.operators.ordering import running_total
from tallyhouse.operators.sizing import checkpoint

# Bins have a relative width of 0.1%, so 200,000 bins cover the range of every decimal type.
_BINS_PER_LOG_UNIT = 1_000


def _log_bin(value: Column) -> Column:
    number = value.cast("double")
    return floor(signum(number) * log1p(F.abs(number)) * _BINS_PER_LOG_UNIT)


def contains_median(
    preceding_count: Column, bin_count: Column, total_count: Column
) -> Column:
    """Return whether a bin preceded by ``preceding_count`` smaller values spans a median rank."""
    return (2 * preceding_count <= total_count) & (
        2 * (preceding_count + bin_count) >= total_count
    )


def numeric_stats(df: DataFrame, column: str) -> DataFrame:
    """Compute a column's count, min, max, mean, exact median and sample standard deviation.

    Spark's ``median`` collects every distinct value in one task. To avoid that, the first pass
    builds a bounded-size histogram, which yields the other statistics and locates the median bins.
    The second pass ranks only the values in those bins.
    """
    value, count = col("value"), col("count")
    values = df.select(col(column).alias("value")).filter(value.isNotNull())
    histogram = values.groupBy(_log_bin(value).alias("bin")).agg(
        F.count("*").alias("count"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum(value).alias("sum"),
        var_pop(value).alias("variance"),
    )
    running_window = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins = histogram.select(
        "*",
        (F.sum(count).over(running_window) - count).alias("before"),
        F.sum(count).over(full_window).alias("all"),
        safe_divide(
            F.sum("sum").over(full_window), F.sum(count).over(full_window)
        ).alias("mean"),
    )
    squared_deviations = count * (
        col("variance") + (safe_divide("sum", count) - col("mean")) ** 2
    )
    is_median_bin = contains_median(col("before"), count, col("all"))
    summary = checkpoint(
        bins.agg(
            total(count).alias("value_count"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            F.max("mean").alias("mean_value"),
            sqrt(safe_divide(F.sum(squared_deviations), total(count) - 1)).alias(
                "stddev_value"
            ),
            F.min(when(is_median_bin, col("low"))).alias("low"),
            F.max(when(is_median_bin, col("high"))).alias("high"),
            F.min(when(is_median_bin, col("before"))).alias("before"),
        )
    ).rows

    stats = summary.first()
    candidates = (
        values.filter(value.between(stats.low, stats.high)).groupBy(value).count()
    )
    ranked = running_total(candidates, [value.asc()], count, "through")
    preceding_count = lit(stats.before) + col("through") - count
    median_rows = ranked.filter(
        contains_median(preceding_count, count, lit(stats.value_count))
    )
    median = scalar_aggregate(median_rows, (F.min(value) + F.max(value)) / 2).alias(
        "median_value"
    )
    return summary.select(
        "value_count", "min_value", "max_value", "mean_value", median, "stddev_value"
    )


def sigma_outliers(df: DataFrame, column: str, z_threshold: float = 3) -> DataFrame:
    """Add ``z_score`` and return the rows whose absolute z-score exceeds ``z_threshold``."""
    value = col(column).cast("double")
    stats = scalar_aggregate(
        df, struct(avg(value).alias("mean"), stddev(value).alias("spread"))
    )
    scored = df.withColumn(
        "z_score", safe_divide(value - stats["mean"], stats["spread"])
    )
    return scored.filter(F.abs("z_score") > z_threshold)


def approximate_quantiles(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    percentiles: Sequence[int],
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles in one pass, as ``(*group_cols, percentile, value_count, value)``.

    Each estimate is a value from its group, with rank error at most ``relative_error`` times the
    group size.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(column, probabilities, round(1 / relative_error))
    grouped = df.filter(isnotnull(column)).groupBy(*group_cols)
    aggregated = grouped.agg(
        F.count("*").alias("value_count"), estimates.alias("estimates")
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    exploded = aggregated.select(
        "*", explode(percentile_map).alias("percentile", "value")
    )
    return exploded.select(*group_cols, "percentile", "value_count", "value")
