"""Performance tuning analysis: expensive statement patterns and warehouse concurrency."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    make_dt_interval,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

from tallyhouse.functions.numbers import safe_divide, total, sum_if
from tallyhouse.functions.periods import (
    Period,
    clock_time,
    truncate_to_hour,
    seconds_between,
)
from tallyhouse.functions.text import COMMENT_OR_QUOTE
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.usage.credits import credits_used

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND

# Longer than any period, but small enough to convert to microseconds without overflow.
_MAX_DURATION_MS = 2**50

# Applied in order: mask numbers, collapse whitespace, then collapse placeholder lists.
_NORMALISATION_RULES = (
    (r"(?<!\w)[0-9]++(?!\w)", "?"),
    (r"\s+", " "),
    (r"\?[?, ]*\?", "?"),
)


def statement_pattern(text_column: str) -> Column:
    """Normalise SQL text: uppercase, strip comments and replace each literal or list with ``?``."""

    def mask_token(token: Column) -> Column:
        is_comment = token.startswith("--") | token.startswith("/*")
        return when(is_comment, " ").when(token.startswith("'"), "?").otherwise(token)

    tokens = regexp_extract_all(
        text_column, lit(f"""{COMMENT_OR_QUOTE}|[^-/'"]+|."""), 0
    )
    masked_text = array_join(transform(tokens, mask_token), "")
    pattern = translate(masked_text, string.ascii_lowercase, string.ascii_uppercase)
    for regex, replacement in _NORMALISATION_RULES:
        pattern = regexp_replace(pattern, regex, replacement)
    return btrim(pattern, lit(" ;"))


def find_hotspots(statements: DataFrame) -> DataFrame:
    """Return run count, user count, execution time and slowest query per ``statement_pattern``."""
    execution_ms = col("execution_ms")
    # explode() blocks predicate pushdown, which would make Spark evaluate the pattern twice.
    with_pattern = statements.withColumn(
        "pattern", explode(array(statement_pattern("query_text")))
    )
    grouped = with_pattern.filter(col("pattern") != "").groupBy("pattern", "user_name")
    user_totals = grouped.agg(
        count("*").alias("runs"),
        count(execution_ms).alias("timed"),
        F.sum(execution_ms).alias("ms"),
        F.min(struct(execution_ms.isNull(), -execution_ms, "query_id")).alias(
            "slowest"
        ),
    )
    return user_totals.groupBy("pattern").agg(
        F.sum("runs").alias("query_count"),
        count("user_name").alias("user_count"),
        (total("ms") / 1000).alias("total_seconds"),
        (safe_divide(F.sum("ms"), F.sum("timed")) / 1000).alias("mean_seconds"),
        F.min("slowest")["query_id"].alias("slowest_query_id"),
    )


def _concurrency_deltas(statements: DataFrame, period: Period) -> DataFrame:
    """Split statements at hour boundaries; return starts and net concurrency change per instant.

    ``hour`` and ``instant`` are offsets from the period start, in hours and microseconds.
    """
    offset_seconds = seconds_between(clock_time(period.first_day), col("start_time"))
    start = (offset_seconds * _MICROS_PER_SECOND).cast("bigint")
    end = start + least("execution_ms", lit(_MAX_DURATION_MS)) * 1000
    intervals = statements.filter(
        isnotnull("warehouse_name") & (col("execution_ms") > 0)
    ).select(
        "warehouse_name",
        greatest(start, lit(0)).alias("start"),
        least(end, lit(period.days * 24 * _MICROS_PER_HOUR)).alias("stop"),
    )
    hours = expr(
        f"sequence(start div {_MICROS_PER_HOUR}, (stop - 1) div {_MICROS_PER_HOUR})"
    )
    hourly_intervals = intervals.filter(col("start") < col("stop")).withColumn(
        "hour", explode(hours)
    )
    hour_start = col("hour") * _MICROS_PER_HOUR
    endpoints = posexplode(
        array(
            greatest("start", hour_start), least("stop", hour_start + _MICROS_PER_HOUR)
        )
    )
    events = hourly_intervals.select(
        "warehouse_name", "hour", endpoints.alias("is_end", "instant")
    )
    return events.groupBy("warehouse_name", "hour", "instant").agg(
        F.sum(1 - col("is_end")).alias("starts"),
        F.sum(1 - 2 * col("is_end")).alias("change"),
    )


def hourly_concurrency(
    statements: DataFrame, metering: DataFrame, period: Period
) -> DataFrame:
    """Return credits, statement count, peak and mean concurrency, and busy time per warehouse hour.

    The sweep-line window is partitioned by warehouse and hour, so even the busiest warehouse is
    spread over hundreds of tasks.
    """
    window = Window.partitionBy("warehouse_name", "hour").orderBy("instant")
    concurrency = col("running")
    duration = col("lasts")
    timeline = _concurrency_deltas(statements, period).withColumns(
        {
            "running": F.sum("change").over(window),
            "lasts": lead("instant").over(window) - col("instant"),
        }
    )
    hourly_load = timeline.groupBy("warehouse_name", "hour").agg(
        F.sum("starts").alias("queries"),
        F.max(concurrency).alias("peak"),
        F.sum(concurrency * duration).alias("work"),
        sum_if(concurrency > 0, duration).alias("busy"),
    )
    hour_start = clock_time(period.first_day) + make_dt_interval(
        hours=col("hour").cast("int")
    )
    period_metering = period.select(metering).select(
        "warehouse_name",
        truncate_to_hour("start_time").alias("hour_start"),
        "credits_used",
    )
    return (
        union_all([hourly_load.withColumn("hour_start", hour_start), period_metering])
        .groupBy("warehouse_name", "hour_start")
        .agg(
            credits_used().alias("credits"),
            total("queries").alias("query_count"),
            total("peak").alias("peak_running"),
            (total("work") / _MICROS_PER_HOUR).alias("avg_running"),
            (total("busy") / _MICROS_PER_SECOND).alias("busy_seconds"),
        )
    )
