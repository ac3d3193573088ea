"""Feed freshness checks based on load timestamps rather than business dates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyhouse.functions.periods import clock_time, seconds_between


@dataclass(frozen=True)
class Feed:
    """A source table, its load timestamp column and its staleness thresholds in hours.

    Either threshold may be None. A feed without a load column is exempt from freshness checks.
    """

    table: str
    load_column: str | None = "loaded_at"
    warn_hours: float | None = 24
    error_hours: float | None = 48


BANK_FEEDS = (
    Feed("bank_customers", None),
    Feed("bank_transactions"),
    Feed("compliance_alerts"),
)


def check_feed_freshness(
    df: DataFrame, feed: Feed, check_times: Sequence[datetime]
) -> DataFrame:
    """Evaluate a feed's freshness as of each check time in a single pass, ignoring later loads."""
    is_exempt = feed.load_column is None
    load_ts = (lit(None) if is_exempt else col(feed.load_column)).cast("timestamp_ntz")
    checks = [
        struct(
            check_ts.alias("checked_at"),
            F.max(when(load_ts <= check_ts, load_ts)).alias("newest_load"),
        )
        for check_ts in map(clock_time, sorted(set(check_times)))
    ]
    input_df = df.limit(0) if is_exempt else df
    latest_loads = input_df.agg(array(*checks).alias("checks")).select(inline("checks"))
    age_hours = (
        seconds_between(col("newest_load"), col("checked_at")).cast("double") / 3600
    )
    status = (
        when(lit(is_exempt), "unchecked")
        .when(age_hours.isNull() | (age_hours > feed.error_hours), "error")
        .when(age_hours > feed.warn_hours, "warn")
        .otherwise("pass")
    )
    return latest_loads.withColumns({"age_hours": age_hours, "status": status})
