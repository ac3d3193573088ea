"""Date and timestamp helpers.

Source timestamps have no time zone. Several Spark functions convert them through the session time
zone, which shifts times that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    hour,
    lit,
    make_dt_interval,
    trunc,
)

from tallyhouse.domain import RUN_DATE


def clock_time(moment: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as the start of that day."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """A date range of ``days`` full days ending on ``last_day``, inclusive."""

    last_day: date = RUN_DATE
    days: int = 30

    def __post_init__(self):
        if self.days < 1:
            raise ValueError("A period has at least one day.")

    @property
    def first_day(self) -> date:
        """The start date of the period."""
        return self.last_day - timedelta(days=self.days - 1)

    def select(self, log_df: DataFrame) -> DataFrame:
        """Filter a usage log to rows whose ``start_time`` is within the period.

        Spark cannot push ``timestamp_ntz`` predicates down to Parquet. If the log has
        ``start_date`` (the date of ``start_time``), also filter on it to enable predicate pushdown
        or partition pruning.
        """
        if ("start_date", "date") in log_df.dtypes:
            log_df = log_df.filter(
                col("start_date").between(self.first_day, self.last_day)
            )
        start = clock_time(self.first_day)
        end = clock_time(self.last_day + timedelta(days=1))
        return log_df.filter((col("start_time") >= start) & (col("start_time") < end))


def to_day(column: str) -> Column:
    """Cast a timestamp to a date."""
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return trunc(to_day(column), "month")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return to_day(column).cast("timestamp_ntz") + make_dt_interval(hours=hour(column))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)")


def time_bucket(column: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    elapsed = (col(column) - clock_time(datetime.min)).cast("bigint")
    return call_function("div", elapsed, lit(bucket_seconds))


def date_partition(column: str, unit: str) -> Column:
    """Return a partition value: the date truncated to year, month or week, or ``undated``."""
    return coalesce(trunc(to_day(column), unit).cast("string"), lit("undated"))
