"""Incremental table updates that process only the data loaded since the last run."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    date_sub,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.domain import ESCALATED, NO_ACTION, SAR_FILED
from tallyhouse.functions.periods import date_partition, clock_time
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.merge import aggregate_strategy, merge_batch, upsert_strategy
from tallyhouse.plans.warehouse.daily_summary import (
    DAILY_GRAIN,
    daily_totals,
    with_average,
)
from tallyhouse.plans.warehouse.staging import clean_alerts, stage_transactions
from tallyhouse.sources.loads import Run
from tallyhouse.sources.tables import Layout, StoredTable

ALERT_IDENTITY = ("alert_id", "alert_date", "customer_id", "alert_type")

# Tie-breaker for versions of an alert with the same load timestamp, highest priority first.
STATUS_PRECEDENCE = (SAR_FILED, NO_ACTION, ESCALATED, "Under Review", "Open")


def _compute_count_and_max_date(df: DataFrame, date_column: str) -> list:
    return list(df.agg(count("*"), F.max(date_column).cast("string")).first())


def _get_stored_count_and_max_date(table: StoredTable, date_column: str) -> list:
    """Return the row count and max date from progress metadata, falling back to a table scan."""
    if not table.exists:
        return [0, None]
    return table.progress.get("extent") or _compute_count_and_max_date(
        table.read(), date_column
    )


def rows_after_latest_date(
    df: DataFrame, table: StoredTable, date_column: str, lookback_days: int = 0
) -> DataFrame:
    """Return the rows after the table's max date, or all rows if the table is missing or empty.

    ``lookback_days`` moves this high-water mark back to include late-arriving rows.
    """
    stored_count, max_date = _get_stored_count_and_max_date(table, date_column)
    if stored_count == 0:
        return df
    return df.filter(
        col(date_column) > date_sub(lit(max_date).cast("date"), lookback_days)
    )


def append_transactions(table: StoredTable, run: Run, lookback_days: int = 0) -> None:
    """Stage and append transactions dated after the table's max date minus ``lookback_days``."""

    def filter_recent(df: DataFrame) -> DataFrame:
        return rows_after_latest_date(df, table, "transaction_date", lookback_days)

    new_df = filter_recent(stage_transactions(run.rows))
    if lookback_days and run.everything is not None:
        existing_df = filter_recent(table.read()).drop("run_number")
        new_df = filter_recent(stage_transactions(run.everything)).exceptAll(
            existing_df
        )
    counts, max_dates = zip(
        _get_stored_count_and_max_date(table, "transaction_date"),
        _compute_count_and_max_date(new_df, "transaction_date"),
    )
    progress = {
        **run.progress,
        "extent": [sum(counts), max(filter(None, max_dates), default=None)],
    }
    table.append(new_df.withColumn("run_number", lit(run.number)), progress)


def daily_summary_table(
    spark: SparkSession, target: str | None, name: str
) -> StoredTable:
    """Open an incremental daily mart, partitioned by year because it has few rows per day."""
    layout = Layout(
        ["transaction_date"], slice_by=date_partition("transaction_date", "year")
    )
    return StoredTable(spark, target, name, layout)


def merge_daily_summary(
    table: StoredTable,
    transactions: DataFrame,
    run_number: int,
    progress: Mapping[str, object],
) -> None:
    """Merge new staged transactions into the daily mart, no matter how late they arrive.

    The mart stores the sum and count for each average, so earlier transactions are not reread.
    """
    batch_df = daily_totals(transactions).withColumn("last_run", lit(run_number))
    strategy = aggregate_strategy(DAILY_GRAIN, last_run=F.max("last_run"))
    merge_batch(table, batch_df, strategy, progress, derive=with_average)


def update_daily_summary(table: StoredTable, run: Run) -> None:
    """Apply an incremental run to the daily mart.

    If the run may contain previously processed rows, an additive merge could double count them.
    In that case, recompute the aggregates from the source and upsert the groups that changed.
    """
    if run.everything is None:
        merge_daily_summary(
            table, stage_transactions(run.rows), run.number, run.progress
        )
        return
    totals = daily_totals(stage_transactions(run.everything))
    compare_columns = totals.columns
    batch_df = totals.withColumn("last_run", lit(run.number))
    table.require_same_schema(with_average(batch_df))
    changed_df = join_on(
        batch_df,
        table.read().select(*compare_columns),
        compare_columns,
        "left_anti",
        null_safe=compare_columns,
    )
    merge_batch(
        table,
        changed_df,
        upsert_strategy(DAILY_GRAIN),
        run.progress,
        derive=with_average,
    )


def alert_status_table(spark: SparkSession, target: str | None) -> StoredTable:
    """Open the table that holds the current state of each alert."""
    cluster_by = ["alert_date", "alert_severity", "alert_id"]
    layout = Layout(cluster_by, slice_by=date_partition("alert_date", "month"))
    return StoredTable(spark, target, "alert_status", layout)


def get_latest_alert_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate alerts to their latest loaded version, breaking ties deterministically."""
    status_rank = array_position(lit(list(STATUS_PRECEDENCE)), col("alert_status"))
    sort_key = struct(
        (clock_time(datetime.min) - col("loaded_at")).alias("newest_first"),
        when(status_rank > 0, status_rank)
        .otherwise(len(STATUS_PRECEDENCE) + 1)
        .alias("precedence"),
        isnull("alert_status").alias("no_status"),
        "alert_status",
        isnull("alert_severity").alias("no_severity"),
        "alert_severity",
        "loaded_at",
    )
    latest_df = versions.groupBy(*ALERT_IDENTITY).agg(F.min(sort_key).alias("best"))
    return latest_df.select(
        *ALERT_IDENTITY, "best.alert_status", "best.alert_severity", "best.loaded_at"
    )


def upsert_alerts(
    table: StoredTable, raw_df: DataFrame, progress: Mapping[str, object] | None = None
) -> None:
    """Upsert new alerts and status changes. Idempotent and independent of batch order."""
    batch_df = get_latest_alert_versions(clean_alerts(raw_df, "loaded_at"))
    merge_batch(
        table,
        batch_df,
        lambda existing_df, new_df: get_latest_alert_versions(
            existing_df.unionByName(new_df)
        ),
        progress,
    )
