"""Change tracking for findings across health check runs."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.periods import Period, clock_time
from tallyhouse.operators.frames import union_with_label, union_all
from tallyhouse.operators.sizing import checkpoint
from tallyhouse.plans.access import grants
from tallyhouse.plans.health import audits
from tallyhouse.plans.quality.profiles import source_profile
from tallyhouse.sources.schemas import (
    ACCESS_SOURCES,
    BANK_SOURCES,
    STAMPED_SOURCES,
    USAGE_SOURCES,
)
from tallyhouse.sources.tables import Layout, StoredTable

AUDITED_SOURCES = (*BANK_SOURCES, "column_catalog", *USAGE_SOURCES, *ACCESS_SOURCES)


def sources_as_of(tables: Mapping[str, DataFrame], day: date) -> dict[str, DataFrame]:
    """Return the sources as of the end of ``day``. Sources without history are unchanged."""
    loaded_before_cutoff = col("loaded_at") < clock_time(day + timedelta(days=1))
    grant_tables = "grants_to_roles", "grants_to_users"
    return {
        **tables,
        **{name: tables[name].filter(loaded_before_cutoff) for name in STAMPED_SOURCES},
        **{name: grants.as_of(tables[name], day) for name in grant_tables},
        "account_roles": tables["account_roles"].filter(col("created_on") <= day),
    }


def check(tables: Mapping[str, DataFrame], day: date) -> DataFrame:
    """Run the three audits on ``AUDITED_SOURCES`` and set each finding's ``run_date`` to ``day``."""
    profile = checkpoint(
        source_profile({name: tables[name] for name in BANK_SOURCES}, day)
    ).rows
    usage_logs, access_tables = (
        [tables[name] for name in names] for names in (USAGE_SOURCES, ACCESS_SOURCES)
    )
    findings_by_audit = {
        "data_quality": audits.quality_findings(profile, tables["column_catalog"]),
        "cost": audits.cost_findings(*usage_logs, Period(day), audits.CostLimits()),
        "access": audits.access_findings(*access_tables),
    }
    return union_with_label("audit", findings_by_audit).withColumn("run_date", lit(day))


def history_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the finding history table. Each run date is a partition that is replaced atomically."""
    layout = Layout(slice_by=col("run_date").cast("string"))
    return StoredTable(spark, target, "finding_history", layout)


def diff_findings(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two health checks and classify each finding as ``new``, ``resolved`` or ``open``."""
    snapshots = {"previous_metric": previous, "current_metric": current}
    combined = union_all(
        df.withColumnRenamed("metric", name) for name, df in snapshots.items()
    )
    previous_metric, current_metric = (F.max(name).alias(name) for name in snapshots)
    status = (
        when(previous_metric.isNull(), "new")
        .when(current_metric.isNull(), "resolved")
        .otherwise("open")
    )
    grouped = combined.groupBy("audit", "finding", "subject")
    return grouped.agg(
        F.max("severity").alias("severity"),
        status.alias("status"),
        previous_metric,
        current_metric,
    )
