"""Audit finding definitions and routing rules."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, grouping, lit, when

from tallyhouse.functions.numbers import total
from tallyhouse.operators.frames import map_values, single_row_df, union_all


@dataclass(frozen=True)
class FindingKind:
    """The severity and recommended remediation for a kind of finding."""

    severity: str
    action: str


FINDING_KINDS = {
    "duplicate_key": FindingKind(
        "Critical",
        "Join on the surrogate key, and have the source system stop reusing ids.",
    ),
    "orphan_rows": FindingKind(
        "High",
        "Load the missing customers. Until then, inner joins silently lose these rows.",
    ),
    "negative_amounts": FindingKind(
        "High",
        "Settle with the source's owners whether these are reversals, debits or errors.",
    ),
    "missing_column": FindingKind(
        "Medium",
        "Deliver the missing key column. Until then, link by customer and date.",
    ),
    "no_key": FindingKind(
        "Medium", "Declare a primary key, and test that it is unique."
    ),
    "inactive_activity": FindingKind(
        "Low",
        "Confirm that these customers' transactions date from when they were active.",
    ),
    "uniform_columns": FindingKind(
        "Low",
        "Make sure that generated data has not been loaded in place of real data.",
    ),
    "slow_query_type": FindingKind(
        "High", "Profile the slowest statements of this type, and split or tune them."
    ),
    "costly_warehouse": FindingKind(
        "High",
        "Make this warehouse smaller, suspend it sooner, or move its work to a shared one.",
    ),
    "slow_user": FindingKind(
        "Medium",
        "Go through this user's slowest statements, and cache those that repeat.",
    ),
    "dominant_service": FindingKind(
        "Medium",
        "Give this service a budget of its own, and look for savings there first.",
    ),
    "idle_days": FindingKind(
        "Medium",
        "Check that no load was missed, and batch sporadic work into fewer days.",
    ),
    "admin_owns_production": FindingKind(
        "Critical",
        "Hand ownership to an operating role, so that upkeep needs no top role.",
    ),
    "role_scope": FindingKind(
        "Medium", "Split this role into one for production and one for the rest."
    ),
    "production_access": FindingKind(
        "Medium",
        "Confirm that this role needs production, and make it read-only where possible.",
    ),
    "unused_role": FindingKind("Low", "Drop this role, or record why it is kept."),
}

# Destination and priority by severity. Low-severity findings are only logged.
DESTINATIONS = {"Critical": "issue", "High": "ticket", "Medium": "chat"}
PRIORITIES = {"Critical": "P0", "High": "P1", "Medium": "P2"}
CHAT_CHANNELS = {
    "data_quality": "#data-engineering",
    "cost": "#finops",
    "access": "#security",
}


def build_findings(
    kind_name: str, df: DataFrame, subject: Column | str, metric: Column | str
) -> DataFrame:
    """Return one finding per row with a positive metric, in the schema shared by all audits."""
    kind = FINDING_KINDS[kind_name]
    violations = (
        df.select(subject, metric).toDF("subject", "metric").filter(col("metric") > 0)
    )
    return violations.select(
        lit(kind_name).alias("finding"),
        "subject",
        lit(kind.severity).alias("severity"),
        col("metric").cast("double"),
        lit(kind.action).alias("action"),
    )


def route_findings(findings_df: DataFrame) -> DataFrame:
    """Assign a destination, priority and channel to findings labelled by ``audit``."""
    destination = map_values("severity", DESTINATIONS)
    return findings_df.drop("action").select(
        "*",
        destination.alias("destination"),
        map_values("severity", PRIORITIES).alias("priority"),
        when(destination == "chat", map_values("audit", CHAT_CHANNELS)).alias(
            "channel"
        ),
    )


def summarise_routes(routed: DataFrame) -> DataFrame:
    """Count routed findings at the ``detail``, ``destination`` and ``total`` levels."""
    keys = ["destination", "severity", "channel"]
    level = when(grouping("destination") == 1, "total")
    level = level.when(grouping("severity") == 1, "destination").otherwise("detail")
    counts = (
        routed.fillna("none", ["destination"])
        .groupingSets([keys, ["destination"], []], *keys)
        .agg(level.alias("level"), count("*").alias("findings"))
    )
    default_total_row = single_row_df(routed.sparkSession, level=lit("total"))
    grouped = union_all([counts, default_total_row]).groupBy("level", *keys)
    return grouped.agg(total("findings").alias("finding_count"))
