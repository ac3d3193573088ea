"""Access monitoring over time and scoring against access-control best practices."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from tallyhouse.domain import SECURITY_ROLE, SYSTEM_ROLE, TOP_ROLE
from tallyhouse.functions.periods import Period, to_day
from tallyhouse.operators.frames import union_with_label, union_all
from tallyhouse.plans.access import grants, inheritance


def grant_changes(role_grants: DataFrame, user_grants: DataFrame) -> DataFrame:
    """Count daily grants and revocations by grant kind, with a running total of active grants."""
    grant_kind = when(col("granted_on") == "ROLE", "role_role").otherwise("privilege")
    date_cols = ["created_on", "deleted_on"]
    history = role_grants.select(
        grant_kind.alias("grant_kind"), *date_cols
    ).unionByName(user_grants.select(lit("user_role").alias("grant_kind"), *date_cols))
    net_change = col("granted_count") - col("revoked_count")
    running_window = Window.partitionBy("grant_kind").orderBy("change_date")
    return (
        history.unpivot("grant_kind", date_cols, "event", "change_date")
        .filter(isnotnull("change_date"))
        .groupBy("grant_kind", "change_date")
        .agg(
            count_if(col("event") == "created_on").alias("granted_count"),
            count_if(col("event") == "deleted_on").alias("revoked_count"),
        )
        .withColumn("live_count", F.sum(net_change).over(running_window))
    )


def role_usage(
    query_history: DataFrame, user_grants: DataFrame, role: str
) -> DataFrame:
    """Count each user's daily queries under a role, and flag days covered by a direct grant.

    Grants and queries are unioned and aggregated per user and day, avoiding a range join. A day
    is covered when the running maximum of the grant end dates is on or after that day.
    """
    usage = query_history.filter(col("role_name") == role).select(
        "user_name", to_day("start_time").alias("usage_date"), "start_time"
    )
    grant_intervals = user_grants.filter(col("role") == role).select(
        col("grantee_name").alias("user_name"),
        col("created_on").alias("usage_date"),
        coalesce("deleted_on", lit(date.max)).alias("until"),
    )
    covered_until = F.max("until").over(
        Window.partitionBy("user_name").orderBy("usage_date")
    )
    return (
        union_all([usage, grant_intervals])
        .groupBy("user_name", "usage_date")
        .agg(
            count("start_time").alias("query_count"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.max("until").alias("until"),
        )
        .withColumn(
            "has_direct_grant", (covered_until >= col("usage_date")).eqNullSafe(True)
        )
        .filter(col("query_count") > 0)
        .drop("until")
    )


def dormant_assignments(
    query_history: DataFrame, user_grants: DataFrame, period: Period
) -> DataFrame:
    """Return role assignments that were active throughout ``period`` but had no queries in it.

    ``last_used`` is the latest usage date before the period, or null if none was logged.
    """
    assignment_keys = ["user_name", "role_name"]
    assignments = grants.filter_active(user_grants).select(
        "grantee_name", "role", "created_on"
    )
    usage = query_history.select(
        *assignment_keys, to_day("start_time").alias("used_on")
    )
    usage_to_date = usage.filter(col("used_on") <= lit(period.last_day))
    return (
        union_all([assignments.toDF(*assignment_keys, "created_on"), usage_to_date])
        .groupBy(*assignment_keys)
        .agg(
            F.min("created_on").alias("granted_since"),
            F.max("used_on").alias("last_used"),
        )
        .filter(isnotnull("granted_since"))
        .filter(greatest("granted_since", "last_used") < lit(period.first_day))
    )


def _count_violations(df: DataFrame, count_expr: Column | None = None) -> DataFrame:
    return df.agg(
        (count("*") if count_expr is None else count_expr).alias("violations")
    )


def build_scorecard(
    roles: DataFrame, objects: DataFrame, role_grants: DataFrame, user_grants: DataFrame
) -> DataFrame:
    """Count violations of five access-control best practices and compute the overall pass rate."""
    expected_subroles = (SECURITY_ROLE, SYSTEM_ROLE)
    inheriting_roles = inheritance.find_inheriting_roles(
        role_grants, [TOP_ROLE, *expected_subroles]
    )
    inherited_subroles = inheriting_roles.rows.filter(
        (col("node") == TOP_ROLE) & col("admin_role").isin(*expected_subroles)
    )
    admins = inheritance.privileged_users(user_grants, inheriting_roles).filter(
        col("admin_role") == TOP_ROLE
    )
    is_undocumented = isnull("comment") | (trim("comment") == "")
    checks = {
        "no_direct_user_grants": _count_violations(
            grants.user_privileges(role_grants).distinct()
        ),
        "sound_hierarchy": _count_violations(
            inherited_subroles, len(expected_subroles) - count("*")
        ),
        "separation_of_duties": _count_violations(
            grants.production_owned_by_top_role(objects, role_grants)
        ),
        "least_privilege": _count_violations(admins),
        "documented_roles": _count_violations(
            roles.filter(~col("is_system") & is_undocumented)
        ),
    }
    passed = col("violations") == 0
    return union_with_label("practice", checks).select(
        "*",
        when(passed, "PASS").otherwise("FAIL").alias("status"),
        avg(passed.cast("int")).over(Window.partitionBy()).alias("share_passed"),
    )
