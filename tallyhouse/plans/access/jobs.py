"""Entry points for the analysis of roles and grants."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import ADMIN_ROLES, RUN_DATE, TOP_ROLE
from tallyhouse.functions.periods import Period
from tallyhouse.plans.access import grants, inheritance, monitoring, review
from tallyhouse.sources.readers import read_source, read_sources
from tallyhouse.sources.schemas import ACCESS_SOURCES


def role_inventory(spark: SparkSession, source: str) -> DataFrame:
    """List every role with its counts of assigned users, grantee roles and granted roles."""
    tables = read_sources(
        spark, source, "account_roles", "grants_to_roles", "grants_to_users"
    )
    return grants.build_role_inventory(*tables)


def user_role_assignments(spark: SparkSession, source: str) -> DataFrame:
    """List each user's active direct role assignments."""
    return grants.list_role_assignments(
        *read_sources(spark, source, "grants_to_users", "account_roles")
    )


def role_edges(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct active edges of the role graph."""
    return grants.role_edges(read_source(spark, source, "grants_to_roles")).distinct()


def privilege_grants(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct active privileges granted directly to each role."""
    return grants.role_privileges(
        read_source(spark, source, "grants_to_roles")
    ).distinct()


def account_privileges(spark: SparkSession, source: str) -> DataFrame:
    """List the account-level privileges granted directly to each role."""
    return grants.account_privileges(read_source(spark, source, "grants_to_roles"))


def privilege_sprawl(spark: SparkSession, source: str, *, top: int = 20) -> DataFrame:
    """Find the roles with the most active grants."""
    return grants.top_roles_by_grant_count(
        read_source(spark, source, "grants_to_roles"), top
    )


def ownership_risk(spark: SparkSession, source: str) -> DataFrame:
    """List database and warehouse owners, and classify the risk of top-level role ownership."""
    return grants.ownership_risk(
        *read_sources(spark, source, "account_objects", "grants_to_roles")
    )


def role_hierarchy(spark: SparkSession, source: str) -> DataFrame:
    """List each role's inherited roles with their depth, and flag redundant inheritance."""
    return inheritance.build_role_hierarchy(
        read_source(spark, source, "grants_to_roles")
    )


def privileged_users(
    spark: SparkSession, source: str, *, admin_roles: Sequence[str] = ADMIN_ROLES
) -> DataFrame:
    """Find users with a direct or inherited admin role, and the assigned role that provides it."""
    role_grants, user_grants = read_sources(
        spark, source, "grants_to_roles", "grants_to_users"
    )
    return inheritance.privileged_users(
        user_grants, inheritance.find_inheriting_roles(role_grants, admin_roles)
    )


def production_access(spark: SparkSession, source: str) -> DataFrame:
    """Find the roles that can access production objects, and flag those with read-only access."""
    role_grants, objects = read_sources(
        spark, source, "grants_to_roles", "account_objects"
    )
    return inheritance.production_access(role_grants, objects)


def unused_roles(spark: SparkSession, source: str) -> DataFrame:
    """Find the roles that are neither assigned to nor inherited by any user."""
    tables = read_sources(
        spark, source, "account_roles", "grants_to_roles", "grants_to_users"
    )
    return inheritance.unused_roles(*tables)


def user_effective_access(spark: SparkSession, source: str) -> DataFrame:
    """Count each user's effective roles and privileges, for periodic recertification."""
    role_grants, user_grants = read_sources(
        spark, source, "grants_to_roles", "grants_to_users"
    )
    return inheritance.effective_access(role_grants, user_grants)


def access_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Score the account against five access-control best practices."""
    return monitoring.build_scorecard(*read_sources(spark, source, *ACCESS_SOURCES))


def grant_change_history(spark: SparkSession, source: str) -> DataFrame:
    """Count daily grants and revocations, with a running total of active grants."""
    role_grants, user_grants = read_sources(
        spark, source, "grants_to_roles", "grants_to_users"
    )
    return monitoring.grant_changes(role_grants, user_grants)


def admin_role_usage(
    spark: SparkSession, source: str, *, role: str = TOP_ROLE
) -> DataFrame:
    """Report daily usage of ``role`` per user, and whether a direct grant was active that day."""
    query_history, user_grants = read_sources(
        spark, source, "query_history", "grants_to_users"
    )
    return monitoring.role_usage(query_history, user_grants, role)


def dormant_role_assignments(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE, days: int = 30
) -> DataFrame:
    """Find role assignments unused during the lookback period, as candidates for revocation."""
    query_history, user_grants = read_sources(
        spark, source, "query_history", "grants_to_users"
    )
    return monitoring.dormant_assignments(
        query_history, user_grants, Period(run_date, days)
    )


def access_drift(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    last_review: date | None = None
) -> DataFrame:
    """List the direct and inherited roles each user gained or lost since the last review.

    ``last_review`` defaults to 90 days before ``run_date``.
    """
    tables = read_sources(spark, source, "grants_to_roles", "grants_to_users")
    return review.detect_access_drift(
        *tables, last_review or run_date - timedelta(days=90), run_date
    )


def production_usage_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report production table usage per role, and flag usage that exceeds the role's privileges."""
    tables = read_sources(
        spark, source, "query_history", "account_objects", "grants_to_roles"
    )
    return review.production_usage(*tables)
