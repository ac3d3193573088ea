"""Data quality, cost and access audits. Each derives severity-rated findings from table profiles."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, isnotnull, lit

from tallyhouse.functions.numbers import CREDIT_TOTAL, scalar_aggregate, safe_divide
from tallyhouse.functions.periods import Period
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.access import grants, inheritance
from tallyhouse.plans.health.findings import build_findings
from tallyhouse.plans.quality import profiles
from tallyhouse.plans.usage import credits, workload
from tallyhouse.session import run_concurrently


def quality_findings(profile: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return findings for defects in a saved ``source_profile`` and catalog tables with no key."""
    child_profiles = profile.filter(col("table_name") != "bank_customers")
    transaction_profile = profile.filter(col("table_name") == "bank_transactions")
    tables_without_key = profiles.audit_catalog(catalog).filter(~col("has_key"))
    customer_table_name = lit("bank_customers")
    return union_all(
        [
            build_findings("duplicate_key", profile, "table_name", "excess_rows"),
            build_findings("orphan_rows", child_profiles, "table_name", "orphan_rows"),
            build_findings(
                "negative_amounts", transaction_profile, "table_name", "negative_rows"
            ),
            build_findings("missing_column", profile, "table_name", "missing_links"),
            build_findings("no_key", tables_without_key, "table_name", "column_count"),
            build_findings(
                "inactive_activity",
                transaction_profile,
                customer_table_name,
                "inactive_customers",
            ),
            build_findings("uniform_columns", profile, "table_name", "uniform_columns"),
        ]
    )


@dataclass(frozen=True)
class CostLimits:
    """Thresholds above which the cost audit raises a finding."""

    slow_seconds: float = 5
    credits_per_query: float = 0.3
    service_share: float = 0.5
    idle_days: int = 0


def _ratio_exceeds(numerator: str, denominator: str, threshold: float) -> Column:
    """Check whether a ratio exceeds a threshold, using decimals to avoid boundary rounding errors."""
    max_numerator = col(denominator).cast(CREDIT_TOTAL) * lit(Decimal(str(threshold)))
    return (col(denominator) > 0) & (col(numerator) > max_numerator)


def cost_findings(
    warehouses: DataFrame,
    services: DataFrame,
    queries: DataFrame,
    period: Period,
    limits: CostLimits,
) -> DataFrame:
    """Return findings for slow queries, high credit usage and idle days within a period."""
    warehouses, services, queries = map(period.select, (warehouses, services, queries))

    def find_slow_groups(group_col: str) -> DataFrame:
        grouped = queries.filter(isnotnull(group_col)).groupBy(group_col)
        mean_durations = grouped.agg(workload.mean_seconds().alias("seconds"))
        return mean_durations.filter(col("seconds") > limits.slow_seconds)

    costly_warehouses = workload.efficiency(warehouses, queries).filter(
        _ratio_exceeds("total_credits", "total_queries", limits.credits_per_query)
    )
    service_credits = services.groupBy("service_type").agg(
        credits.credits_used().alias("own")
    )
    dominant_services = service_credits.withColumn(
        "all", scalar_aggregate(service_credits, F.sum("own"))
    ).filter(_ratio_exceeds("own", "all", limits.service_share))
    idle_days = period.days - col("active_days")
    idle_summary = credits.summarise_activity(warehouses).filter(
        idle_days > limits.idle_days
    )
    return union_all(
        [
            build_findings(
                "slow_query_type",
                find_slow_groups("query_type"),
                "query_type",
                "seconds",
            ),
            build_findings(
                "slow_user", find_slow_groups("user_name"), "user_name", "seconds"
            ),
            build_findings(
                "costly_warehouse",
                costly_warehouses,
                "warehouse_name",
                "credits_per_query",
            ),
            build_findings(
                "dominant_service",
                dominant_services,
                "service_type",
                safe_divide("own", "all"),
            ),
            build_findings("idle_days", idle_summary, lit("account"), idle_days),
        ]
    )


def access_findings(
    roles: DataFrame, objects: DataFrame, role_grants: DataFrame, user_grants: DataFrame
) -> DataFrame:
    """Return findings for admin-owned production objects, broad custom roles and unused roles."""
    resolved = run_concurrently(
        roles.sparkSession,
        {
            "reach": lambda: inheritance.production_access(role_grants, objects),
            "unused": lambda: inheritance.unused_roles(roles, role_grants, user_grants),
        },
    )
    custom_roles = roles.filter(~col("is_system")).select("role_name")
    production_access_roles = resolved["reach"].join(
        custom_roles, "role_name", "left_semi"
    )
    production_count = count_if(col("environment") == "production")
    cross_environment_roles = (
        grants.owned_objects(objects, role_grants)
        .groupBy(col("owner_role").alias("role_name"))
        .agg(count("*").alias("owned"), production_count.alias("production"))
        .filter((col("production") > 0) & (col("production") < col("owned")))
        .join(custom_roles, "role_name", "left_semi")
    )
    admin_owned_objects = grants.production_owned_by_top_role(objects, role_grants)
    return union_all(
        [
            build_findings(
                "admin_owns_production",
                admin_owned_objects,
                concat_ws(":", *grants.OBJECT_KEY),
                lit(1),
            ),
            build_findings("role_scope", cross_environment_roles, "role_name", "owned"),
            build_findings(
                "production_access",
                production_access_roles,
                "role_name",
                "object_count",
            ),
            build_findings("unused_role", resolved["unused"], "role_name", lit(1)),
        ]
    )
