"""Supporting evidence tables for each audit report."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from tallyhouse.operators.ordering import descending_with_tiebreakers
from tallyhouse.plans.access import jobs as access
from tallyhouse.plans.health.reports import Section
from tallyhouse.plans.usage import jobs as usage


def quality_sections(profile: DataFrame, run_date: date) -> list[Section]:
    """Build sections on volume, freshness, keys and referential integrity from the saved profile."""
    profile_with_age = profile.withColumn(
        "days_since_newest", datediff(lit(run_date), "max_date")
    )
    section_cols = {
        "Sources": (
            "row_count",
            "min_date",
            "max_date",
            "days_since_newest",
            "future_rows",
        ),
        "Keys": ("distinct_keys", "null_key_rows", "excess_rows", "largest_group"),
        "Links": (
            "orphan_rows",
            "customers_covered_pct",
            "inactive_customers",
            "missing_links",
        ),
    }
    key_cols = ["table_name"]
    return [
        Section(
            title, profile_with_age.select(*key_cols, *section_cols[title]), key_cols
        )
        for title in section_cols
    ]


def cost_sections(spark: SparkSession, source: str, run_date: date) -> list[Section]:
    """Build sections on spend and its main drivers over the last 30 days."""

    def build_top_ten(
        heading: str, job: Callable[..., DataFrame], measure: str, tiebreaker: str
    ) -> Section:
        df = job(spark, source, run_date=run_date).drop("position")
        return Section(
            f"{heading} (top 10)",
            df,
            descending_with_tiebreakers(measure, tiebreaker),
            limit=10,
        )

    summary = usage.usage_summary(spark, source, run_date=run_date)
    return [
        Section("Last 30 days and monthly projection", summary, ["total_credits"]),
        build_top_ten("Services", usage.credits_by_service, "credits", "service_type"),
        build_top_ten(
            "Warehouses", usage.warehouse_efficiency, "total_credits", "warehouse_name"
        ),
        build_top_ten(
            "Peak days", usage.daily_credit_trend, "daily_credits", "usage_date"
        ),
        build_top_ten("Users", usage.top_users, "total_queries", "user_name"),
        build_top_ten(
            "Statement types", usage.query_type_profile, "query_count", "query_type"
        ),
    ]


def access_sections(spark: SparkSession, source: str, run_date: date) -> list[Section]:
    """Build sections on practices, privilege sprawl and admin role usage without a direct grant."""
    sprawl = access.privilege_sprawl(spark, source, top=10).drop("position")
    usage_without_direct_grant = access.admin_role_usage(spark, source).filter(
        ~col("has_direct_grant") & (col("usage_date") <= lit(run_date))
    )
    return [
        Section("Practices", access.access_scorecard(spark, source), ["practice"]),
        Section(
            "Roles by grants (top 10)",
            sprawl,
            descending_with_tiebreakers("total_grants", "role_name"),
        ),
        Section(
            "Use of the top role without a direct grant (latest 10)",
            usage_without_direct_grant.select("usage_date", "user_name", "query_count"),
            descending_with_tiebreakers("usage_date", "user_name"),
            limit=10,
        ),
    ]
