"""Rule-based risk categorisation, rule set comparison and category history."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tallyhouse.domain import RISK_RATINGS
from tallyhouse.functions.alerts import (
    DEFAULT_RISK_CATEGORY,
    alert_counts,
    derived_risk_category,
)
from tallyhouse.functions.numbers import MONEY_TOTAL, zero_if_null, percent, total
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import checkpoint
from tallyhouse.sources.schemas import SCHEMAS

# Maps each threshold column in the rule table to the alert count it applies to.
RULE_BOUNDS = {
    "min_total_alerts": "total_alerts",
    "min_sar_count": "sar_filed_count",
    "min_critical_count": "critical_alert_count",
    "min_escalated_count": "escalated_alert_count",
}


def with_alert_counts(customers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add the alert counts used by the rules to each staged customer row, defaulting to zero."""
    count_exprs = alert_counts()
    counts_df = alerts.groupBy("customer_id").agg(*alias_columns(count_exprs))
    return lookup_join(customers, counts_df, ["customer_id"]).fillna(
        0, list(count_exprs)
    )


def apply_rules(
    customer_counts_df: DataFrame, rules: DataFrame, **rule_sets: str
) -> DataFrame:
    """Add ``<label>_rule`` and ``<label>_category`` per rule set to ``with_alert_counts`` output.

    Rules depend only on the risk rating and four alert counts, which have few distinct
    combinations. Only those combinations are joined to the rules for their rating and to the
    wildcard (null rating) rules, so the rule table can be of any size.
    """
    checkpointed_df = checkpoint(customer_counts_df).rows
    profile_columns = ["risk_rating", *RULE_BOUNDS.values()]
    rating_join_key = explode(array_distinct(array("risk_rating", lit(None))))
    profiles_df = (
        checkpointed_df.select(*profile_columns)
        .distinct()
        .withColumn("required", rating_join_key)
    )
    selected_rules_df = rules.filter(col("rule_set").isin(*rule_sets.values())).select(
        *SCHEMAS["risk_rules"]
    )
    rule_lookup_df = selected_rules_df.withColumnRenamed("risk_rating", "required")
    candidates_df = lookup_join(
        profiles_df,
        rule_lookup_df,
        ["required"],
        "inner",
        nulls_match=True,
        lookup_repeats=True,
    )
    threshold_conditions = [
        col(count_column) >= zero_if_null(threshold_column)
        for threshold_column, count_column in RULE_BOUNDS.items()
    ]
    outcome_exprs = {}
    for label, rule_set in rule_sets.items():
        rule = struct("priority", "rule_name", "output_category")
        first_match = F.min(when(col("rule_set") == rule_set, rule))
        outcome_exprs |= {
            f"{label}_rule": first_match.rule_name,
            f"{label}_category": first_match.output_category,
        }
    outcomes = checkpoint(
        candidates_df.filter(reduce(and_, threshold_conditions))
        .groupBy(*profile_columns)
        .agg(*alias_columns(outcome_exprs))
    )
    joined_df = lookup_join(
        checkpointed_df,
        outcomes.rows,
        profile_columns,
        nulls_match=True,
        lookup_size=outcomes.size,
    )
    return joined_df.fillna(
        DEFAULT_RISK_CATEGORY, [f"{label}_category" for label in rule_sets]
    )


def categorise(
    customers: DataFrame, alerts: DataFrame, rules: DataFrame, rule_set: str
) -> DataFrame:
    """Return the risk category and the name of the applied rule for each customer row."""
    customer_counts_df = with_alert_counts(
        customers.select("customer_id", "risk_rating"), alerts
    )
    return apply_rules(customer_counts_df, rules, deciding=rule_set).select(
        "customer_id",
        "risk_rating",
        *RULE_BOUNDS.values(),
        col("deciding_rule").alias("rule_name"),
        col("deciding_category").alias("derived_risk_category"),
    )


def compare_rule_sets(
    customers: DataFrame,
    alerts: DataFrame,
    rules: DataFrame,
    current: str,
    candidate: str,
) -> DataFrame:
    """Return the customer count and total assets for each (current, candidate) category pair."""
    assets_df = customers.select(
        "customer_id", "risk_rating", "total_assets_under_management"
    )
    transitions_df = (
        apply_rules(
            with_alert_counts(assets_df, alerts),
            rules,
            current=current,
            candidate=candidate,
        )
        .groupBy("current_category", "candidate_category")
        .agg(
            count("*").alias("customer_count"),
            total("total_assets_under_management", MONEY_TOTAL).alias("total_assets"),
        )
    )
    category_total = F.sum("customer_count").over(
        Window.partitionBy("current_category")
    )
    return transitions_df.withColumn(
        "pct_of_current", percent("customer_count", category_total)
    )


def highest_risk_ratings(customers: DataFrame) -> DataFrame:
    """Return one row per customer id with its highest valid risk rating."""
    rating_exprs = [
        when(bool_or(col("risk_rating") == rating), rating) for rating in RISK_RATINGS
    ]
    return customers.groupBy("customer_id").agg(
        coalesce(*rating_exprs).alias("risk_rating")
    )


def category_history(customers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 risk category history from each known customer's dated alerts.

    ``valid_to`` is exclusive, and null for the current period. Alerts are pre-aggregated by day,
    so each window partition has at most one row per date, even for high-volume customers.
    """
    count_exprs = alert_counts()
    customer_window = Window.partitionBy("customer_id").orderBy("alert_date")
    category = col("derived_risk_category")
    return (
        alerts.filter(isnotnull("alert_date"))
        .groupBy("customer_id", "alert_date")
        .agg(*alias_columns(count_exprs))
        .join(highest_risk_ratings(customers), "customer_id")
        .withColumns({name: F.sum(name).over(customer_window) for name in count_exprs})
        .withColumn("derived_risk_category", derived_risk_category())
        .withColumn(
            "changed", ~category.eqNullSafe(lag(category).over(customer_window))
        )
        .filter("changed")
        .select(
            "customer_id",
            col("alert_date").alias("valid_from"),
            lead("alert_date").over(customer_window).alias("valid_to"),
            category,
        )
    )
