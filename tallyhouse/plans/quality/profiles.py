"""Domain-specific data profiles for the bank's tables."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    trim,
    when,
)

from tallyhouse.domain import INACTIVE_ACCOUNT_STATUSES
from tallyhouse.functions.numbers import scalar_aggregate, percent, total, sum_if
from tallyhouse.functions.periods import to_day
from tallyhouse.operators.frames import union_with_label, alias_columns, union_all
from tallyhouse.operators.profiling import (
    accepted_counts,
    uniformity_metrics,
    count_future_dates,
    referential_integrity,
)
from tallyhouse.sources.schemas import BANK_SOURCES, BankSource

# Expected foreign key relationships between the sources, as (child table, key, parent table).
RELATIONSHIPS = (
    ("bank_transactions", "customer_id", "bank_customers"),
    ("compliance_alerts", "customer_id", "bank_customers"),
    ("compliance_alerts", "transaction_id", "bank_transactions"),
)

# The length that the catalog reports for a text column declared without one.
UNBOUNDED_LENGTH = 16_777_216


def profile_each_source(
    tables: Mapping[str, DataFrame],
    profile_fn: Callable[[DataFrame, BankSource], DataFrame],
) -> DataFrame:
    """Apply ``profile_fn`` to each bank source and union the results, labelled by ``table_name``."""
    results = {name: profile_fn(df, BANK_SOURCES[name]) for name, df in tables.items()}
    return union_with_label("table_name", results)


def relationship_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check referential integrity for each entry in ``RELATIONSHIPS``."""
    return union_all(
        union_with_label(
            "child_table",
            {child: referential_integrity(tables[child], tables[parent], key)},
        )
        for child, key, parent in RELATIONSHIPS
    )


def _compute_value_metrics(
    df: DataFrame, spec: BankSource, run_date: date
) -> DataFrame:
    """Compute a source's row count, date, amount and uniformity metrics in one ungrouped pass."""
    amount = col(spec.money_column) if spec.money_column else lit(0)
    distributions = (
        accepted_counts(name, values) for name, values in spec.accepted.items()
    )
    metrics_df = df.agg(
        count("*").alias("row_count"),
        F.min(spec.date_column).alias("min_date"),
        F.max(spec.date_column).alias("max_date"),
        count_future_dates(spec.date_column, run_date).alias("future_rows"),
        count_if(amount < 0).alias("negative_rows"),
        array(*distributions).alias("spreads"),
    )
    uniform_distributions = F.filter(
        "spreads", lambda counts: uniformity_metrics(counts)["is_uniform"]
    )
    return metrics_df.withColumn("uniform_columns", size(uniform_distributions)).drop(
        "spreads"
    )


def _compute_key_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute key uniqueness and integrity metrics per source, sharing one shuffle by id."""

    def unpivot_keys(df: DataFrame, spec: BankSource) -> DataFrame:
        is_inactive = lit(False)
        if "account_status" in spec.accepted:
            is_inactive = trim("account_status").isin(*INACTIVE_ACCOUNT_STATUSES)
        key_columns = sorted({spec.key, "customer_id"})
        return df.withColumn("inactive", is_inactive).unpivot(
            "inactive", key_columns, "key", "id"
        )

    counts_by_table = {name: count_if(col("table_name") == name) for name in tables}
    grouped_by_id = profile_each_source(tables, unpivot_keys).groupBy("key", "id")
    id_counts_df = grouped_by_id.agg(
        *alias_columns(counts_by_table), count_if("inactive").alias("inactive")
    )
    is_customer_key = col("key") == "customer_id"
    is_known_customer = is_customer_key & isnotnull("id") & (col("bank_customers") > 0)

    def build_metrics_struct(table_name: str) -> Column:
        row_count = col(table_name)
        is_primary_key = (col("key") == BANK_SOURCES[table_name].key) & (row_count > 0)
        group_size = when(is_primary_key & isnotnull("id"), row_count)
        is_covered = is_known_customer & (row_count > 0)
        foreign_keys = {key for child, key, _ in RELATIONSHIPS if child == table_name}
        return struct(
            lit(table_name).alias("table_name"),
            sum_if(is_primary_key & isnull("id"), row_count).alias("null_key_rows"),
            count(group_size).alias("distinct_keys"),
            total(group_size - 1).alias("excess_rows"),
            F.max(group_size).alias("largest_group"),
            sum_if(is_customer_key & ~is_known_customer, row_count).alias(
                "orphan_rows"
            ),
            percent(count_if(is_covered), count_if(is_known_customer)).alias(
                "customers_covered_pct"
            ),
            sum_if(is_covered, "inactive").alias("inactive_customers"),
            lit(len(foreign_keys - set(tables[table_name].columns))).alias(
                "missing_links"
            ),
        )

    return id_counts_df.agg(
        array(*map(build_metrics_struct, tables)).alias("all")
    ).select(inline("all"))


def source_profile(tables: Mapping[str, DataFrame], run_date: date) -> DataFrame:
    """Return one row of audit metrics per bank source, scanning each source twice."""
    value_metrics_df = profile_each_source(
        tables, lambda df, spec: _compute_value_metrics(df, spec, run_date)
    )
    metrics_df = union_all([value_metrics_df, _compute_key_metrics(tables)])
    return metrics_df.groupBy("table_name").agg(
        *(F.max(name).alias(name) for name in metrics_df.columns[1:])
    )


def activity_by_status(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count the customer rows in each account status, and how many of them have transactions."""
    status = trim("account_status").alias("account_status")
    customer_counts_df = customers.groupBy(status, "customer_id").count()
    transacting_df = (
        transactions.select("customer_id").distinct().withColumn("transacts", lit(True))
    )
    return (
        customer_counts_df.join(transacting_df, "customer_id", "left")
        .groupBy("account_status")
        .agg(
            total("count").alias("rows"),
            sum_if(col("transacts"), "count").alias("active"),
        )
        .select(
            "account_status",
            col("rows").alias("customer_count"),
            percent("rows", scalar_aggregate(customers, count("*"))).alias(
                "customer_pct"
            ),
            col("active").alias("transacting_count"),
        )
    )


def load_lateness(df: DataFrame, date_column: str) -> DataFrame:
    """Count rows by load lag in days, with a cumulative percentage. Null lags are excluded."""
    lags_df = df.select(
        datediff(to_day("loaded_at"), date_column).alias("lag_days")
    ).dropna()
    counts_df = lags_df.groupBy("lag_days").agg(count("*").alias("row_count"))
    # Unpartitioned windows are safe here: with one row per lag, the date range bounds their size.
    cumulative_window = Window.orderBy("lag_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_pct = percent(
        F.sum("row_count").over(cumulative_window),
        F.sum("row_count").over(total_window),
    )
    return counts_df.withColumn("cumulative_pct", cumulative_pct)


def audit_catalog(catalog_df: DataFrame) -> DataFrame:
    """Count each catalog table's nullable and unbounded columns, and flag whether it has a key."""
    is_unbounded = isnull("max_length") | (col("max_length") >= UNBOUNDED_LENGTH)
    return catalog_df.groupBy("table_name").agg(
        count("*").alias("column_count"),
        count_if("is_nullable").alias("nullable_columns"),
        bool_and("is_nullable").alias("all_nullable"),
        count_if((col("data_type") == "VARCHAR") & is_unbounded).alias(
            "unbounded_strings"
        ),
        (count_if("is_key") > 0).alias("has_key"),
    )
