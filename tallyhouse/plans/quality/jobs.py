"""Entry points for data quality checks and profiling jobs."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from tallyhouse.domain import RUN_DATE
from tallyhouse.functions.numbers import MONEY
from tallyhouse.functions.periods import clock_time
from tallyhouse.operators import checks, discovery, profiling, statistics
from tallyhouse.operators.frames import union_with_label
from tallyhouse.plans.quality import profiles, quarantine, reconciliation, suites
from tallyhouse.plans.quality.feeds import BANK_FEEDS, Feed, check_feed_freshness
from tallyhouse.plans.quality.profiles import profile_each_source
from tallyhouse.plans.warehouse import daily_summary, marts, staging
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import resolve_target
from tallyhouse.sources.readers import (
    read_bank_sources,
    read_source,
    read_sources,
    read_table,
)
from tallyhouse.sources.schemas import (
    ACCESS_SOURCES,
    BANK_SOURCES,
    STAMPED_SOURCES,
    USAGE_SOURCES,
    BankSource,
)
from tallyhouse.sources.tables import StoredTable, publish_view

_MONETARY_TABLES = ("bank_transactions", "bank_customers")
_PLATFORM_TABLES = (*USAGE_SOURCES, *ACCESS_SOURCES, "column_catalog")


def staging_test_suite(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Run the 42 staging view tests and return the failure count for each.

    If ``target`` is set, write the results and the failing rows or values there.
    """
    suite = suites.staging_suite(
        staging.stage_all(*read_bank_sources(spark, source).values())
    )
    if not target:
        return suite.results()
    results_df = StoredTable(spark, target, "staging_test_results").replace(
        suite.results()
    )
    for name, failures_df in suite.evidence(results_df).items():
        StoredTable(spark, target, name).replace(failures_df)
    return results_df


def staging_test_failures(spark: SparkSession, source: str) -> DataFrame:
    """List the keys and values that fail staging tests so they can be traced to the source."""
    staged_tables = staging.stage_all(*read_bank_sources(spark, source).values())
    return suites.staging_suite(staged_tables).failing_values()


def mart_test_suite(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the 25 mart tests and return the failure count for each.

    If ``target`` is set, test the marts stored there. Otherwise, compute the marts from the
    sources to test what a build would publish.
    """
    if target:
        mart_tables = {
            name: marts.stored_mart(spark, target, name).read()
            for name in marts.LAYOUTS
        }
    else:
        mart_tables = marts.compute_marts(
            *read_bank_sources(spark, source).values(), run_date
        )
    return suites.mart_suite(mart_tables).results()


def source_freshness(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    check_time: time = time(12),
    warn_hours: int = 24,
    error_hours: int = 48,
) -> DataFrame:
    """Check the freshness of each bank source using its latest business date."""
    now = clock_time(datetime.combine(run_date, check_time))
    return profile_each_source(
        read_bank_sources(spark, source),
        lambda df, spec: checks.check_freshness(
            df, spec.date_column, now, warn_hours, error_hours
        ),
    )


def load_freshness(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    check_times: Sequence[datetime] = (),
    feeds: Sequence[Feed] = BANK_FEEDS,
) -> DataFrame:
    """Check feed freshness by latest load time, so future-dated rows cannot mask a stale feed.

    ``check_times`` defaults to noon on each day from one day before the run date to two days
    after it, which also shows when a feed would become stale without further loads.
    """
    noon = datetime.combine(run_date, time(12))
    timestamps = check_times or [noon + timedelta(days=days) for days in range(-1, 3)]
    results = {
        feed.table: check_feed_freshness(
            read_table(spark, source, feed.table), feed, timestamps
        )
        for feed in feeds
    }
    return union_with_label("table_name", results)


def threshold_checks(
    spark: SparkSession,
    source: str,
    *,
    tolerances: suites.Tolerances = suites.Tolerances(),
) -> DataFrame:
    """Check that negative amounts, orphan rates, row count and assets are within tolerance."""
    tables = read_bank_sources(spark, source).values()
    return checks.evaluate_thresholds(suites.anomaly_thresholds(*tables, tolerances))


def unexpected_values(spark: SparkSession, source: str) -> DataFrame:
    """List categorical values outside the accepted set after trimming, with their frequencies."""
    tables = read_bank_sources(spark, source)
    return profile_each_source(
        tables, lambda df, spec: profiling.unexpected_values(df, spec.accepted)
    )


def transaction_quarantine(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write valid and quarantined transactions to separate tables; return the quarantined rows."""
    target = resolve_target(spark, target)
    transactions, customers = read_sources(
        spark, source, "bank_transactions", "bank_customers"
    )
    table_names = ("clean_transactions", "quarantined_transactions")
    write_tasks = {
        name: partial(StoredTable(spark, target, name).replace, df)
        for name, df in zip(
            table_names, quarantine.split_transactions(transactions, customers)
        )
    }
    return run_concurrently(spark, write_tasks)["quarantined_transactions"]


def reconcile_daily_mart(spark: SparkSession, source: str, *, target: str) -> DataFrame:
    """Find the groups where the stored daily mart does not match the source transactions."""
    transactions = staging.stage_transactions(
        read_source(spark, source, "bank_transactions")
    )
    mart_df = marts.stored_mart(spark, target, marts.DAILY_MART).read()
    return daily_summary.find_mismatched_groups(transactions, mart_df)


def layer_reconciliation(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
    stored_marts: str | None = None,
) -> DataFrame:
    """Reconcile counts and amounts between sources and stored marts, and break down differences.

    Build the marts under ``target`` first, unless ``stored_marts`` points to existing marts.
    The reconciliation result is also written to ``target``.
    """
    target = resolve_target(spark, target)
    tables = read_bank_sources(spark, source)
    if not stored_marts:
        marts.build_marts(*tables.values(), run_date, target)
    marts_location = stored_marts or target
    mart_tables = {
        name: marts.stored_mart(spark, marts_location, name).read()
        for name in marts.LAYOUTS
    }
    reconciliation_df = reconciliation.reconcile_layers(tables, mart_tables)
    return StoredTable(spark, target, "layer_reconciliation").replace(reconciliation_df)


def load_lateness_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the load lag in days of transactions and alerts, to assess date-based loading."""
    tables = {
        name: read_source(spark, source, name, load_time=True)
        for name in STAMPED_SOURCES
    }
    return profile_each_source(
        tables, lambda df, spec: profiles.load_lateness(df, spec.date_column)
    )


def table_overview(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the row count, date range and number of future-dated rows for each bank source."""
    return profile_each_source(
        read_bank_sources(spark, source),
        lambda df, spec: profiling.table_overview(df, spec.date_column, run_date),
    )


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the type, null count, exact distinct count, range and mean of each source column."""

    def profile_columns(df: DataFrame, spec: BankSource) -> DataFrame:
        measures = [spec.money_column] if spec.money_column else []
        return profiling.column_profile(df, measures, number_type="decimal(22,2)")

    return profile_each_source(read_bank_sources(spark, source), profile_columns)


def distinct_counts_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct count of each source column. Cheap enough to run daily."""
    tables = read_bank_sources(spark, source)
    return profile_each_source(
        tables, lambda df, _: profiling.approximate_distinct_counts(df)
    )


def numeric_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return the range, mean, exact median and standard deviation of amounts and assets."""

    def compute_stats(table_name: str) -> DataFrame:
        column = BANK_SOURCES[table_name].money_column
        amounts_df = read_source(spark, source, table_name).select(
            col(column).cast(MONEY)
        )
        stats_df = statistics.numeric_stats(amounts_df, column)
        median = col("median_value").cast("decimal(19,3)")
        return union_with_label(
            "column_name", {column: stats_df.withColumn("median_value", median)}
        )

    tasks = {name: partial(compute_stats, name) for name in _MONETARY_TABLES}
    return union_with_label("table_name", run_concurrently(spark, tasks))


def amount_quantiles_approx(
    spark: SparkSession,
    source: str,
    *,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate amount percentiles per currency and transaction type."""
    group_columns = ["currency", "transaction_type"]
    raw_df = read_source(spark, source, "bank_transactions")
    trimmed_df = raw_df.withColumns({name: trim(name) for name in group_columns})
    quantiles_df = statistics.approximate_quantiles(
        trimmed_df, "amount", group_columns, percentiles
    )
    return quantiles_df.withColumnRenamed("value", "approx_amount")


def sigma_outliers(spark: SparkSession, source: str, *, sigmas: float = 3) -> DataFrame:
    """List the amounts and assets more than ``sigmas`` standard deviations from their mean."""

    def find_outliers(df: DataFrame, spec: BankSource) -> DataFrame:
        values_df = df.select(
            col(spec.key).alias("record_id"),
            col(spec.money_column).cast(MONEY).alias("value"),
        )
        return statistics.sigma_outliers(values_df, "value", sigmas)

    return profile_each_source(
        read_bank_sources(spark, source, _MONETARY_TABLES), find_outliers
    )


def duplicate_key_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the duplicates in each source's key column."""
    tables = read_bank_sources(spark, source)
    return profile_each_source(
        tables, lambda df, spec: profiling.duplicate_key_summary(df, spec.key)
    )


def key_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Distinguish redelivered records from reused ids for each duplicate key."""
    return profile_each_source(
        read_bank_sources(spark, source),
        lambda df, spec: profiling.key_collisions(
            df.drop("loaded_at"), spec.key, spec.accepted
        ),
    )


def negative_amount_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile negative amounts per transaction type and overall."""
    raw_df = read_source(spark, source, "bank_transactions")
    return profiling.negative_amount_profile(raw_df, "amount", "transaction_type")


def value_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and percentage of each raw value in each categorical column."""
    return profile_each_source(
        read_bank_sources(spark, source),
        lambda df, spec: profiling.value_distribution(df, list(spec.accepted)),
    )


def uniformity_check(
    spark: SparkSession, source: str, *, tolerance: float = 0.05
) -> DataFrame:
    """Flag categorical columns with a near-uniform distribution, a sign of synthetic data."""
    return profile_each_source(
        read_bank_sources(spark, source),
        lambda df, spec: profiling.uniformity(df, spec.accepted, tolerance),
    )


def referential_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Check the source foreign keys for orphans, and count the parents that have child rows."""
    return profiles.relationship_integrity(read_bank_sources(spark, source))


def inactive_customer_activity(spark: SparkSession, source: str) -> DataFrame:
    """Count the customers in each account status, and how many of them have transactions."""
    customers, transactions = read_sources(
        spark, source, "bank_customers", "bank_transactions"
    )
    return profiles.activity_by_status(customers, transactions)


def schema_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit the column catalog for nullable columns, unbounded strings and missing keys."""
    return profiles.audit_catalog(read_source(spark, source, "column_catalog"))


def any_table_profile(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[str] = _PLATFORM_TABLES,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compute exact column statistics for arbitrary flat tables, using each table's own schema."""
    source_tables = {name: read_table(spark, source, name) for name in tables}
    return discovery.profile_tables(source_tables, run_date)


def source_onboarding(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    tables: Sequence[str] = _PLATFORM_TABLES,
    max_values: int = 10,
    max_orphan_share: float = 0.01,
) -> DataFrame:
    """Publish arbitrary flat tables as trimmed staging views, and propose tests from their data."""
    trimmed_tables = {
        name: discovery.trim_string_columns(read_table(spark, source, name))
        for name in tables
    }
    staged_tables = {
        name: publish_view(df, f"`stg_{name}`") for name, df in trimmed_tables.items()
    }
    proposed_tests_df = discovery.propose_tests(
        staged_tables, max_values, max_orphan_share
    )
    return StoredTable(spark, target, "proposed_tests").replace(proposed_tests_df)
