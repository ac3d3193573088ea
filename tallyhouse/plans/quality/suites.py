"""Data quality test definitions: 42 staging tests, 25 mart tests and five anomaly thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse import domain
from tallyhouse.functions.cash_flow import is_negative_amount
from tallyhouse.operators.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    CheckSuite,
    ThresholdCheck,
    Unique,
    UniqueCombination,
    measure_row_count,
    filter_out_of_range,
    measure_orphan_fraction,
    measure_row_fraction,
)
from tallyhouse.plans.warehouse.daily_summary import DAILY_GRAIN
from tallyhouse.sources.schemas import BANK_SOURCES


def _not_null(*columns: str) -> list[NotNull]:
    return [NotNull(column) for column in columns]


def accepted_value_checks(source_name: str) -> list[AcceptedValues]:
    """Build an accepted-values check for each categorical column of a bank source."""
    return [
        AcceptedValues(*column_and_values)
        for column_and_values in BANK_SOURCES[source_name].accepted.items()
    ]


def staging_suite(staged_tables: Mapping[str, DataFrame]) -> CheckSuite:
    """Build the not-null, uniqueness, accepted-values and foreign key checks for staging views."""
    table_checks = {
        "stg_customers": [
            Unique("surrogate_customer_key", is_digest=True),
            Unique("customer_id"),
            *accepted_value_checks("bank_customers"),
        ],
        "stg_transactions": [
            Unique("surrogate_transaction_key", is_digest=True),
            Relationship("customer_id", staged_tables["stg_customers"], "customer_id"),
            *accepted_value_checks("bank_transactions"),
        ],
        "stg_compliance_alerts": [
            Unique("surrogate_alert_key", is_digest=True),
            AcceptedValues("alert_type", domain.ALERT_TYPES),
            AcceptedValues("alert_status", domain.ALERT_STATUSES),
            AcceptedValues("alert_severity", domain.SEVERITIES),
        ],
    }
    checks = {
        name: [*_not_null(*staged_tables[name].columns), *extra_checks]
        for name, extra_checks in table_checks.items()
    }
    return CheckSuite(staged_tables, checks)


def mart_suite(marts: Mapping[str, DataFrame]) -> CheckSuite:
    """Build the checks on each mart's grain and the column values that reports rely on."""
    checks = {
        "mart_daily_transaction_summary": [
            UniqueCombination(DAILY_GRAIN),
            *_not_null(*DAILY_GRAIN, "transaction_count"),
        ],
        "mart_compliance_dashboard": [
            Unique("surrogate_alert_key", is_digest=True),
            *_not_null("surrogate_alert_key", "alert_date", "customer_id"),
        ],
        "mart_customer_risk_profile": [
            Unique("surrogate_customer_risk_key", is_digest=True),
            Unique("customer_id"),
            *_not_null(
                "surrogate_customer_risk_key",
                "customer_id",
                "risk_rating",
                "account_status",
                "onboarding_date",
                "total_assets_under_management",
                "client_segment",
                "total_transactions",
                "total_transaction_amount",
                "total_alerts",
                "derived_risk_category",
            ),
            AcceptedValues("risk_rating", domain.RISK_RATINGS),
            AcceptedValues("client_segment", domain.CLIENT_SEGMENTS),
            AcceptedValues("derived_risk_category", domain.RISK_CATEGORIES),
        ],
    }
    return CheckSuite(marts, checks)


@dataclass(frozen=True)
class Tolerances:
    """Thresholds for known anomalies in the source data. Tuples are inclusive ranges."""

    negative_share: tuple[float, float] = (0.15, 0.25)
    orphan_alert_share: float = 0.05
    orphan_transaction_share: float = 0.01
    customer_rows: tuple[int, int] = (1_000, 100_000)
    assets: tuple[int, int] = (0, 1_000_000_000)


def anomaly_thresholds(
    customers: DataFrame,
    transactions: DataFrame,
    alerts: DataFrame,
    tolerances: Tolerances,
) -> dict[str, ThresholdCheck]:
    """Build a threshold check for each known anomaly."""
    min_negative_rate, max_negative_rate = tolerances.negative_share
    return {
        "negative_rate": ThresholdCheck(
            measure_row_fraction(transactions, is_negative_amount("amount")),
            error_if=lambda rate: rate > max_negative_rate,
            warn_if=lambda rate: rate < min_negative_rate,
        ),
        "alert_orphan_rate": ThresholdCheck(
            measure_orphan_fraction(alerts, customers, "customer_id"),
            error_if=lambda rate: rate >= tolerances.orphan_alert_share,
        ),
        "transaction_orphan_rate": ThresholdCheck(
            measure_orphan_fraction(transactions, customers, "customer_id"),
            error_if=lambda rate: rate > tolerances.orphan_transaction_share,
        ),
        "customer_row_count": ThresholdCheck(
            measure_row_count(customers),
            error_if=lambda row_count: ~row_count.between(*tolerances.customer_rows),
        ),
        "assets_out_of_range": ThresholdCheck(
            measure_row_count(
                filter_out_of_range(customers, "total_aum", *tolerances.assets)
            ),
            error_if=lambda row_count: row_count > 0,
        ),
    }
