"""Source table schemas and schema validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse import domain

SCHEMAS = {
    "bank_customers": {
        "customer_id": "bigint",
        "risk_rating": "string",
        "account_status": "string",
        "onboarding_date": "date",
        "total_aum": "decimal(15,2)",
        "client_segment": "string",
    },
    "bank_transactions": {
        "transaction_id": "bigint",
        "transaction_date": "date",
        "account_type": "string",
        "transaction_type": "string",
        "amount": "decimal(13,2)",
        "currency": "string",
        "branch_city": "string",
        "business_line": "string",
        "customer_id": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "compliance_alerts": {
        "alert_id": "bigint",
        "alert_date": "date",
        "customer_id": "bigint",
        "alert_type": "string",
        "status": "string",
        "severity": "string",
        "loaded_at": "timestamp_ntz",
    },
    "risk_rules": {
        "rule_name": "string",
        "rule_set": "string",
        "priority": "int",
        "risk_rating": "string",
        "min_sar_count": "int",
        "min_critical_count": "int",
        "min_escalated_count": "int",
        "min_total_alerts": "int",
        "output_category": "string",
    },
    "warehouse_metering": {
        "warehouse_name": "string",
        "start_time": "timestamp_ntz",
        "credits_used": "decimal(18,6)",
    },
    "service_metering": {
        "service_type": "string",
        "start_time": "timestamp_ntz",
        "credits_used": "decimal(18,6)",
    },
    "query_history": {
        "query_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_name": "string",
        "role_name": "string",
        "warehouse_name": "string",
        "query_type": "string",
        "query_text": "string",
        "execution_ms": "bigint",
        "bytes_scanned": "bigint",
        "cloud_credits": "decimal(18,6)",
    },
    "account_roles": {
        "role_name": "string",
        "created_on": "date",
        "is_system": "boolean",
        "comment": "string",
    },
    "account_objects": {
        "object_type": "string",
        "object_name": "string",
        "environment": "string",
    },
    "grants_to_roles": {
        "grantee_name": "string",
        "granted_to": "string",
        "privilege": "string",
        "granted_on": "string",
        "name": "string",
        "created_on": "date",
        "deleted_on": "date",
    },
    "grants_to_users": {
        "grantee_name": "string",
        "role": "string",
        "created_on": "date",
        "deleted_on": "date",
    },
    "column_catalog": {
        "table_name": "string",
        "column_name": "string",
        "data_type": "string",
        "is_nullable": "boolean",
        "max_length": "bigint",
        "is_key": "boolean",
    },
}

STAMPED_SOURCES = ("bank_transactions", "compliance_alerts")
USAGE_SOURCES = ("warehouse_metering", "service_metering", "query_history")
ACCESS_SOURCES = (
    "account_roles",
    "account_objects",
    "grants_to_roles",
    "grants_to_users",
)


@dataclass(frozen=True)
class BankSource:
    """Column roles and accepted values for a bank source. Key uniqueness is not enforced."""

    key: str
    date_column: str
    accepted: Mapping[str, Sequence[str]]
    money_column: str | None = None


BANK_SOURCES = {
    "bank_customers": BankSource(
        key="customer_id",
        date_column="onboarding_date",
        money_column="total_aum",
        accepted={
            "risk_rating": domain.RISK_RATINGS,
            "account_status": domain.ACCOUNT_STATUSES,
            "client_segment": domain.CLIENT_SEGMENTS,
        },
    ),
    "bank_transactions": BankSource(
        key="transaction_id",
        date_column="transaction_date",
        money_column="amount",
        accepted={
            "account_type": domain.ACCOUNT_TYPES,
            "transaction_type": domain.TRANSACTION_TYPES,
            "currency": domain.CURRENCIES,
            "branch_city": domain.BRANCH_CITIES,
            "business_line": domain.BUSINESS_LINES,
        },
    ),
    "compliance_alerts": BankSource(
        key="alert_id",
        date_column="alert_date",
        accepted={
            "alert_type": domain.ALERT_TYPES,
            "status": domain.ALERT_STATUSES,
            "severity": domain.SEVERITIES,
        },
    ),
}


class SchemaError(ValueError):
    """Raised when a table's columns or data types do not match the expected schema."""


def schema_ddl(name: str) -> str:
    """Return a source's declared schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
    )


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str], name: str
) -> None:
    """Raise ``SchemaError`` listing all missing or mistyped columns. Extra columns are allowed."""
    actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')} (expected {data_type})"
        for column, data_type in expected_types.items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")
