"""Helpers for building small source tables. All values are synthetic test data."""

import itertools
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(13,2)": pa.decimal128(13, 2),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
}
_query_ids = itertools.count(1)


def _parse_value(value, data_type: str):
    """Parse date, timestamp and decimal strings so tests can use string literals."""
    if not isinstance(value, str) or data_type == "string":
        return value
    parsers = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
    return parsers.get(data_type, Decimal)(value)


def append_source_file(
    source_dir: Path | str, name: str, rows: Sequence[Mapping]
) -> None:
    """Append rows to a source table as a new Parquet file."""
    columns = {
        column: pa.array(
            [_parse_value(row.get(column), dtype) for row in rows], _ARROW_TYPES[dtype]
        )
        for column, dtype in SCHEMAS[name].items()
    }
    table_dir = Path(source_dir, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(columns), table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_source(source_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all source tables with up to 200 rows per file. Omitted tables are written empty."""
    for name in SCHEMAS:
        rows = tables.pop(name, [])
        for start in range(0, max(len(rows), 1), 200):
            append_source_file(source_dir, name, rows[start : start + 200])
    assert not tables, f"unknown tables {list(tables)}"
    return str(source_dir)


def customer(customer_id=1, **changes) -> dict:
    return {
        "customer_id": customer_id,
        "risk_rating": "Low",
        "account_status": "Active",
        "onboarding_date": "2020-01-01",
        "total_aum": "1000.00",
        "client_segment": "Retail",
    } | changes


def make_transaction_row(
    transaction_type="Deposit", amount="100.00", **changes
) -> dict:
    return {
        "transaction_id": 1,
        "transaction_date": "2026-01-05",
        "account_type": "Checking",
        "transaction_type": transaction_type,
        "amount": amount,
        "currency": "USD",
        "branch_city": "London",
        "business_line": "Retail",
        "customer_id": 1,
        "loaded_at": "2026-01-05 10:00",
    } | changes


def make_alert_row(status="Open", severity="Low", **changes) -> dict:
    return {
        "alert_id": 1,
        "alert_date": "2026-01-05",
        "customer_id": 1,
        "alert_type": "Velocity",
        "status": status,
        "severity": severity,
        "loaded_at": "2026-01-05 10:00",
    } | changes


def make_metering_row(start_time, credits_used, name="WH") -> dict:
    """Build a row for `warehouse_metering` or `service_metering`."""
    name_fields = {"warehouse_name": name, "service_type": name}
    return name_fields | {"start_time": start_time, "credits_used": credits_used}


def make_query_row(start_time="2026-04-01 10:00", **changes) -> dict:
    return {
        "query_id": next(_query_ids),
        "start_time": start_time,
        "user_name": "U1",
        "role_name": "PUBLIC",
        "warehouse_name": "WH",
        "query_type": "SELECT",
        "query_text": "SELECT 1",
        "execution_ms": 0,
        "bytes_scanned": 0,
        "cloud_credits": "0",
    } | changes


def make_grant_row(
    grantee_name, name, granted_on="ROLE", privilege="USAGE", **changes
) -> dict:
    """Build a row for `grants_to_roles` or `grants_to_users`."""
    return {
        "grantee_name": grantee_name,
        "granted_to": "ROLE",
        "privilege": privilege,
        "granted_on": granted_on,
        "name": name,
        "role": name,
        "created_on": "2026-01-01",
    } | changes
