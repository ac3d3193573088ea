"""Small edge-case source tables with many nulls, duplicates, ties, boundary values and key skew.

All data here, including the malformed text and the PII, is synthetic.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from random import Random

from tallyhouse import domain

# The last two sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_TEXTS = (
    None,
    "",
    "   ",
    "Zürich",
    "a-b",
    "memo " * 200,
    "Ａ",
    "\U0001d400",
)
_AMOUNTS = (
    None,
    "0.00",
    "-0.50",
    "0.01",
    "0.02",
    "100.00",
    "-30.00",
    "9500.00",
    "99999999999.99",
)
_CREDITS = (None, "0", "-5", "0.000001", "0.3", "20", "40", "60")
_ROLES = (
    *domain.ADMIN_ROLES,
    domain.SYSTEM_ROLE,
    "accountadmin",
    "Ａ",
    "\U0001d400",
    "U1",
)
_USERS = ("U1", "U2", "u1", "U 3", "Ａ", "\U0001d400", "R1")
_SQL_FRAGMENTS = (
    "SELECT 1",
    "drop table t",
    "Delete",
    "TRUNCATE",
    "dropped",
    "_",
    ";",
    ";",
    " ",
    "\n",
    "\t",
    "'",
    '"',
    "--",
    "/*",
    "*/",
    "000-12-3456",
    "1",
    "-",
    "0000111122223333",
    "a@example.org",
    "@",
    ".io",
    "\xa0",
    "٣",
)


class _RandomDataGenerator(Random):
    def table(
        self, rows: int, copies: bool = True, **columns: Callable | Sequence
    ) -> list[dict]:
        records = [
            {
                name: spec() if callable(spec) else self.choice(spec)
                for name, spec in columns.items()
            }
            for _ in range(rows)
        ]
        return records + self.choices(records, k=rows // 5 if copies else 0)

    def category(self, valid_values: Sequence[str]) -> Callable:
        def generate_value():
            value = self.choice(valid_values)
            dirty_values = (
                f" {value}  ",
                f"{value}\t",
                f"\xa0{value}",
                value.upper(),
                *_EDGE_CASE_TEXTS,
            )
            return value if self.random() < 0.8 else self.choice(dirty_values)

        return generate_value

    def skewed(self, values: Sequence) -> Callable:
        return lambda: values[0] if self.random() < 1 / 3 else self.choice(values)

    def day(self) -> date | None:
        days_back = self.choice(
            (None, -2, 0, 1, 2, 7, 8, 29, 30, 31, 90, 91, 100, 107, 500)
        )
        return (
            None if days_back is None else domain.RUN_DATE - timedelta(days=days_back)
        )

    def moment(self) -> datetime:
        """Return a timestamp near a period or load boundary, or inside a daylight-saving gap."""
        boundaries = (
            "03-01 00",
            "03-27 00",
            "03-29 02",
            "04-01 00",
            "04-10 09",
            "04-26 00",
        )
        seconds = self.choice(
            (-1e-6, 0, 0, 1e-6, 59, 60, 61, 120, 600, 601, 1200, 1800, 3600)
        )
        return datetime.fromisoformat(f"2026-{self.choice(boundaries)}") + timedelta(
            seconds=seconds
        )

    def text(self) -> str | None:
        fuzzed_sql = "".join(self.choices(_SQL_FRAGMENTS, k=self.randrange(9)))
        return self.choice(
            (None, "SELECT 1", "select 1", fuzzed_sql, fuzzed_sql, fuzzed_sql)
        )


def _generate_bank_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    customer_ids = rng.skewed([1, None, None, -1, *range(70)])
    return {
        "bank_customers": rng.table(
            70,
            customer_id=(None, 1, 1, *range(60)),
            risk_rating=rng.category(domain.RISK_RATINGS),
            account_status=rng.category(domain.ACCOUNT_STATUSES),
            onboarding_date=rng.day,
            total_aum=(
                None,
                "0.00",
                "-1.00",
                "10.01",
                "10.02",
                "1000000000.00",
                "1000000000.01",
            ),
            client_segment=rng.category(domain.CLIENT_SEGMENTS),
        ),
        "bank_transactions": rng.table(
            500,
            transaction_id=rng.skewed([7, None, *range(300)]),
            transaction_date=rng.day,
            account_type=rng.category(domain.ACCOUNT_TYPES),
            transaction_type=rng.category(domain.TRANSACTION_TYPES),
            amount=rng.skewed(("12.34", *_AMOUNTS)),
            currency=rng.category(domain.CURRENCIES),
            branch_city=rng.category(domain.BRANCH_CITIES[:2]),
            business_line=rng.category(domain.BUSINESS_LINES[:2]),
            customer_id=customer_ids,
            loaded_at=rng.moment,
        ),
        "compliance_alerts": rng.table(
            200,
            alert_id=(None, 1, 2, 3),
            alert_date=rng.day,
            customer_id=customer_ids,
            alert_type=rng.category(domain.ALERT_TYPES[:2]),
            status=rng.category(domain.ALERT_STATUSES),
            severity=rng.category(domain.SEVERITIES),
            loaded_at=("2026-02-01", "2026-03-01", "2026-04-01", "2026-04-01"),
        ),
        "risk_rules": rng.table(
            14,
            copies=False,
            rule_name=(f"rule {number}" for number in range(14)).__next__,
            rule_set=("current", "current", "candidate", "candidate", "retired"),
            priority=(1, 2, 3),
            risk_rating=(None, None, "High", "Low"),
            min_sar_count=(None, None, 0, 1),
            min_critical_count=(None, None, -1, 1),
            min_escalated_count=(None, None, 1),
            min_total_alerts=(None, 1, 3),
            output_category=domain.RISK_CATEGORIES,
        ),
    }


def _generate_usage_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    warehouses = ("WH", "wh", "WH 2", "Ａ")
    services = ("INGEST_FILES", "INGEST_LOGS", "REPLICATION", "_HIDDEN", "")
    metering = {"start_time": rng.moment, "credits_used": _CREDITS}
    return {
        "warehouse_metering": rng.table(
            60, warehouse_name=(*warehouses, "IDLE"), **metering
        ),
        "service_metering": rng.table(
            40, service_type=rng.skewed(services), **metering
        ),
        "query_history": rng.table(
            600,
            copies=False,
            query_id=iter(rng.sample(range(10_000), 600)).__next__,
            start_time=rng.moment,
            user_name=rng.skewed((*_USERS, None, *"ABCDEFGH")),
            role_name=(None, domain.TOP_ROLE, domain.TOP_ROLE, "accountadmin"),
            warehouse_name=rng.skewed((*warehouses, None, "UNMETERED")),
            query_type=rng.skewed(("SELECT", "select", None, *"ABCDEFGHIJ")),
            query_text=rng.text,
            execution_ms=rng.skewed(
                (0, None, -5, 1, 1_000, 5_000, 60_000, 60_000, 1_140_000)
            ),
            bytes_scanned=(None, 0, 2**20, 2**40),
            cloud_credits=(None, "0", "-0.01", "0.005", "0.01", "0.010001"),
        ),
    }


def _generate_access_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    roles = (*_ROLES, *(f"R{number}" for number in range(40)))
    object_types = ("DATABASE", "WAREHOUSE", "TABLE")
    object_names = [f"O{number}" for number in range(12)]
    dates = {
        "created_on": ("2026-01-01", "2026-03-27", "2026-03-29"),
        "deleted_on": (None, None, None, None, "2026-03-29", "2026-04-01"),
    }
    grantees = {
        "grantee_name": rng.skewed(roles),
        "granted_to": ("ROLE",) * 7 + ("USER",),
    }
    privileges = ("OWNERSHIP", "SELECT", "USAGE", "MONITOR", "select")
    environments = ("production", "production", "shared", "Production", None)
    role_grant = {"granted_to": "ROLE", "privilege": "USAGE", "granted_on": "ROLE"}
    cyclic_grants = [
        {
            "grantee_name": f"R{i}",
            "name": f"R{(i + 1) % 19}",
            "created_on": "2026-01-01",
            **role_grant,
        }
        for i in range(19)
    ]
    return {
        "account_roles": rng.table(
            42,
            copies=False,
            role_name=iter(rng.sample(roles, 42)).__next__,
            created_on=dates["created_on"],
            is_system=(True, False, False),
            comment=(None, "", "  ", "\t", "explained"),
        ),
        "account_objects": [
            {
                "object_type": object_type,
                "object_name": name,
                "environment": rng.choice(environments),
            }
            for object_type in object_types
            for name in object_names[:10]
        ],
        "grants_to_roles": [
            *cyclic_grants,
            *rng.table(
                40,
                **grantees,
                privilege=privileges,
                granted_on=["ROLE"],
                name=roles,
                **dates,
            ),
            *rng.table(
                250,
                **grantees,
                privilege=privileges,
                granted_on=(*object_types, "ACCOUNT"),
                name=rng.skewed(object_names),
                **dates,
            ),
        ],
        "grants_to_users": rng.table(
            40,
            grantee_name=(*_USERS, *"ABCDEFGH"),
            role=rng.skewed((*roles, "GONE")),
            **dates,
        ),
        "column_catalog": rng.table(
            30,
            copies=False,
            table_name=rng.skewed([f"DB.T{number}" for number in range(10)]),
            column_name=(f"C{number}" for number in range(30)).__next__,
            data_type=("VARCHAR", "VARCHAR", "varchar", "NUMBER"),
            is_nullable=(True, True, False),
            max_length=(None, 16_777_215, 16_777_216, 16_777_217),
            is_key=(None, False, False, True),
        ),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table."""
    rng = _RandomDataGenerator(seed)
    return (
        _generate_bank_tables(rng)
        | _generate_usage_tables(rng)
        | _generate_access_tables(rng)
    )
