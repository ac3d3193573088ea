"""Domain constants: accepted category values and the names used in business rules."""

from datetime import date

# Default reporting date for jobs. It is fixed so that results are reproducible.
RUN_DATE = date(2026, 4, 25)

# Accepted values for categorical columns.
RISK_RATINGS = ("High", "Medium", "Low")
ACCOUNT_STATUSES = ("Active", "Inactive", "Dormant", "Closed")
CLIENT_SEGMENTS = ("Retail", "HNWI", "UHNWI", "Institutional")
ACCOUNT_TYPES = ("Checking", "Savings", "Credit Card", "Brokerage", "Loan")
TRANSACTION_TYPES = (
    "Deposit",
    "Withdrawal",
    "Transfer",
    "Wire",
    "ACH",
    "Check",
    "ATM",
    "Fee",
    "Interest",
    "Dividend",
)
CURRENCIES = ("USD", "EUR", "GBP", "JPY", "CHF")
BRANCH_CITIES = (
    "New York",
    "San Francisco",
    "Chicago",
    "London",
    "Zurich",
    "Hong Kong",
    "Singapore",
    "Toronto",
)
BUSINESS_LINES = ("Retail", "Private Banking", "Wealth Mgmt", "Institutional")
ALERT_TYPES = (
    "Sanctions Match",
    "Structuring",
    "Large Cash",
    "Velocity",
    "Geo Anomaly",
    "Unusual Pattern",
)
ALERT_STATUSES = (
    "Open",
    "Under Review",
    "Escalated",
    "Closed - SAR Filed",
    "Closed - No Action",
)
SEVERITIES = ("Critical", "High", "Medium", "Low")
RISK_CATEGORIES = ("Critical", "High", "Medium", "Low", "Minimal")

# Transaction types that count as inflows and outflows. All others are neutral.
CREDIT_TYPES = ("Deposit", "Interest", "Dividend")
DEBIT_TYPES = ("Withdrawal", "Fee", "ATM")

# Statuses used in business rules. A SAR is a suspicious activity report.
ESCALATED = "Escalated"
SAR_FILED = "Closed - SAR Filed"
NO_ACTION = "Closed - No Action"
CLOSED_STATUSES = (SAR_FILED, NO_ACTION)
INACTIVE_ACCOUNT_STATUSES = ("Inactive", "Dormant", "Closed")

# The platform's built-in roles. The top-level role should inherit the other two.
TOP_ROLE = "ACCOUNTADMIN"
SECURITY_ROLE = "SECURITYADMIN"
SYSTEM_ROLE = "SYSADMIN"
ADMIN_ROLES = (TOP_ROLE, SECURITY_ROLE)

# Read-only privileges, and the object types whose ownership is audited.
READ_ONLY_PRIVILEGES = ("SELECT", "USAGE", "REFERENCES", "MONITOR")
OWNED_OBJECT_TYPES = ("DATABASE", "WAREHOUSE")

# Credit budget per warehouse per calendar month, and the usage percentage that triggers a warning.
MONTHLY_BUDGET = 100
BUDGET_WARNING_PCT = 80
