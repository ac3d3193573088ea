"""Alert status expressions and rules for deriving a customer's risk category from alerts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit, when

from tallyhouse.domain import CLOSED_STATUSES, ESCALATED, SAR_FILED

DEFAULT_RISK_CATEGORY = "Minimal"


def days_open(
    run_date: date, status_col: str = "alert_status", date_col: str = "alert_date"
) -> Column:
    """Return the age of an open alert in days, or null if its status is closed or unknown."""
    return when(
        ~col(status_col).isin(*CLOSED_STATUSES), datediff(lit(run_date), date_col)
    )


def is_escalated(status_col: str = "alert_status") -> Column:
    """Return whether an alert is escalated, or null if its status is null."""
    return col(status_col) == ESCALATED


def alert_counts() -> dict[str, Column]:
    """Return the named aggregates over staged alerts that risk rules can set thresholds on."""
    return {
        "total_alerts": count("*"),
        "critical_alert_count": count_if(col("alert_severity") == "Critical"),
        "escalated_alert_count": count_if(is_escalated()),
        "sar_filed_count": count_if(col("alert_status") == SAR_FILED),
    }


@dataclass(frozen=True)
class RiskRule:
    """A rule that assigns a risk category based on minimum alert counts and an optional rating."""

    name: str
    category: str
    minimums: Mapping[str, int] = field(default_factory=dict)
    rating: str | None = None

    def matches(self) -> Column:
        """Build the rule's predicate over ``risk_rating`` and the ``alert_counts`` columns."""
        conditions = [
            col(count_col) >= minimum for count_col, minimum in self.minimums.items()
        ]
        if self.rating is not None:
            conditions.append(col("risk_rating") == self.rating)
        return reduce(and_, conditions, lit(True))


# The bank's standard risk rules, in order of precedence.
DEFAULT_RISK_RULES = (
    RiskRule("reported", "Critical", {"sar_filed_count": 1}),
    RiskRule("repeatedly_critical", "Critical", {"critical_alert_count": 3}),
    RiskRule("rated_high_and_alerted", "High", {"total_alerts": 1}, rating="High"),
    RiskRule("often_alerted", "High", {"total_alerts": 5}),
    RiskRule("repeatedly_escalated", "High", {"escalated_alert_count": 2}),
    RiskRule("rated_high", "Medium", rating="High"),
    RiskRule("alerted_again", "Medium", {"total_alerts": 2}),
    RiskRule("alerted", "Low", {"total_alerts": 1}),
)


def derived_risk_category(rules: Sequence[RiskRule] = DEFAULT_RISK_RULES) -> Column:
    """Return the category of the first matching rule, defaulting to ``Minimal``."""
    categories = [when(rule.matches(), rule.category) for rule in rules]
    return coalesce(*categories, lit(DEFAULT_RISK_CATEGORY))
