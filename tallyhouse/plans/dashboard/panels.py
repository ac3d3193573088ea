"""Dashboard panels. They read only pre-aggregated datasets, so changing a filter is cheap.

A selection of ``None`` disables the filter, and an empty selection matches no rows. Charts cannot
display null labels, so each panel excludes rows where its own dimension is null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tallyhouse.domain import RISK_RATINGS
from tallyhouse.functions.numbers import total, sum_if
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.ordering import (
    ascending,
    descending_with_tiebreakers,
    with_position,
)

Selection = Sequence[str] | None


def apply_filter(df: DataFrame, column: str, values: Selection) -> DataFrame:
    """Filter to rows where ``column`` is in ``values``, or keep all rows if ``values`` is None."""
    return df if values is None else df.filter(col(column).isin(*values))


def _rollups(df: DataFrame, dimensions: Sequence[str], measure: str) -> DataFrame:
    unpivoted = df.unpivot(measure, list(dimensions), "panel", "label")
    return (
        unpivoted.dropna().groupBy("panel", "label").agg(total(measure).alias(measure))
    )


def _pivot_measure(
    df: DataFrame, group_col: str, pivot_col: str, values: Sequence[str], measure: str
) -> DataFrame:
    filtered = apply_filter(df, pivot_col, values).filter(isnotnull(group_col))
    agg_exprs = [
        sum_if(col(pivot_col) == value, measure).alias(value.lower())
        for value in values
    ]
    return (
        filtered.groupBy(group_col).agg(*agg_exprs)
        if agg_exprs
        else filtered.select(group_col)
    )


def alert_panels(breakdown: DataFrame, severities: Selection) -> DataFrame:
    """Count the selected alerts by type, by severity and by status, largest first per panel."""
    filtered = apply_filter(breakdown, "severity", severities)
    totals = _rollups(filtered, ["alert_type", "severity", "status"], "alert_count")
    return with_position(
        totals, descending_with_tiebreakers("alert_count", "label"), by=["panel"]
    )


def customer_panels(distribution: DataFrame, segments: Selection) -> DataFrame:
    """Count the selected customers by risk rating and by segment."""
    filtered = apply_filter(distribution, "client_segment", segments)
    return _rollups(filtered, ["risk_rating", "client_segment"], "customer_count")


def alert_trend_matrix(trend: DataFrame, severities: Sequence[str]) -> DataFrame:
    """Pivot alert counts to one row per month and one column per selected severity."""
    return _pivot_measure(trend, "month", "severity", severities, "alert_count")


def segment_risk_matrix(distribution: DataFrame, segments: Selection) -> DataFrame:
    """Pivot alert totals to one row per selected segment and one column per risk rating."""
    filtered = apply_filter(distribution, "client_segment", segments)
    return _pivot_measure(
        filtered, "client_segment", "risk_rating", RISK_RATINGS, "total_alerts"
    )


def filter_options(alerts: DataFrame, customers: DataFrame) -> DataFrame:
    """List distinct severities and segments in ascending order, from datasets or raw sources."""
    values_by_dimension = {
        "severity": alerts.select(col("severity").alias("value")),
        "client_segment": customers.select(col("client_segment").alias("value")),
    }
    options = union_with_label("dimension", values_by_dimension).dropna().distinct()
    return with_position(options, ascending("value"), by=["dimension"])
