"""Tests for dashboard panels built from stored datasets with full, partial and empty filters."""

import pytest

from tallyhouse.domain import SEVERITIES
from tallyhouse.plain_sql import plain_sql
from tallyhouse.plans.dashboard import jobs, panels
from tallyhouse.sources.tables import StoredTable
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import make_alert_row, make_transaction_row


def test_panels_depend_only_on_stored_datasets(spark, awkward_source, target):
    first_run_rows = jobs.dashboard_refresh(
        spark, awkward_source, target=target
    ).collect()
    assert_same_rows(
        jobs.dashboard_refresh(spark, awkward_source, target=target), first_run_rows
    )
    breakdown_df, distribution_df, trend_df = (
        StoredTable(spark, target, name).read()
        for name in (
            "alert_breakdown",
            "customer_risk_distribution",
            "monthly_alert_trend",
        )
    )
    segments = ["HNWI", "UHNWI", "Institutional"]
    for name, panel_df in {
        "alert_panel_rollups": panels.alert_panels(breakdown_df, ["Critical", "High"]),
        "customer_panel_rollups": panels.customer_panels(distribution_df, segments),
        "alert_trend_pivot": panels.alert_trend_matrix(trend_df, SEVERITIES),
        "segment_risk_pivot": panels.segment_risk_matrix(distribution_df, None),
        "filter_options": panels.filter_options(breakdown_df, distribution_df),
    }.items():
        assert_matches_sql(panel_df, plain_sql(name), awkward_source)


@pytest.mark.parametrize(
    ("job", "selection"),
    [
        (jobs.alert_panel_rollups, "severities"),
        (jobs.alert_trend_pivot, "severities"),
        (jobs.customer_panel_rollups, "segments"),
        (jobs.segment_risk_pivot, "segments"),
    ],
)
def test_empty_filter_returns_no_rows(spark, awkward_source, job, selection):
    assert job(spark, awkward_source, **{selection: []}).isEmpty()


def test_null_dimension_excludes_alert_only_from_that_panel(spark, source_of):
    source = source_of(
        compliance_alerts=[make_alert_row(None), make_alert_row("Open", None)]
    )
    totals_df = jobs.alert_panel_rollups(spark, source, severities=None)
    expected = [
        ("alert_type", "Velocity", 2, 1),
        ("severity", "Low", 1, 1),
        ("status", "Open", 1, 1),
    ]
    assert_same_rows(totals_df, expected)


def test_non_positive_amounts_yield_null_volume_and_zero_trend(spark, source_of):
    source = source_of(
        bank_transactions=[
            make_transaction_row(amount="-5"),
            make_transaction_row(amount="0"),
        ]
    )
    assert_same_rows(jobs.dashboard_kpis(spark, source), [(2, 0, 0, None)])
    assert jobs.monthly_transaction_trend(spark, source).first().total_amount == 0
