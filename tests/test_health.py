"""Tests for audit thresholds, routing after a failure, and report generation."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import desc, lit, month
from tallyhouse.plans.health import jobs, reports
from tallyhouse.plans.health.audits import CostLimits
from tallyhouse.plans.health.findings import (
    build_findings,
    route_findings,
    summarise_routes,
)
from tallyhouse.sources.tables import StoredTable
from tests.comparing import assert_same_rows
from tests.faults import Stopped, inject_publish_failure
from tests.tables import (
    customer,
    make_grant_row,
    make_metering_row,
    make_query_row,
    make_transaction_row,
)


def test_cost_thresholds_are_exclusive_and_configurable(spark, source_of):
    rows = [
        make_metering_row("2026-04-25", "0.9"),
        make_metering_row("2026-04-25", "0.9", name="OTHER"),
    ]
    queries = [make_query_row("2026-04-25", execution_ms=5000) for _ in range(3)]
    source = source_of(
        warehouse_metering=rows, service_metering=rows, query_history=queries
    )
    assert jobs.cost_audit(spark, source, days=1).isEmpty()

    findings_df = jobs.cost_audit(
        spark, source, days=2, limits=CostLimits(4.9, 0.29, 0.49)
    )
    expected = [
        ("slow_query_type", "SELECT", 5.0),
        ("slow_user", "U1", 5.0),
        ("costly_warehouse", "WH", 0.3),
        ("dominant_service", "WH", 0.5),
        ("dominant_service", "OTHER", 0.5),
        ("idle_days", "account", 1.0),
    ]
    assert_same_rows(findings_df.select("finding", "subject", "metric"), expected)
    assert all(row.action for row in findings_df.collect())


def test_service_share_is_not_rounded_before_threshold_check(spark, source_of):
    rows = [
        make_metering_row("2026-04-25", "5.000001"),
        make_metering_row("2026-04-25", "5", name="OTHER"),
    ]
    findings_df = jobs.cost_audit(spark, source_of(service_metering=rows))
    assert_same_rows(
        findings_df.filter("finding = 'dominant_service'").select("subject"), [("WH",)]
    )


def test_routing_requires_all_audits_to_complete(spark, empty_source, target):
    with inject_publish_failure(2, published=False), pytest.raises(Stopped):
        jobs.health_check_routing(spark, empty_source, target=target)
    with pytest.raises(FileNotFoundError):
        jobs.health_check_routing(spark, empty_source, target=target, route_only=True)
    assert not StoredTable(spark, target, "routing_log").exists


def test_empty_findings_yield_zero_total_and_max_score(spark):
    empty_df = build_findings("no_key", spark.range(1), lit("T"), "id")
    summary_df = summarise_routes(
        route_findings(empty_df.withColumn("audit", lit("cost")))
    )
    assert_same_rows(summary_df, [("total", None, None, None, 0)])
    assert_same_rows(reports.score(empty_df), [(100, 0, 0, 0, 0)])


def test_report_scores_by_finding_type_and_escapes_markdown_cells(spark):
    subjects_df = spark.createDataFrame(
        [("a|b\nc", 1234.5), ("d", 2.0)], "name string, size double"
    )
    findings_df = build_findings("duplicate_key", subjects_df, "name", "size")
    sections = [
        reports.Section("Largest", subjects_df, [desc("size")], limit=1),
        reports.Section("Nothing", subjects_df.limit(0), ["name"]),
    ]
    row = reports.build_report(
        "100% made up", findings_df, sections, "appendix"
    ).first()
    assert row[:5] == (75, 2, 0, 0, 0)
    assert row.markdown.startswith(
        "# 100% made up\n\n**Score: 75 of 100.** Findings: 2 critical"
    )
    expected_table = "| Name | Size |\n| --- | --- |\n| a\\|b c | 1,234.50 |"
    assert row.markdown.endswith(
        f"## Largest\n\n{expected_table}\n\n## Nothing\n\nNone."
    )


def test_writes_report_per_audit_with_all_recommendations(spark, sample_source, target):
    report_rows = jobs.health_check_reports(
        spark, sample_source, target=target
    ).collect()
    assert {row.audit for row in report_rows} == set(jobs.AUDITS)
    for row in report_rows:
        findings = StoredTable(spark, target, f"{row.audit}_findings").read().collect()
        assert 0 <= row.score < 100 and sum(row[2:6]) == len(findings)
        assert all(finding.action in row.markdown for finding in findings)
        for finding_type, subject_count in Counter(
            finding.finding for finding in findings
        ).items():
            assert f"| {finding_type} | 1 of {subject_count} |" in row.markdown
        appendix_path = re.search("All are listed in `(.*?)`", row.markdown)[1]
        appendix_df = spark.read.csv(
            f"{target}/{appendix_path}", header=True, escape='"', multiLine=True
        )
        assert_same_rows(
            appendix_df.select("finding", "subject"),
            [finding[:2] for finding in findings],
        )
        report_path = Path(target, "reports", "2026-04-25-1", f"{row.audit}.md")
        assert report_path.read_text(encoding="utf-8") == f"{row.markdown}\n"


def test_classifies_findings_as_new_resolved_or_open(spark, source_of, target):
    source = source_of(
        bank_customers=[customer()],
        bank_transactions=[
            make_transaction_row(amount="-1", loaded_at="2026-03-26 23:59"),
            make_transaction_row(amount="-1", loaded_at="2026-03-27"),
        ],
        account_roles=[
            {"role_name": name, "created_on": day, "is_system": False}
            for name, day in {
                "A": "2026-03-26",
                "B": "2026-01-01",
                "C": "2026-03-27",
            }.items()
        ],
        grants_to_users=[
            make_grant_row("U1", "A", created_on="2026-03-27"),
            make_grant_row("U1", "B", deleted_on="2026-03-27"),
        ],
        warehouse_metering=[make_metering_row("2026-02-25", "1")],
    )
    expected = [
        ("negative_amounts", "bank_transactions", "High", "open", 1.0, 2.0),
        ("duplicate_key", "bank_transactions", "Critical", "new", None, 1.0),
        ("missing_column", "compliance_alerts", "Medium", "open", 1.0, 1.0),
        ("unused_role", "A", "Low", "resolved", 1.0, None),
        ("unused_role", "B", "Low", "new", None, 1.0),
        ("unused_role", "C", "Low", "new", None, 1.0),
        ("idle_days", "account", "Medium", "open", 29.0, 30.0),
    ]
    with inject_publish_failure(2, published=False), pytest.raises(Stopped):
        jobs.finding_changes(spark, source, target=target)
    run_date = date(2026, 5, 1)
    same_date_df = jobs.finding_changes(
        spark, source, target=target, run_date=run_date, previous_date=run_date
    )
    assert_same_rows(same_date_df.select("status"), [("open",)] * 6)
    changes_df = jobs.finding_changes(spark, source, target=target, reuse_previous=True)
    assert_same_rows(changes_df.drop("audit"), expected)
    history_counts_df = (
        StoredTable(spark, target, "finding_history")
        .read()
        .groupBy(month("run_date"))
        .count()
    )
    assert_same_rows(history_counts_df, [(3, 4), (4, 6), (5, 6)])
