"""Entry points for risk rules, investigations and scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import RUN_DATE
from tallyhouse.plans.risk import categories, investigation, sar_model, unusual_activity
from tallyhouse.plans.warehouse import staging
from tallyhouse.plans.warehouse.compliance import enrich_alerts
from tallyhouse.sources.readers import read_source, read_sources

# Closed alerts from this date onward form the holdout test set for the SAR likelihood model.
TEST_FROM = date(2026, 2, 1)


def _read_staged_customers(spark: SparkSession, source: str) -> DataFrame:
    return staging.stage_customers(read_source(spark, source, "bank_customers"))


def _read_staged_transactions(spark: SparkSession, source: str) -> DataFrame:
    return staging.stage_transactions(read_source(spark, source, "bank_transactions"))


def _read_cleaned_alerts(spark: SparkSession, source: str) -> DataFrame:
    return staging.clean_alerts(read_source(spark, source, "compliance_alerts"))


def risk_category_from_rules(
    spark: SparkSession, source: str, *, rule_set: str = "current"
) -> DataFrame:
    """Categorise each customer using the risk team's rule table, and report the applied rule."""
    rules = read_source(spark, source, "risk_rules")
    return categories.categorise(
        _read_staged_customers(spark, source),
        _read_cleaned_alerts(spark, source),
        rules,
        rule_set,
    )


def risk_rule_comparison(
    spark: SparkSession,
    source: str,
    *,
    current: str = "current",
    candidate: str = "candidate"
) -> DataFrame:
    """Report the customer counts and total assets that a candidate rule set would recategorise."""
    staged_tables = _read_staged_customers(spark, source), _read_cleaned_alerts(
        spark, source
    )
    rules = read_source(spark, source, "risk_rules")
    return categories.compare_rule_sets(*staged_tables, rules, current, candidate)


def risk_category_history(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the risk category history of each customer with alerts, as validity periods."""
    return categories.category_history(
        _read_staged_customers(spark, source), _read_cleaned_alerts(spark, source)
    )


def link_alerts_to_transactions(
    spark: SparkSession, source: str, *, days_before: int = 7, days_after: int = 0
) -> DataFrame:
    """Join each alert to its customer's transactions in a date range (default: the prior week)."""
    alerts, transactions = read_sources(
        spark, source, "compliance_alerts", "bank_transactions"
    )
    return investigation.link_alerts(alerts, transactions, days_before, days_after)


def alert_aging(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report alert volume, backlog age and escalation rate per client segment and severity."""
    enriched_alerts = enrich_alerts(
        _read_cleaned_alerts(spark, source),
        _read_staged_customers(spark, source),
        run_date,
    )
    return investigation.summarise_alert_backlog(enriched_alerts)


def cash_flow_direction(spark: SparkSession, source: str) -> DataFrame:
    """Summarise cash flows by transaction type and amount sign to expose credit/debit mismatches."""
    return investigation.flows_by_direction(_read_staged_transactions(spark, source))


def sar_likelihood_model(
    spark: SparkSession, source: str, *, test_from: date = TEST_FROM
) -> DataFrame:
    """Estimate each alert's probability of a suspicious activity report (SAR), for triage."""
    staged_tables = (
        _read_cleaned_alerts(spark, source),
        _read_staged_customers(spark, source),
        _read_staged_transactions(spark, source),
    )
    return sar_model.score_alerts(sar_model.alert_examples(*staged_tables, test_from))


def sar_model_evaluation(
    spark: SparkSession, source: str, *, test_from: date = TEST_FROM
) -> DataFrame:
    """Evaluate the SAR likelihood model's ranking and calibration on the training and test sets."""
    return sar_model.evaluate_scores(
        sar_likelihood_model(spark, source, test_from=test_from)
    )


def unusual_activity_scores(
    spark: SparkSession, source: str, *, threshold: float = 3.0
) -> DataFrame:
    """Compute anomaly scores for each transaction amount relative to its customer and segment."""
    staged_tables = _read_staged_transactions(spark, source), _read_staged_customers(
        spark, source
    )
    return unusual_activity.score_transactions(*staged_tables, threshold)
