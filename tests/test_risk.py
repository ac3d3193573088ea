"""Tests for risk rules, and for both scoring models on held-out data and injected outliers."""

import math
from random import Random
from statistics import fmean

import pytest

from tallyhouse.plain_sql import plain_sql
from tallyhouse.plans.risk import jobs
from tallyhouse.plans.warehouse.jobs import mart_customer_risk_profile
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import make_alert_row, customer, make_transaction_row


def test_current_rule_set_matches_mart_risk_categories(spark, sample_source):
    columns = ["customer_id", "derived_risk_category"]
    categories_df = jobs.risk_category_from_rules(spark, sample_source).select(*columns)
    mart_df = mart_customer_risk_profile(spark, sample_source)
    assert_same_rows(categories_df, mart_df.select(*columns).collect())


def test_risk_category_defaults_to_minimal_without_rules(spark, source_of):
    source = source_of(
        bank_customers=[customer()],
        compliance_alerts=[make_alert_row("Closed - SAR Filed")],
    )
    expected = [(1, "Low", 1, 1, 0, 0, None, "Minimal")]
    assert_same_rows(jobs.risk_category_from_rules(spark, source), expected)


def test_large_rule_set_is_fully_applied(any_spark, source_of):
    base_rule = {"rule_set": "current", "output_category": "Low"}
    rules = [
        base_rule
        | {
            "rule_name": f"from {min_alerts}",
            "priority": -min_alerts,
            "min_total_alerts": min_alerts,
        }
        for min_alerts in range(1, 2_500)
    ]
    source = source_of(
        risk_rules=rules,
        bank_customers=[customer(1), customer(2, risk_rating=None), customer(3)],
        compliance_alerts=[make_alert_row(), *[make_alert_row(customer_id=2)] * 7],
    )
    result_df = jobs.risk_category_from_rules(any_spark, source).select(
        "customer_id", "rule_name"
    )
    assert_same_rows(result_df, [(1, "from 1"), (2, "from 7"), (3, None)])


def test_priority_ties_are_broken_by_rule_name(spark, source_of):
    base_rule = {"rule_set": "current", "priority": 1, "output_category": "Low"}
    rules = [base_rule | {"rule_name": name} for name in ("b", "B", "a")]
    source = source_of(bank_customers=[customer()], risk_rules=rules)
    assert jobs.risk_category_from_rules(spark, source).first().rule_name == "B"


def test_sar_model_meets_auc_and_calibration_targets_on_test_split(
    spark, sample_source
):
    test_rows = (
        jobs.sar_likelihood_model(spark, sample_source)
        .filter("split = 'test'")
        .collect()
    )
    neg_scores, pos_scores = (
        [r.sar_probability for r in test_rows if r.label == label] for label in (0, 1)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    assert auc >= 0.70
    assert (
        abs(fmean(neg_scores + pos_scores) - len(pos_scores) / len(test_rows)) <= 0.10
    )

    brier_score = fmean((row.sar_probability - row.label) ** 2 for row in test_rows)
    expected = (
        len(test_rows),
        len(pos_scores) / len(test_rows),
        fmean(neg_scores + pos_scores),
        auc,
        brier_score,
    )
    metrics = (
        jobs.sar_model_evaluation(spark, sample_source).filter("split = 'test'").first()
    )
    assert metrics[1:] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("source_name", ["awkward_source", "empty_source"])
def test_every_alert_is_labelled_and_scored(large_spark, request, source_name):
    source = request.getfixturevalue(source_name)
    scores_df = jobs.sar_likelihood_model(large_spark, source)
    assert_matches_sql(
        scores_df.drop("sar_probability"), plain_sql("alert_labels"), source
    )
    assert all(0 <= row.sar_probability <= 1 for row in scores_df.collect())


def test_future_data_does_not_leak_into_alert_scores(spark, source_of):
    tables = generate_edge_case_tables(seed=3)
    baseline_rows = (
        jobs.sar_likelihood_model(spark, source_of(**tables))
        .drop("split", "label")
        .collect()
    )

    def perturb_alert(row):
        in_training_period = row["alert_date"] and row["alert_date"] < jobs.TEST_FROM
        status = row["status"] if in_training_period else "Closed - SAR Filed"
        return row | {"status": status, "loaded_at": "2030-01-01"}

    tables["compliance_alerts"] = [
        perturb_alert(row) for row in tables["compliance_alerts"]
    ]
    tables["bank_transactions"] += [
        make_transaction_row(amount="9500", transaction_date="2026-04-28")
    ] * 9
    rescored_df = jobs.sar_likelihood_model(spark, source_of(**tables)).drop(
        "split", "label"
    )
    assert len({row.sar_probability for row in baseline_rows}) > 10
    assert_same_rows(rescored_df, baseline_rows)


def test_single_class_training_data_yields_smoothed_base_rate(spark, source_of):
    source = source_of(
        compliance_alerts=[make_alert_row("Closed - No Action")] * 3
        + [make_alert_row()]
    )
    assert_same_rows(
        jobs.sar_likelihood_model(spark, source)[["sar_probability"]], [(0.2,)] * 4
    )


def test_flags_injected_outliers_missed_by_global_threshold(any_spark, source_of):
    rng, customers, rows = Random(8), [], []
    for customer_id in range(40):
        segment, scale = ("Retail", 100) if customer_id % 2 else ("UHNWI", 100_000)
        typical_amount = scale * rng.lognormvariate(0, 0.5)
        customers.append(customer(customer_id, client_segment=segment))
        for _ in range(30):
            amount = f"{typical_amount * rng.lognormvariate(0, 0.3):.2f}"
            rows.append(
                make_transaction_row(
                    amount=amount, customer_id=customer_id, transaction_id=0
                )
            )
        if customer_id % 8 == 1:
            rows.append(
                make_transaction_row(
                    amount=f"{typical_amount * 80:.2f}", customer_id=customer_id
                )
            )
    source = source_of(bank_customers=customers, bank_transactions=rows)

    flagged_rows = (
        jobs.unusual_activity_scores(any_spark, source).filter("is_unusual").collect()
    )
    assert [row.transaction_id for row in flagged_rows] == [1] * 5
    assert all(
        row.transaction_amount < fmean(float(r["amount"]) for r in rows)
        for row in flagged_rows
    )


def test_transactions_with_non_null_amounts_get_finite_scores(
    spark, large_spark, awkward_source
):
    scores = jobs.unusual_activity_scores(large_spark, awkward_source).collect()
    assert len(scores) == len(generate_edge_case_tables(seed=1)["bank_transactions"])
    for row in scores:
        if row.transaction_amount is None:
            assert (row.unusual_score, row.is_unusual) == (None, False)
        else:
            assert math.isfinite(row.unusual_score)
    assert_same_rows(jobs.unusual_activity_scores(spark, awkward_source), scores)
