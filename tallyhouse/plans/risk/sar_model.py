"""Predict the probability that an alert results in a suspicious activity report (SAR).

A logistic regression is trained on closed alerts. It uses only features known at alert time: the
alert type and severity, the customer's risk rating, and the previous week's transactions.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit, when

from tallyhouse.domain import (
    ALERT_TYPES,
    NO_ACTION,
    RISK_RATINGS,
    SAR_FILED,
    SEVERITIES,
)
from tallyhouse.functions.numbers import zero_if_null, safe_divide, total
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import join_within_date_range, lookup_join
from tallyhouse.operators.sizing import checkpoint
from tallyhouse.plans.risk.categories import highest_risk_ratings

LOOKBACK_DAYS = 7

# Cash deposits at or above REPORTING_THRESHOLD must be reported. Deposits just below it, from
# NEAR_THRESHOLD up, are a classic sign of structuring (splitting a sum to avoid reporting).
REPORTING_THRESHOLD = 10_000
NEAR_THRESHOLD = 8_000


def _activity_counts() -> dict[str, Column]:
    abs_amount = F.abs("transaction_amount")
    txn_type = col("transaction_type")
    is_deposit = txn_type == "Deposit"
    is_large = abs_amount >= REPORTING_THRESHOLD
    return {
        "recent_transactions": count("*"),
        "near_threshold_deposits": count_if(
            is_deposit & ~is_large & (abs_amount >= NEAR_THRESHOLD)
        ),
        "large_deposits": count_if(is_deposit & is_large),
        "large_payments": count_if(txn_type.isin("Wire", "Withdrawal") & is_large),
    }


def _features() -> dict[str, Column]:
    levels = {
        "alert_type": ALERT_TYPES,
        "alert_severity": SEVERITIES,
        "risk_rating": RISK_RATINGS,
    }
    features = {
        f"{column}={value}": col(column).eqNullSafe(value).cast("double")
        for column, values in levels.items()
        for value in values
    }
    # Scale counts into [0, 1) so a clearing account with thousands of transactions cannot dominate.
    return features | {
        name: 1 - 1 / (1 + zero_if_null(name)) for name in _activity_counts()
    }


def alert_examples(
    alerts: DataFrame,
    customers: DataFrame,
    transactions: DataFrame,
    test_start_date: date,
) -> DataFrame:
    """Build the ``label``, ``split`` and model input columns for each staged alert.

    Closed alerts dated before ``test_start_date`` form the training set and later ones the test
    set; the rest are only scored. Features are computed once per customer and alert date, so a
    transaction joins to at most eight dates, regardless of how many alerts its customer has.
    """
    keys = ["customer_id", "alert_date"]
    alert_dates = alerts.select(*keys).distinct()
    recent_txns = join_within_date_range(
        alert_dates, transactions, *keys, "transaction_date", LOOKBACK_DAYS
    )
    activity = recent_txns.groupBy(*keys).agg(*alias_columns(_activity_counts()))
    ratings = highest_risk_ratings(customers)
    features = checkpoint(
        alert_dates.join(activity, keys, "left").join(ratings, "customer_id", "left")
    )

    status = col("alert_status")
    alert_date = col("alert_date")
    label = when(status == SAR_FILED, 1).when(status == NO_ACTION, 0)
    split = (
        when(label.isNull() | alert_date.isNull(), "score")
        .when(alert_date < lit(test_start_date), "train")
        .otherwise("test")
    )
    labelled_alerts = alerts.select(
        *keys,
        "alert_id",
        "alert_type",
        "alert_severity",
        split.alias("split"),
        label.alias("label"),
    )
    return lookup_join(labelled_alerts, features.rows, keys, lookup_size=features.size)


@dataclass(frozen=True)
class SarModel:
    """Fitted logistic regression coefficients: an intercept and weights keyed by feature name."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted SAR probability for rows of ``alert_examples``.

        Rounding to six decimal places hides floating-point noise from parallel summation.
        """
        features = _features()
        terms = (features[name] * weight for name, weight in self.weights.items())
        return F.round(1 / (1 + exp(-sum(terms, lit(self.intercept)))), 6)


def fit_sar_model(examples: DataFrame) -> SarModel:
    """Fit on the ``train`` split, falling back to the smoothed base rate if a class is missing."""
    train_df = examples.filter(col("split") == "train")
    row_count, positive_count = train_df.agg(count("*"), total("label")).first()
    if positive_count in (0, row_count):
        return SarModel(
            math.log((positive_count + 1) / (row_count - positive_count + 1)), {}
        )
    features = _features()
    vectors = train_df.select(
        "label", array_to_vector(array(*features.values())).alias("features")
    )
    # Regularisation carries the weight of a few rows, so it weakens as the training set grows.
    model = LogisticRegression(regParam=10 / row_count, tol=1e-5).fit(vectors)
    return SarModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def score_alerts(examples: DataFrame) -> DataFrame:
    """Fit the model and predict ``sar_probability`` for every alert."""
    checkpointed = checkpoint(examples).rows
    probability = fit_sar_model(checkpointed).probability().alias("sar_probability")
    return checkpointed.select(
        "alert_id", "alert_date", "customer_id", "split", "label", probability
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Compute ranking (``roc_auc``) and calibration metrics for the train and test splits.

    Scores have six decimal places, so aggregating by score leaves at most a million rows to rank.
    """
    score = col("sar_probability")
    positives = col("filed")
    negatives = col("cleared")
    counts_by_score = (
        scores.filter(col("split").isin("train", "test"))
        .groupBy("split", score)
        .agg(total("label").alias("filed"), total(1 - col("label")).alias("cleared"))
    )
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("split").orderBy(score))
        - negatives / 2
    )
    alert_count = F.sum(positives + negatives)
    squared_errors = positives * (1 - score) ** 2 + negatives * score**2
    return (
        counts_by_score.withColumn("outranked", negatives_below)
        .groupBy("split")
        .agg(
            alert_count.alias("alert_count"),
            safe_divide(F.sum(positives), alert_count).alias("sar_rate"),
            safe_divide(F.sum(score * (positives + negatives)), alert_count).alias(
                "mean_probability"
            ),
            safe_divide(
                F.sum(positives * col("outranked")),
                F.sum(positives).cast("double") * F.sum(negatives),
            ).alias("roc_auc"),
            safe_divide(F.sum(squared_errors), alert_count).alias("brier_score"),
        )
    )
