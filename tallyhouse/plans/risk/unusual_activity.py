"""Anomaly scoring of transaction amounts against customer and peer group baselines.

A single global threshold would flag every large customer and no small ones. Instead, the log amount
is standardised within its peer group (segment, type and currency), giving ``segment_z``. That is
then standardised against the customer's other transactions, giving ``customer_z``. Baselines of
customers with little history are shrunk towards their peer group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from tallyhouse.domain import CLIENT_SEGMENTS, CURRENCIES, TRANSACTION_TYPES
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import checkpoint

# Number of pseudo-observations, with typical mean and variance, used to smooth each baseline.
PRIOR_WEIGHT = 3

_PEER_GROUP = ["peer_segment", "peer_type", "peer_currency"]


def _accepted_or_other(column: str, accepted_values: Sequence[str]) -> Column:
    return when(col(column).isin(*accepted_values), col(column)).otherwise("Other")


def _with_size_features(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        "*",
        log1p(F.abs("transaction_amount")).alias("size"),
        _accepted_or_other("transaction_type", TRANSACTION_TYPES).alias("peer_type"),
        _accepted_or_other("currency", CURRENCIES).alias("peer_currency"),
    )


def _compute_moments(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squares of log amounts per customer and peer group."""
    segments = customers.groupBy("customer_id").agg(
        F.min("client_segment").alias("client_segment")
    )
    return (
        features.groupBy("customer_id", "peer_type", "peer_currency")
        .agg(
            count("size").alias("n"),
            F.sum("size").alias("sum"),
            F.sum(col("size") ** 2).alias("squares"),
        )
        .join(segments, "customer_id", "left")
        .withColumn(
            "peer_segment", _accepted_or_other("client_segment", CLIENT_SEGMENTS)
        )
        .drop("client_segment")
    )


def _peer_baselines(moments: DataFrame) -> DataFrame:
    n = F.sum("n")
    mean = try_divide(F.sum("sum"), n)
    variance = (F.sum("squares") - n * mean**2 + PRIOR_WEIGHT) / (n + PRIOR_WEIGHT)
    return moments.groupBy(*_PEER_GROUP).agg(
        mean.alias("mean"), sqrt(variance).alias("spread")
    )


def _customer_baselines(moments_with_peers: DataFrame) -> DataFrame:
    """Derive ``segment_z`` moments from the log amount moments without rescanning transactions."""
    n, sums, sum_squares, mean, stddev = map(
        col, ("n", "sum", "squares", "mean", "spread")
    )
    return moments_with_peers.groupBy("customer_id", "peer_segment").agg(
        F.sum(n).alias("n"),
        F.sum((sums - n * mean) / stddev).alias("sum"),
        F.sum((sum_squares - 2 * mean * sums + n * mean**2) / stddev**2).alias(
            "squares"
        ),
    )


def _leave_one_out_z_score(z: Column) -> Column:
    """Standardise against the customer's other transactions, so an outlier cannot mask itself."""
    weight = col("n") - 1 + PRIOR_WEIGHT
    mean = (col("sum") - z) / weight
    variance = (col("squares") - z**2 + PRIOR_WEIGHT) / weight - mean**2
    return when(isnull("customer_id"), z).otherwise((z - mean) / sqrt(variance))


def score_transactions(
    transactions: DataFrame, customers: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Score every staged transaction. Null amounts get null scores and are not flagged.

    ``unusual_score`` is the root mean square of the two z-scores.
    """
    features = _with_size_features(transactions)
    moments = checkpoint(_compute_moments(features, customers))
    # Safe to broadcast: three low-cardinality keys give at most a few hundred peer groups.
    peer_baselines = broadcast(_peer_baselines(moments.rows))
    customer_baselines = checkpoint(
        _customer_baselines(moments.rows.join(peer_baselines, _PEER_GROUP))
    )
    with_baselines = lookup_join(
        features,
        customer_baselines.rows,
        ["customer_id"],
        nulls_match=True,
        lookup_size=customer_baselines.size,
    ).join(peer_baselines, _PEER_GROUP, "left")

    score = sqrt((col("segment_z") ** 2 + col("customer_z") ** 2) / 2)
    return (
        with_baselines.withColumn(
            "segment_z", (col("size") - col("mean")) / col("spread")
        )
        .withColumn("customer_z", _leave_one_out_z_score(col("segment_z")))
        .select(
            "transaction_id",
            "transaction_date",
            "customer_id",
            "peer_segment",
            "transaction_type",
            "currency",
            "transaction_amount",
            "segment_z",
            "customer_z",
            score.alias("unusual_score"),
            coalesce(score >= threshold, lit(False)).alias("is_unusual"),
        )
    )
