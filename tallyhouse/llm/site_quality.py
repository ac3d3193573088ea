"""A document quality classifier with empirical Bayes priors for the source site.

A logistic regression scores each text independently. Its probabilities are then summed per host and
per path within the host. The proportion of good documents at each level has a beta prior centred on
the parent level, with a strength estimated from the between-group variance. A large site's estimate
is thus dominated by its own data, while a sparse site's is shrunk towards the corpus mean. The
deepest level's estimate is the prior, which is updated with the document's own evidence.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    least,
    lit,
    log,
    regexp_extract,
    to_json,
    try_divide,
)

from tallyhouse.llm.batches import MEGABYTE, map_texts, get_utf8_buffers
from tallyhouse.llm.frames import bounded_sample, save
from tallyhouse.llm.url_rules import extract_host, extract_path
from tallyhouse.operators.joins import join_lookup

MAX_LABELLED_DOCS = 50_000

# Byte classes whose proportions are features. Lowercase letters and non-ASCII bytes are the rest.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-?",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\n",
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 3
_NEWTON_STEPS = 25
_MIN_CORRELATION = 1e-6


def url_levels(url: Column) -> list[Column]:
    """Return a URL's host and the first directory of its path."""
    return [extract_host(url), regexp_extract(extract_path(url), "^/([^/]*)/", 1)]


def text_features(texts: pa.Array) -> pa.Array:
    """Compute byte class, length and compression ratio features for each text."""
    offsets, data = get_utf8_buffers(texts)
    class_masks = np.array(
        [np.isin(np.arange(256), list(byte_class)) for byte_class in _BYTE_CLASSES],
        float,
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    buffers = np.split(data, offsets[1:-1])
    counts = (
        np.array([np.bincount(buffer, minlength=256) for buffer in buffers])
        @ class_masks.T
    )
    compressed_sizes = np.array([len(compress(buffer)) for buffer in buffers])
    sizes = np.diff(offsets) + 1
    log_ratio = np.log(np.minimum(compressed_sizes / sizes, 1))
    features = np.column_stack(
        [np.sqrt(counts / sizes[:, None]), np.log(sizes), sizes**-0.5, log_ratio]
    )
    return pa.FixedSizeListArray.from_arrays(features.ravel(), _NUM_FEATURES).cast(
        pa.list_(pa.float64())
    )


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression with Newton's method and return its intercept and weights."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    inputs = np.column_stack([np.ones(len(targets)), (features - mean) / scale])
    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, inputs.T @ (probs - targets) + weights)
    coefs = weights[1:] / scale
    return np.concatenate([[weights[0] - coefs @ mean], coefs])


def _fit_classifier(
    df: DataFrame, labels: DataFrame, max_labelled: int
) -> tuple[Column, float]:
    """Return the predicted log odds that a row is good, and the training set's base log odds."""
    valid_labels = labels.select(
        "doc_id", (col("quality") > 0).cast("double").alias("good")
    ).dropna()
    sample = bounded_sample(valid_labels.distinct(), "doc_id", max_labelled)
    joined = df.join(broadcast(sample), "doc_id").select("doc_id", "good", "features")
    examples = joined.distinct().orderBy(*joined.columns).limit(max_labelled).toArrow()
    targets = examples["good"].to_numpy()
    base_log_odds = float(
        np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    )
    if len(np.unique(targets)) < 2:
        return lit(base_log_odds), base_log_odds
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(targets), -1)
    )
    intercept, *coefs = _fit_logistic(features, targets).tolist()
    terms = (col("features")[i] * coef for i, coef in enumerate(coefs))
    return sum(terms, lit(intercept)), base_log_odds


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _estimate_prior_strength(df: DataFrame) -> float:
    """Estimate the effective sample size of the ``site`` prior by the method of moments.

    Under a beta prior of strength ``k``, the residuals of two documents from one site, relative to
    the parent level, have correlation ``1 / (k + 1)``. Each document counts once in the estimate.
    """
    residual = col("chance") - col("prior")
    count = col("documents")
    site_stats = df.groupBy("site").agg(
        F.count("*").alias("documents"),
        (F.sum(residual) ** 2 - F.sum(residual**2)).alias("products"),
        F.sum(col("prior") * (1 - col("prior"))).alias("variance"),
    )
    moment_ratio = try_divide(F.sum(col("products") / (count - 1)), F.sum("variance"))
    correlation = site_stats.filter(count > 1).agg(moment_ratio).first()[0] or 0
    return 1 / min(max(correlation, _MIN_CORRELATION), 0.5) - 1


def with_site_priors(df: DataFrame, depth: int) -> DataFrame:
    """Add ``priors``, the expected proportion of good documents in the corpus and at each level.

    Requires the columns ``chance`` (probability of being good) and ``levels`` (level names). Site
    totals are leave-one-out, so a document's own evidence is not counted twice.
    """
    global_prior = df.agg(
        (coalesce(F.sum("chance"), lit(0)) + 1) / (F.count("*") + 2)
    ).first()[0]
    aggregates = F.sum("chance").alias("good"), F.count("*").alias("documents")
    result = df.withColumns(
        {"prior": lit(global_prior), "priors": array(lit(global_prior))}
    )
    for level in range(1, depth + 1):
        site_key = to_json(F.slice("levels", 1, level)).alias("site")
        result = result.withColumn("site", site_key)
        strength = _estimate_prior_strength(result)
        alpha = greatest(col("good") - col("chance"), lit(0)) + strength * col("prior")
        prior = alpha / (col("documents") - 1 + strength)
        joined = join_lookup(
            result, save(df.groupBy(site_key).agg(*aggregates)), ["site"]
        )
        result = joined.withColumns(
            {"prior": prior, "priors": array_append("priors", prior)}
        )
        result = result.drop("good", "documents")
    return result.drop("site", "prior")


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column],
    threshold: float = 0.5,
    max_labelled: int = MAX_LABELLED_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``kept``, ``text_score`` and ``priors`` for every row.

    ``levels`` defines the site hierarchy, broadest first (see ``url_levels``). The classifier is
    fitted on at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1); site
    totals cover all documents. The threshold is inclusive.

    Null text is treated as empty, a null level forms its own site, and null labels are ignored.
    Unless both classes are present, all texts get the same score. Duplicate rows are all returned
    and all count towards their site. Other columns are ignored, and empty input gives empty output.
    """
    level_names = array(*(level.cast("string") for level in levels)).alias("levels")
    features = map_texts(lambda: text_features, "array<double>", MEGABYTE).alias(
        "features"
    )
    featurized = save(docs.select("doc_id", level_names, features)).rows
    log_odds, base_log_odds = _fit_classifier(featurized, labels, max_labelled)
    scored = featurized.select(
        "doc_id",
        "levels",
        _sigmoid(log_odds).alias("chance"),
        (log_odds - base_log_odds).alias("evidence"),
    )
    prior = least(greatest(element_at("priors", -1), lit(1e-12)), lit(1 - 1e-12))
    score = F.round(_sigmoid(col("evidence") + log(prior / (1 - prior))), 9)
    return with_site_priors(scored, len(levels)).select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("kept"),
        col("chance").alias("text_score"),
        "priors",
    )
