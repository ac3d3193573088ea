"""Quality filtering by the likelihood ratio between trusted documents and the raw corpus.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling", with a fixed
threshold in place of resampling. Unigrams and bigrams are hashed into buckets, and separate
multinomials are fitted to the trusted documents and the full corpus. A text's score is its mean
log-likelihood ratio. Everything runs as Spark SQL, in three scans, and no text is shuffled.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    pmod,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.functions.numbers import sum_if
from tallyhouse.llm.frames import bounded_sample, with_struct_fields
from tallyhouse.llm.text_rules import fails_base_rules, let, text_counts

NUM_BUCKETS = 2**16
MAX_TRUSTED_DOCS = 200_000
LOG_RATIO_THRESHOLD = -0.35

# A word, or a run of ASCII punctuation. Java matches listed characters far faster than ranges.
_PUNCTUATION = re.escape(string.punctuation)
_TOKEN = f"[^{string.whitespace}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"
_CLAUSE_END = r"[\n.,;:!?]"
_MIN_CLAUSE_LENGTH = 16
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Bucket and row weights are fixed-point integers, so their sums are exact in any order.
_UNITS_PER_NAT = 1_000
_FULL_ROW_WEIGHT = 10_000
_BIGRAM_FACTOR = 1_000_003


def _text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def _ngram_buckets(buckets: int) -> Column:
    """Hash the unigrams and bigrams of ``text`` into buckets. Each token is hashed only once."""
    tokens = regexp_extract_all(_text_or_empty(), lit(_TOKEN), 0)

    def with_bigrams(unigrams: Column) -> Column:
        def hash_bigram(second: Column, index: Column) -> Column:
            return (get(unigrams, index) * _BIGRAM_FACTOR + second) % buckets

        return concat(
            unigrams, transform(F.slice(unigrams, 2, size(unigrams)), hash_bigram)
        )

    return let(
        transform(tokens, lambda token: pmod(xxhash64(token), buckets)), with_bigrams
    )


def _array_literal(values: Sequence[int]) -> Column:
    """Build a constant array, sent to Spark as one string instead of one literal per value."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _collect_bucket_values(df: DataFrame, buckets: int) -> list[int]:
    """Collect (bucket, value) rows into a dense list, filling missing buckets with zero."""
    values = dict(df.collect())
    return [values.get(bucket, 0) for bucket in range(buckets)]


def _clause_buckets(buckets: int) -> Column:
    """Return the distinct hash buckets of ``text`` and of its clauses, skipping short clauses."""
    clauses = F.filter(
        split(_text_or_empty(), _CLAUSE_END), lambda x: length(x) >= _MIN_CLAUSE_LENGTH
    )
    hashed = transform(
        array_append(clauses, _text_or_empty()), lambda x: pmod(xxhash64(x), buckets)
    )
    return array_distinct(hashed)


def _row_weight(docs: DataFrame, buckets: int) -> Column:
    """Compute each row's weight in the multinomials, downweighting heavily duplicated rows.

    Otherwise such rows would inflate their own n-grams in the raw distribution and be rejected
    regardless of quality. Clauses are counted per hash bucket across all rows. If a row's median
    bucket count exceeds a cap of about twice the mean, its weight is scaled by ``cap / median``.
    This covers exact duplicates, and near duplicates that leave most clauses unchanged.
    """
    counts_df = (
        docs.select(explode_outer(_clause_buckets(buckets)).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    counts = _collect_bucket_values(counts_df, buckets)
    cap = 2 * (sum(counts) / buckets + 1)
    count_lookup = _array_literal(counts)
    sorted_counts = sort_array(
        transform(_clause_buckets(buckets), lambda i: get(count_lookup, i))
    )
    median = let(sorted_counts, lambda values: get(values, shiftright(size(values), 1)))
    return ceil(_FULL_ROW_WEIGHT * (cap / greatest(median, lit(cap))))


def fit_weights(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = NUM_BUCKETS,
    max_trusted: int = MAX_TRUSTED_DOCS,
) -> list[int]:
    """Return each bucket's log ratio of trusted to raw probability, in thousandths of a nat.

    The raw distribution covers every row of ``docs``. The target distribution covers documents in
    ``trusted_ids``, sampled down to ``max_trusted`` ids to bound the broadcast. It is smoothed
    towards the raw corpus by one pseudo-count per bucket on average, so without trusted text
    every weight is zero. Heavily duplicated rows are downweighted in both distributions.
    """
    sampled_ids = bounded_sample(
        trusted_ids.select("doc_id").distinct(), "doc_id", max_trusted
    )
    trusted_flags = broadcast(sampled_ids.withColumn("trusted", lit(True)))
    features = docs.select(
        "doc_id", _row_weight(docs, buckets), _ngram_buckets(buckets)
    )
    labelled = features.toDF("doc_id", "vote", "grams").join(
        trusted_flags, "doc_id", "left"
    )
    ngrams = labelled.select("trusted", "vote", explode_outer("grams").alias("bucket"))
    counts = (
        ngrams.filter(isnotnull("bucket"))
        .groupBy("bucket")
        .agg(
            (F.sum("vote") / _FULL_ROW_WEIGHT).alias("raw"),
            (sum_if(col("trusted"), "vote") / _FULL_ROW_WEIGHT).alias("target"),
        )
    )
    all_buckets = Window.partitionBy()
    raw_prob = col("raw") / F.sum("raw").over(all_buckets)
    target_prob = (col("target") + buckets * raw_prob) / (
        F.sum("target").over(all_buckets) + buckets
    )
    weight = F.round(_UNITS_PER_NAT * log(target_prob / raw_prob)).cast("int")
    return _collect_bucket_values(counts.select("bucket", weight), buckets)


def log_ratio(weights: Sequence[int]) -> Column:
    """Return the mean n-gram weight of ``text`` in nats, or zero if it has no n-grams."""
    weight_lookup = _array_literal(weights)

    def mean_weight(ngrams: Column) -> Column:
        total = aggregate(
            ngrams, lit(0).cast("long"), lambda acc, i: acc + get(weight_lookup, i)
        )
        return total / _UNITS_PER_NAT / greatest(size(ngrams), lit(1))

    return let(_ngram_buckets(len(weights)), mean_weight)


def evaluate_quality(
    docs: DataFrame, weights: Sequence[int], threshold: float = LOG_RATIO_THRESHOLD
) -> DataFrame:
    """Add the ``text_counts`` columns, ``base_failed``, ``kept`` and ``log_ratio`` to each row.

    A text is kept if it passes the base rules and scores at least ``threshold``. Null or empty text
    has zero counts and fails. Rows are evaluated independently on their full text, so duplicates
    get the same result and empty input stays empty. Input columns with these names are replaced.
    """

    def build_result(metrics: Column) -> Column:
        base_failed = fails_base_rules(metrics["counts"])
        return struct(
            *(metrics["counts"][name].alias(name) for name in _COUNT_COLUMNS),
            base_failed.alias("base_failed"),
            (~base_failed & (metrics["score"] >= threshold)).alias("kept"),
            metrics["score"].alias("log_ratio"),
        )

    text_metrics = struct(
        text_counts(_text_or_empty()).alias("counts"), log_ratio(weights).alias("score")
    )
    return with_struct_fields(docs, let(text_metrics, build_result))


def drop_low_quality(
    docs: DataFrame, weights: Sequence[int], threshold: float = LOG_RATIO_THRESHOLD
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with their columns unchanged."""
    base_failed = let(text_counts(_text_or_empty()), fails_base_rules)
    return docs.filter((log_ratio(weights) >= threshold) & ~base_failed)
