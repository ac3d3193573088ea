"""Test text statistics against brute force, and likelihood-ratio scoring on held-out labels."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import jobs
from tallyhouse.llm.inputs import load_trusted_ids
from tallyhouse.llm.likelihood_ratio import (
    drop_low_quality,
    fit_weights,
    evaluate_quality,
)
from tallyhouse.sources.readers import read_table
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    run_reference_sql,
    generate_words,
)


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + step
        for n, gram in enumerate(trigrams)
        if counts[gram] > 1
        for step in range(3)
    }
    n_symbols, n_duplicate_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated),
        failed,
        not failed,
    )


def test_counts_match_brute_force_on_edge_cases_and_at_thresholds(spark):
    rng = Random(2)
    texts = ["".join(rng.choices("ab#  \n", k=length)) for length in range(0, 400, 9)]
    texts += [" ".join(generate_words(n, 1)) for n in (49, 50)]
    texts += [
        " ".join(generate_words(25, 1) * 2 + generate_words(n, 2)) for n in (49, 50)
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    docs = documents(spark, rows).withColumns({"kept": lit("x"), "a.b": lit(1)})
    expected = [(*row, 1, *reference_counts(row[1] or ""), 0.0) for row in rows]
    assert_same_rows(evaluate_quality(docs, [0]), expected)
    expected_kept = [(*row[:2], "x", 1) for row in expected if row[-2]]
    assert_same_rows(drop_low_quality(docs, [0], threshold=0), expected_kept)


def test_score_is_mean_smoothed_log_ratio(spark):
    docs = documents(spark, [(1, "a " * 1_000), (2, "b " * 1_000), (None, None)])
    weights = fit_weights(docs, docs.filter("doc_id = 1"), buckets=1_024)
    scores = [
        row.log_ratio
        for row in evaluate_quality(docs, weights).orderBy("doc_id").collect()
    ]
    expected = [
        0,
        *(math.log((count + 512) / (1_999 + 1_024) / 0.5) for count in (1_999, 0)),
    ]
    assert scores == pytest.approx(expected, abs=1e-3)


def test_empty_input_returns_zero_weights_and_no_rows(spark):
    empty_docs = documents(spark, [])
    weights = fit_weights(empty_docs, empty_docs, buckets=8)
    assert weights == [0] * 8 and evaluate_quality(empty_docs, weights).collect() == []


def test_predictions_match_held_out_labels(spark, sample_source):
    docs, labels = (
        read_table(spark, sample_source, name) for name in ("documents", "labels")
    )
    weights = fit_weights(
        docs, load_trusted_ids(spark, sample_source).filter("doc_id % 4 > 0")
    )
    predictions = evaluate_quality(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), weights
    ).collect()
    correct = [
        row.kept == bool(row.quality) for row in predictions if not row.base_failed
    ]
    assert sum(correct) >= 0.98 * len(correct)


@pytest.mark.parametrize("quality, edits", [(1, 0), (1, 3), (0, 0)])
def test_predictions_are_stable_when_a_third_of_rows_duplicate_one_text(
    spark, sample_source, quality, edits
):
    docs, labels = (
        read_table(spark, sample_source, name) for name in ("documents", "labels")
    )
    docs, trusted_ids = docs.select("doc_id", "text"), load_trusted_ids(
        spark, sample_source
    )
    baseline = evaluate_quality(
        docs.join(labels, "doc_id"), fit_weights(docs, trusted_ids)
    ).collect()
    candidates = (row for row in baseline if row.n_words >= 150 and not row.base_failed)
    original = min(row for row in candidates if row.quality == quality)

    def make_variant(seed):
        words = original.text.split(" ")
        for position, word in zip(
            Random(seed).sample(range(len(words)), edits), generate_words(edits, seed)
        ):
            words[position] = word
        return " ".join(words)

    skewed_docs = docs.union(
        documents(spark, [(-n, make_variant(n)) for n in range(1, docs.count() // 2)])
    )
    predictions = evaluate_quality(skewed_docs, fit_weights(skewed_docs, trusted_ids))
    kept_by_id = dict(predictions.select("doc_id", "kept").collect())
    assert {kept_by_id[doc_id] for doc_id in kept_by_id if doc_id < 0} == {
        bool(quality)
    }
    assert [row.doc_id for row in baseline if row.kept != kept_by_id[row.doc_id]] == []


def test_job_matches_reference_sql_without_python_udfs_or_exchanges(
    spark, sample_source
):
    actual = jobs.evaluate_document_quality(spark, sample_source)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(actual))
    assert_same_rows(
        actual.drop("kept", "log_ratio"),
        run_reference_sql("text_counts", sample_source),
    )
