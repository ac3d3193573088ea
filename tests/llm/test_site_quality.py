"""Test classifier accuracy on held-out labels and shrinkage of site priors."""

import pytest
from pyspark.sql.functions import array, col, lit

from tallyhouse.llm.site_quality import score_documents, url_levels, with_site_priors
from tallyhouse.sources.readers import read_table
from tests.comparing import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, table, generate_words


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id="int64", quality="int32")


def test_predictions_match_held_out_labels(spark, sample_source):
    docs, labels = (
        read_table(spark, sample_source, name) for name in ("documents", "labels")
    )
    scores = score_documents(
        docs, labels.filter("doc_id % 2 = 0"), [col("source"), col("lang")]
    )
    predictions = scores.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert sum(row.kept == bool(row.quality) for row in predictions) >= 0.97 * len(
        predictions
    )


def test_priors_track_site_mean_for_large_sites_and_shrink_for_sparse_sites(
    large_spark,
):
    sites = (
        [("good", "a", 1.0)] * 300
        + [("bad", "a", 0.0)] * 300
        + [("bad", "b", 1.0)] * 40
    )
    sites += [("mixed", None, n % 2.0) for n in range(300)]
    sites += [("sparse", "a", 0.0)] * 2 + [(None, "single", 0.0)]
    scores = table(large_spark, sites, host="string", path="string", chance="double")
    scores_with_priors = with_site_priors(
        scores.withColumn("levels", array("host", "path")), 2
    )
    priors = {row[:2]: row.priors for row in scores_with_priors.collect()}
    global_prior = 491 / 945
    assert priors[None, "single"] == pytest.approx([global_prior] * 3)
    assert priors["bad", "a"][1] < priors["sparse", "a"][1] < global_prior
    assert priors["bad", "a"][2] < 0.05 and priors["good", "a"][2] > 0.95
    assert priors["bad", "b"][1] < 0.2 and priors["bad", "b"][2] > 0.8


def test_site_prior_determines_prediction_for_ambiguous_text(spark):
    good = " ".join(generate_words(99, 1))
    spam = "$$$ !!! " * 99
    ambiguous = "WORD 12345 " * 50
    rows = [(good, "one", 1)] * 40 + [(spam, "two", 0)] * 40
    rows += [(ambiguous, "x", n) for n in (0, 1)] * 5
    rows += [(ambiguous, "one", None), (ambiguous, "two", None)]
    pages = [
        (n, text, f"http://{host}.test/a/{n}") for n, (text, host, _) in enumerate(rows)
    ]
    docs = table(spark, pages, doc_id="int64", text="string", url="string")
    labels = make_labels_df(spark, [(n, row[2]) for n, row in enumerate(rows)])
    good_site, bad_site = (
        score_documents(docs, labels, url_levels(col("url"))).sort("doc_id").tail(2)
    )
    assert (
        good_site.text_score == bad_site.text_score
        and good_site.kept
        and not bad_site.kept
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (0, 0), (3, 1), (3, None), (None, 1), (10, 1)]]
)
def test_scores_all_edge_case_rows(spark, labels):
    docs = documents(spark, make_edge_case_rows()).withColumns(
        {"score": lit("x"), "levels": lit(None)}
    )
    scored = score_documents(
        docs, make_labels_df(spark, labels), [col("levels")]
    ).collect()
    assert_same_rows(
        [row[:1] for row in scored], [row[:1] for row in make_edge_case_rows()]
    )
    assert all(0 <= row.score <= 1 and (row.kept or labels) for row in scored)


def test_empty_input_returns_no_rows(spark):
    scored = score_documents(
        documents(spark, []), make_labels_df(spark, [(1, 1)]), [lit("host")]
    )
    assert scored.collect() == []
