"""Test signatures, connected components and clusters against reference implementations."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tallyhouse.llm.probminhash import (
    compute_band_keys,
    compute_signatures,
    probability_jaccard,
    weighted_shingles,
)
from tests.comparing import assert_same_rows
from tests.llm.by_hand import (
    reference_duplicate_clusters,
    reference_connected_components,
    shingles_by_hand,
    reference_similarity,
)
from tests.llm.texts import documents, make_edge_case_rows, table, generate_words


def make_near_duplicate_texts():
    """Build exact duplicates, variants around the threshold, a transitive chain and boilerplate."""
    rng = Random(1)
    base = generate_words(140, 1)
    chain_words = generate_words(400, 2)

    def make_variant(variant_id):
        positions = rng.sample(range(140), 1 + variant_id % 5)
        return [
            f"edit{variant_id}" if n in positions else word
            for n, word in enumerate(base)
        ]

    texts = [make_variant(variant_id) for variant_id in range(50)]
    texts += [chain_words[start : start + 94] for start in range(0, 300, 10)]
    texts += [generate_words(80, 3) + generate_words(3 + n, 100 + n) for n in range(30)]
    texts += [generate_words(60, 4)] * 60 + [
        generate_words(10, 5) * n + generate_words(40, 6) for n in (2, 3, 30)
    ]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("repeats", [1, 3, 20])
def test_signatures_approximate_exact_weighted_similarity(repeats):
    texts = [
        " ".join(
            generate_words(12, 1) * n + generate_words(60, 2) + generate_words(9, n + 2)
        )
        for n in (2, repeats)
    ]
    expected = reference_similarity(*map(shingles_by_hand, texts))
    shingles = weighted_shingles(pa.array(texts), 5)
    left, right = compute_signatures(shingles, 8_192)
    assert probability_jaccard(shingles.of(0), shingles.of(1)) == pytest.approx(
        expected
    )
    assert (left == right).mean() == pytest.approx(expected, abs=0.02)


def test_signature_is_independent_of_other_rows_in_batch():
    texts = pa.array(
        ["", "one", " ".join(generate_words(5_000, 1)), " ".join(generate_words(30, 2))]
    )
    batch_signatures = compute_signatures(weighted_shingles(texts, 5), 64)
    for n in range(len(texts)):
        row_shingles = weighted_shingles(pa.array([texts[n]]), 5)
        assert (compute_signatures(row_shingles, 64)[0] == batch_signatures[n]).all()


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = Random(3).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((99, n) for n in range(70, 90)), (5, 5), (71, 99)]
    actual = connected_components(table(spark, edges, node="int64", other="int64"))
    nodes = {node for edge in edges for node in edge}
    assert_same_rows(actual.rows, reference_connected_components(nodes, edges).items())


def test_clusters_match_all_pairs_reference(spark):
    texts = make_near_duplicate_texts()
    assert_same_rows(
        find_duplicate_clusters(documents(spark, enumerate(texts))),
        reference_duplicate_clusters(texts),
    )


def test_small_tiles_preserve_edges_within_buckets_without_broadcast(large_spark):
    """A single short LSH band produces a few large buckets, where pivots find few of the edges."""
    texts = make_near_duplicate_texts()
    config = SimilarityConfig(bands=1, rows=1, block_bytes=5_000)
    band_keys = compute_band_keys(weighted_shingles(pa.array(texts), 5), 1, 1)
    expected = reference_duplicate_clusters(
        texts, lambda a, b: band_keys[a, 0] == band_keys[b, 0]
    )
    docs = documents(large_spark, enumerate(texts))
    assert_same_rows(find_duplicate_clusters(docs, config), expected)


def test_skips_pairwise_comparison_for_variants_similar_only_to_original(
    spark, monkeypatch
):
    monkeypatch.delattr(near_duplicates, "_tiles")
    rng, base = Random(2), generate_words(200, 1)
    edits = [set(rng.sample(range(200), 3)) for _ in range(400)]
    edits.insert(200, set())
    texts = [
        " ".join(
            f"edit{doc_id}" if n in positions else word for n, word in enumerate(base)
        )
        for doc_id, positions in enumerate(edits)
    ]
    clusters = find_duplicate_clusters(documents(spark, enumerate(texts)))
    assert_same_rows(clusters, [(doc_id, 0) for doc_id in range(401)])


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["key", "row", "node"], lit(1))
    )
    duplicate_of = {1: 0, 2: 0, 9: 8}
    assert_same_rows(
        find_duplicate_clusters(docs),
        [(key, duplicate_of.get(key, key)) for key, _ in rows],
    )
    expected = {(*row, 1, 1, 1) for row in rows if row[0] not in duplicate_of}
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_empty_input_returns_no_clusters(spark):
    assert find_duplicate_clusters(documents(spark, [])).collect() == []
