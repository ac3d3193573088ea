"""Near-duplicate document clustering using ProbMinHash LSH banding and exact verification.

Two texts are joined by an edge if their signatures share a band and their probability Jaccard
similarity meets the threshold. Clusters are the connected components of this graph. Buckets are
never capped or expanded into all pairs:

1. Identical texts are deduplicated into one node.
2. Each member of a bucket is verified against its most central member, the pivot. This resolves
   nearly all buckets in linear time, however many duplicates they contain.
3. Buckets whose non-pivot members still span several clusters are searched exactly, in tiles of
   bounded size, which return only the edges that merge two clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    arrow_udf,
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    MEGABYTE,
    to_list_array,
    slice_by_bytes,
    map_texts,
    prefix_sums,
    concat_ranges,
    text_digest,
    sanitize_text,
)
from tallyhouse.llm.components import connected_components, with_component_labels
from tallyhouse.llm.frames import bloom_might_contain, save
from tallyhouse.llm.probminhash import (
    compute_band_keys,
    probability_jaccard,
    weighted_shingles,
)
from tallyhouse.operators.joins import join_lookup, skew_aware_join
from tallyhouse.operators.sizing import Checkpoint

_ROUNDING_TOLERANCE = 1e-9
_TILE_BYTES_PER_TEXT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH search parameters for near-duplicate detection.

    A pair of similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``: by
    default 6 in 100,000 at the threshold, and 3 in 10 million at 0.85. ``block_bytes`` is about
    half the text that one task compares at a time, and does not change the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 6
    block_bytes: int = 2 * MEGABYTE

    @property
    def least(self) -> float:
        """The threshold minus a rounding tolerance, so pairs exactly at the threshold match."""
        return self.threshold - _ROUNDING_TOLERANCE


def _row_key(digest: Column) -> Column:
    """Build a join key from the text digest and ``doc_id``. The struct makes it null-safe."""
    return struct(digest.alias("digest"), "doc_id").alias("key")


def _distinct_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with a node id, its minimum ``doc_id`` and band keys."""

    def compute_bands(texts: pa.Array) -> pa.Array:
        shingles = weighted_shingles(texts, config.shingle_words)
        keys = compute_band_keys(shingles, config.bands, config.rows)
        return to_list_array(config.bands * np.arange(len(texts) + 1), keys.ravel())

    bands = map_texts(lambda: compute_bands, "array<long>", MEGABYTE)
    sketches = docs.select("doc_id", text_digest(), bands.alias("bands"))
    texts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), any_value("bands").alias("bands")
    )
    return save(texts.withColumn("node", monotonically_increasing_id())).rows


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return ``(node, bucket, pivot)`` for the non-pivot members of shared buckets.

    The pivot is the member with the most collisions across all its bands. Among edits of one text
    this is the original, which is similar to every edit even when they are not similar pairwise.
    """
    entries = texts.select("node", explode("bands").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket").count().filter(col("count") > 1).hint("merge")
    )
    members = save(skew_aware_join(entries, shared_buckets, ["bucket"], "inner")).rows
    scored = members.withColumn(
        "company", F.sum("count").over(Window.partitionBy("node"))
    )
    pivot = min_by("node", struct(-col("company"), "node")).alias("pivot")
    pivot_pairs = skew_aware_join(
        members, scored.groupBy("bucket").agg(pivot), ["bucket"], "inner"
    )
    return save(pivot_pairs.filter(col("node") != col("pivot")).drop("count")).rows


def _fetch_candidate_texts(
    docs: DataFrame, texts: DataFrame, pairs: DataFrame
) -> Checkpoint:
    """Fetch ``(node, text)`` for nodes in candidate pairs. A Bloom filter limits the shuffle."""
    nodes = pairs.select(explode(array("node", "other")).alias("node")).distinct()
    node_keys = save(texts.select("node", _row_key(col("digest"))).join(nodes, "node"))
    prefiltered = docs.filter(
        bloom_might_contain(node_keys.rows.select("key.doc_id"), "doc_id")
    )
    keyed = prefiltered.select(_row_key(text_digest()), sanitize_text().alias("text"))
    return save(
        join_lookup(keyed, node_keys, ["key"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def _verify_pairs(
    pairs: DataFrame, node_texts: Checkpoint, config: SimilarityConfig
) -> DataFrame:
    """Return the ``(node, other)`` pairs whose exact similarity meets the threshold."""

    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        scores = []
        for chunk in slice_by_bytes(2 * MEGABYTE, left, right):
            encoded = pa.concat_arrays([left[chunk], right[chunk]]).dictionary_encode()
            shingles = weighted_shingles(encoded.dictionary, config.shingle_words)
            index_pairs = encoded.indices.to_numpy().reshape(2, -1).T
            scores += [
                probability_jaccard(shingles.of(a), shingles.of(b))
                for a, b in index_pairs
            ]
        return pa.array(scores, pa.float64())

    with_node_text = join_lookup(pairs, node_texts, ["node"]).select(
        "node", "text", "other"
    )
    text_pairs = join_lookup(
        with_node_text.toDF("other", "other_text", "node"), node_texts, ["node"]
    )
    is_similar = (
        arrow_udf(compute_similarity, "double")("text", "other_text") >= config.least
    )
    return save(text_pairs.filter(is_similar).select("node", "other")).rows


def _filter_mixed_buckets(members: DataFrame) -> Checkpoint:
    """Keep members of buckets with several labels, adding the bucket's minimum node as ``other``."""
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("other"), (F.min("label") != F.max("label")).alias("mixed")
    )
    return save(
        skew_aware_join(
            members, buckets.filter("mixed").drop("mixed"), ["bucket"], "inner"
        )
    )


def _filter_linkable_nodes(nodes: DataFrame, config: SimilarityConfig) -> Checkpoint:
    """Keep nodes whose total weight in shingles shared with other clusters meets the threshold.

    That weight is an upper bound on similarity, so no edge is lost. This prunes texts that
    collide in a bucket only because of boilerplate.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        offsets, hashes, weights = weighted_shingles(texts, config.shingle_words)
        structs = pa.StructArray.from_arrays(
            [hashes.view(np.int64), weights], ["shingle", "share"]
        )
        return to_list_array(offsets, structs)

    shingles = map_texts(
        lambda: extract_shingles, "array<struct<shingle long, share double>>"
    )
    entries = nodes.select("node", "label", inline(shingles))
    shingle_flags = entries.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("mixed")
    )
    shared = skew_aware_join(
        entries, shingle_flags.filter("mixed").hint("merge"), ["shingle"], "inner"
    )
    shared_weights = shared.groupBy("node").agg(F.sum("share").alias("share"))
    return save(shared_weights.filter(col("share") >= config.least).select("node"))


def _tiles(nodes: DataFrame, block_bytes: int) -> DataFrame:
    """Split each ``area`` into blocks and replicate each node to its block pairs (tiles).

    A large cluster gets dedicated blocks, which are not paired with one another. All other clusters
    in the area are pooled.
    """
    size = F.sum(octet_length("text") + _TILE_BYTES_PER_TEXT).alias("size")
    clusters = nodes.groupBy("area", "label").agg(size)
    owner = when(col("size") > block_bytes, col("label")).otherwise(-1)
    clusters = save(clusters.withColumn("owner", owner))
    block_counts = clusters.rows.groupBy("area", "owner").agg(
        ceil(F.sum("size") / block_bytes).alias("blocks")
    )
    window = Window.partitionBy("area")
    first_block = F.sum("blocks").over(window.orderBy("owner")) - col("blocks")
    layout = save(
        block_counts.withColumns(
            {"first": first_block, "total": F.sum("blocks").over(window)}
        )
    )

    assigned = join_lookup(
        join_lookup(nodes, clusters, ["area", "label"]), layout, ["area", "owner"]
    )
    assigned = assigned.withColumn(
        "block", col("first") + pmod(xxhash64("node"), "blocks")
    )
    own_blocks = sequence("first", col("first") + col("blocks") - 1)
    all_blocks = sequence(lit(0), col("total") - 1)
    paired_blocks = when(col("owner") < 0, all_blocks).otherwise(
        array_except(all_blocks, own_blocks)
    )
    return assigned.withColumn("partner", explode(paired_blocks)).select(
        "area",
        F.least("block", "partner").alias("left"),
        greatest("block", "partner").alias("right"),
        *("block", "label", "bands", "text"),
    )


def _iter_spanning_edges(
    tile: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the cluster labels in this tile.

    If the shingles two texts share have total weights ``a`` and ``b``, their similarity is at most
    ``1 / (1/a + 1/b - 1)``. This vectorised bound prunes most candidates before the exact check.
    """
    shingles = weighted_shingles(tile["text"].combine_chunks(), config.shingle_words)
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    labels = tile["label"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    )
    unique_hashes, codes = np.unique(shingles.hashes, return_inverse=True)
    offsets = shingles.bounds
    row_weights = np.zeros(len(unique_hashes))
    for row in left:
        is_new_pair = (right > row) | (blocks[right] != blocks[row])
        candidates = right[is_new_pair & (labels[right] != labels[row])]
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if not len(candidates):
            continue
        row_slice = slice(offsets[row], offsets[row + 1])
        lengths = offsets[candidates + 1] - offsets[candidates]
        indices = concat_ranges(offsets[candidates], lengths)
        starts = prefix_sums(lengths)[:-1]
        row_weights[codes[row_slice]] = shingles.shares[row_slice]
        shared_weights = row_weights[codes[indices]]
        row_weights[codes[row_slice]] = 0
        a = np.add.reduceat(shared_weights, starts)
        b = np.add.reduceat(shingles.shares[indices] * (shared_weights > 0), starts)
        for other in candidates[a * b >= config.least * (a + b - a * b)]:
            unmerged = labels[other] != labels[row]
            if (
                unmerged
                and probability_jaccard(shingles.of(row), shingles.of(other))
                >= config.least
            ):
                yield labels[row], labels[other]
                labels[labels == labels[other]] = labels[row]


def _find_remaining_edges(
    members: DataFrame,
    texts: DataFrame,
    node_texts: Checkpoint,
    config: SimilarityConfig,
) -> DataFrame | None:
    """Return the cross-cluster edges that pivot verification missed, or None if there are none.

    Overlapping buckets are merged into areas first, to avoid replicating a text once per band.
    """
    mixed = _filter_mixed_buckets(members)
    if not mixed.size:
        return None
    # A text has at most one bucket per band, so it can go through both joins as a single row.
    node_buckets = save(
        mixed.rows.groupBy("node", "label").agg(collect_set("bucket").alias("buckets"))
    )
    linkable = _filter_linkable_nodes(
        join_lookup(node_buckets.rows.drop("buckets"), node_texts, ["node"]), config
    )
    candidates = join_lookup(node_buckets.rows, linkable, ["node"])
    mixed = _filter_mixed_buckets(
        candidates.select("node", "label", explode("buckets").alias("bucket"))
    )
    if not mixed.size:
        return None
    bucket_edges = save(mixed.rows.select("node", "other").distinct()).rows
    areas = connected_components(bucket_edges).rows.toDF("node", "area")
    nodes = mixed.rows.groupBy("node").agg(F.min("label").alias("label"))
    nodes = nodes.join(areas, "node").join(texts.select("node", "bands"), "node")

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        label_pairs = np.array(
            list(_iter_spanning_edges(tile, config)), np.int64
        ).reshape(-1, 2)
        return pa.table({"node": label_pairs[:, 0], "other": label_pairs[:, 1]})

    tiles = _tiles(
        save(join_lookup(nodes, node_texts, ["node"])).rows, config.block_bytes
    )
    by_tile = tiles.groupBy("area", "left", "right")
    edges = save(by_tile.applyInArrow(find_tile_edges, "node long, other long"))
    return edges.rows if edges.size else None


def _cluster_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``digest``, minimum ``doc_id`` and cluster ``label`` of each distinct text."""
    texts = _distinct_texts(docs, config)
    members = _bucket_members(texts)
    pairs = members.select("node", col("pivot").alias("other"))
    node_texts = _fetch_candidate_texts(docs, texts, pairs)
    clusters = connected_components(_verify_pairs(pairs.distinct(), node_texts, config))
    labelled = with_component_labels(members.drop("pivot"), clusters)
    remaining_edges = _find_remaining_edges(labelled, texts, node_texts, config)
    if remaining_edges is not None:
        clusters = connected_components(remaining_edges.union(clusters.rows))
    return with_component_labels(texts.drop("bands"), clusters).drop("node")


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id)`` per row, where ``class_id`` is the cluster's minimum ``doc_id``.

    Full texts are compared as lowercased words. Null, empty and blank texts form one cluster.
    Duplicate rows are preserved. A row's cluster depends only on its text, so ids may repeat or be
    null; a cluster with only null ids has a null ``class_id``. Other columns are ignored, and empty
    input returns no rows.
    """
    texts = _cluster_texts(docs, config)
    cluster_ids = texts.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    clusters = skew_aware_join(texts.drop("doc_id"), cluster_ids, ["label"], "inner")
    doc_digests = docs.select("doc_id", text_digest())
    return skew_aware_join(doc_digests, clusters, ["digest"], "inner").select(
        "doc_id", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_duplicate_clusters`` cluster, with its columns unchanged.

    The row with the minimum ``doc_id`` is kept. Null ids sort last, and the text digest breaks ties.
    """
    sort_key = struct(isnull("doc_id"), "doc_id", "digest")
    representatives = (
        _cluster_texts(docs, config)
        .groupBy("label")
        .agg(F.min(sort_key).alias("first"))
    )
    representative_keys = representatives.select("first.*").select(
        _row_key(col("digest"))
    )
    keyed = docs.select(
        _row_key(text_digest()), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return keyed.join(representative_keys, "key", "left_semi").select("row.*")
