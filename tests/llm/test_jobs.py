"""Test jobs on sample documents against Python references, and check package isolation."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import tallyhouse
from tallyhouse.cli import collect_jobs, main
from tallyhouse.llm import jobs
from tallyhouse.llm.inputs import WORD_TOKENIZER, resolve_tokenizer_path
from tallyhouse.sources.readers import read_table
from tests.comparing import assert_same_rows
from tests.llm.by_hand import (
    REFERENCE_PII_PATTERNS,
    reference_duplicate_clusters,
    reference_pii_spans,
    shingles_by_hand,
)


@pytest.fixture(scope="module")
def rows(spark, sample_source):
    return read_table(spark, sample_source, "documents").orderBy("doc_id").collect()


def test_token_store_matches_reference(spark, sample_source, rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = []
    start = 0
    for row in rows:
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(jobs.build_token_store(spark, sample_source), expected)


def test_near_duplicate_clusters_match_reference(spark, sample_source, rows):
    counts = [Counter(map(hash, shingles_by_hand(row.text).elements())) for row in rows]
    shingles = list(map(set, counts))

    def is_candidate_pair(a, b):
        """Prefilter pairs by shared shingle weight, which is an upper bound on similarity."""
        return (
            sum(map(counts[a].get, shingles[a] & shingles[b])) > counts[a].total() / 2
        )

    clusters = reference_duplicate_clusters(
        [row.text for row in rows], is_candidate_pair
    )
    expected = [(rows[n].doc_id, rows[root].doc_id, n == root) for n, root in clusters]
    assert sum(is_kept for *_, is_kept in expected) < len({row.text for row in rows})
    assert_same_rows(jobs.cluster_near_duplicates(spark, sample_source), expected)


def test_pii_spans_match_reference(spark, sample_source, rows):
    expected = []
    for row in rows:
        serialized = ",".join(
            ":".join(map(str, span)) for span in reference_pii_spans(row.text)
        )
        counts = map(serialized.count, REFERENCE_PII_PATTERNS)
        expected.append(
            (row.doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert_same_rows(jobs.extract_pii_spans(spark, sample_source), expected)


def test_job_runs_from_cli(spark, sample_source, target):
    assert (
        main(["chat_examples", sample_source, "--output", target], collect_jobs(jobs))
        == 0
    )
    assert spark.read.parquet(target).columns == [
        "conv_id",
        "part",
        "whole",
        "ids",
        "loss_mask",
    ]


def test_other_modules_do_not_import_llm_package():
    package_dir = Path(tallyhouse.__file__).parent
    other_files = (
        file
        for file in package_dir.rglob("*.py")
        if package_dir / "llm" not in file.parents
    )
    assert not [
        file for file in other_files if re.search(r"\bllm\b", file.read_text("utf-8"))
    ]
