"""Test suffix-array matching against a brute-force comparison of all position pairs."""

import os
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    detect_contamination,
)
from tallyhouse.llm.suffix_array import SuffixArray
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    run_reference_sql,
    table,
    generate_words,
)


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id="int64", text="string")


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_matches(text, items, window):
    doc_words = split(text)
    for item_id, item in ((str(item_id), split(item)) for item_id, item in set(items)):
        for offset, word in enumerate(item):
            for start in (
                n for n, doc_word in enumerate(doc_words) if doc_word == word
            ):
                candidate = doc_words[start : start + len(item)]
                length = len(os.path.commonprefix([candidate, item[offset:]]))
                is_continuation = (
                    start and offset and doc_words[start - 1] == item[offset - 1]
                )
                if length >= min(window, len(item)) and not is_continuation:
                    yield start, length, item_id, offset


@pytest.mark.parametrize("alphabet", [2, 2**20])
def test_suffix_array_finds_all_occurrences(alphabet):
    rng = np.random.default_rng(1)
    text = np.append(rng.choice([0, 1, alphabet], 600, p=[0.02, 0.8, 0.18]), 0)
    patterns = rng.choice([1, alphabet], 80, p=[0.8, 0.2])
    starts = np.arange(60)
    widths = np.arange(60) % 13 + 1
    index = SuffixArray(text, alphabet, 13)
    for start, width, low, high in zip(
        starts, widths, *index.search(patterns, starts, widths)
    ):
        pattern = patterns[start : start + width].tolist()
        expected = [
            n for n in range(len(text)) if text[n : n + width].tolist() == pattern
        ]
        assert sorted(index.positions[low:high]) == expected


@pytest.mark.parametrize("block_bytes", [200, BLOCK_BYTES])
def test_longest_matches_equal_brute_force_for_any_block_size(spark, block_bytes):
    rng = Random(4)

    def generate_text(length):
        return "".join(rng.choices(["a ", "A-", "b_", "é,"], k=length))

    items = [
        *enumerate(map(generate_text, (1, 3, 9, 20, 30, 30)), 7),
        (1, None),
        (2, "?"),
    ]
    items += [items[2], (3, "SAME text"), (4, " ".join(generate_words(2_000, 0)[5:15]))]
    rows = make_edge_case_rows() + [(100 + n, generate_text(n)) for n in range(50)]
    docs = documents(spark, rows).withColumns({"matches": lit("x"), "row": lit("x")})
    benchmark = make_benchmark_df(spark, items)
    actual = detect_contamination(docs, benchmark, 6, block_bytes=block_bytes).collect()
    assert_same_rows([row[:2] for row in actual], rows)
    for row in actual:
        expected = sorted(reference_matches(row.text, items, 6))
        matched_positions = {
            start + n for start, length, *_ in expected for n in range(length)
        }
        assert [tuple(match) for match in row.matches] == expected
        assert (row.n_words, row.n_hit) == (
            len(split(row.text)),
            len(matched_positions),
        )
        assert row.item_ids == sorted({match[2] for match in expected})


def test_drops_at_five_percent_overlap_and_ignores_cross_document_matches(spark):
    item = generate_words(13, 1)
    texts = [
        item + generate_words(247, 2),
        item + generate_words(248, 2),
        item[:12],
        item[12:],
        [],
    ]
    docs = documents(spark, enumerate(map(" ".join, texts))).coalesce(1)
    clean_docs = drop_contaminated(
        docs.withColumn("contaminated", lit("x")),
        make_benchmark_df(spark, [(None, " ".join(item))]),
    )
    assert_same_rows(clean_docs.drop("text"), [(n, "x") for n in range(1, 5)])


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert detect_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()


def test_job_matches_reference_sql(spark):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    actual = jobs.measure_benchmark_overlap(spark, source)
    expected = run_reference_sql("benchmark_hits", source)
    assert any(row[-1] for row in expected)
    assert_same_rows(actual.select(actual.columns[:6]), expected)
