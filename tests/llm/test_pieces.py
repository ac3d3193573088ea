"""Test chunked encoding against whole-text encoding by the SentencePiece library."""

from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import jobs, pieces
from tallyhouse.llm.batches import MEGABYTE
from tallyhouse.llm.inputs import SENTENCEPIECE_MODEL, resolve_tokenizer_path
from tallyhouse.llm.pieces import (
    MAX_CHUNK_TABLE_ROWS,
    build_chunk_table,
    decode_pieces,
    encode_pieces,
)
from tallyhouse.sources.readers import read_table
from tests.comparing import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, generate_words

# Keep pools referenced: an Arrow memory pool must outlive every buffer allocated from it.
MEMORY_POOLS = []


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def many_texts():
    """Generate about 12 MB of synthetic text."""
    rng = Random(2)
    vocabulary = generate_words(100_000, 2)
    return [" ".join(rng.choices(vocabulary, k=3_000)) for _ in range(600)]


def with_peak_memory(batches):
    """Yield each Arrow batch with the peak number of bytes allocated so far."""
    default_pool = pa.default_memory_pool()
    MEMORY_POOLS.append(pool := pa.proxy_memory_pool(default_pool))
    pa.set_memory_pool(pool)
    try:
        yield from ((batch, pool.max_memory()) for batch in batches)
    finally:
        pa.set_memory_pool(default_pool)


@pytest.mark.parametrize("table_rows", [0, 20, MAX_CHUNK_TABLE_ROWS])
def test_ids_match_sentencepiece_for_any_chunk_table_size(
    spark, model, library, table_rows
):
    rng = Random(1)
    fragments = ["the", "ing", " ", " ", " " * 9, "▁", "\n", "\t", "é", "🙂", "1"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n % 30))) for n in range(100, 400)
    ]
    docs = documents(spark, rows).withColumn("ids", lit("x"))
    encoded = encode_pieces(docs, model, table_rows)
    ids = library.encode([text or "" for _, text in rows])
    expected = [
        (*row, token_ids, library.decode(token_ids))
        for row, token_ids in zip(rows, ids)
    ]
    assert_same_rows(
        encoded.withColumn("back", decode_pieces(col("ids"), model)), expected
    )


def test_chunk_table_contains_most_frequent_distinct_chunks(spark, model, library):
    docs = documents(spark, enumerate(["a a a  b", "a  b c a", "a  b c d"]))
    expected = [(" a", library.encode("a")), ("  b", library.encode(" b"))]
    assert_same_rows(build_chunk_table(docs, Path(model).read_bytes(), 2), expected)


def test_large_batch_chunk_counts_are_exact_with_bounded_memory(many_texts):
    chunk_counts = Counter()
    batch = pa.record_batch({"text": many_texts})
    for output_batch, peak_bytes in with_peak_memory(pieces._count_chunks([batch])):
        chunk_counts.update(dict(zip(*output_batch.to_pydict().values())))
    assert chunk_counts == Counter(
        f" {word}" for text in many_texts for word in text.split()
    )
    assert peak_bytes < 40 * MEGABYTE


def test_encodes_large_batch_with_bounded_memory(spark, model, many_texts):
    with patch.object(F, "arrow_udf", wraps=arrow_udf) as arrow_udf_spy:
        encode_pieces(
            documents(spark, enumerate(many_texts[:60])), model, also_decode=True
        )
    encode_batches = arrow_udf_spy.call_args.args[0]
    decoded = []
    for output_batch, peak_bytes in with_peak_memory(
        encode_batches([pa.array(many_texts)])
    ):
        decoded += output_batch.field("decoded").to_pylist()
    assert decoded == many_texts
    assert peak_bytes < 40 * MEGABYTE


def test_encodes_texts_without_short_chunks(spark, model, library):
    rows = [(1, ""), (2, "x" * 99)]
    expected = [(*row, library.encode(row[1])) for row in rows]
    assert_same_rows(encode_pieces(documents(spark, rows), model), expected)


def test_handles_empty_input_and_null_ids(spark, model):
    assert encode_pieces(documents(spark, []), model).collect() == []
    decoded = spark.range(1).select(decode_pieces(lit(None).cast("array<int>"), model))
    assert decoded.first()[0] is None


def test_job_checksums_match_sentencepiece_output(spark, sample_source, library):
    expected = []
    for row in read_table(spark, sample_source, "documents").collect():
        ids = library.encode(row.text or "")
        texts = ",".join(map(str, ids)), library.decode(ids)
        expected.append(
            (row.doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert_same_rows(
        jobs.audit_sentencepiece_round_trip(spark, sample_source), expected
    )
