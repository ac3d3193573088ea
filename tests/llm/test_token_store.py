"""Test stored token IDs against the tokenizer, and verify the minimal perfect hash."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm import perfect_hash
from tallyhouse.llm.inputs import WORD_TOKENIZER, resolve_tokenizer_path
from tallyhouse.llm.token_encoder import TokenEncoder, supports_word_caching
from tallyhouse.llm.token_store import TokenStore, write_token_store
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_edge_case_rows, table

FRAGMENTS = [*"aZÉßÿ7 \n\t'.,!<=>?\u0301\u0338\u00a0Σ", "'s", "'LL", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    assert supports_word_caching(tokenizer.to_str())
    return TokenEncoder(tokenizer.to_str(), by_word=True)


@pytest.mark.parametrize("size", [1, 2, 3, 50, 20_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size, dtype=np.uint64) * np.uint64(7)
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.get_buckets(keys, size)]
    assert sorted(perfect_hash.get_slots(keys, pilots, size)) == list(range(size))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts)).to_pylist() == expected


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    byte_bpe = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    encode = TokenEncoder(byte_bpe.to_str(), supports_word_caching(byte_bpe.to_str()))
    texts = EDGE_CASE_TEXTS[1:]
    expected = [byte_bpe.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip_through_index_in_key_order(
    large_spark, tokenizer, tmp_path
):
    rows = make_edge_case_rows()
    target = str(tmp_path / "a store")
    docs = documents(large_spark, reversed(rows)).withColumn("shard", lit("x"))
    store = write_token_store(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), target, end_id=2
    )
    lookup_keys = store.keys(large_spark).union(
        table(large_spark, [(777,)], doc_id="int64")
    )
    actual = sorted(store.lookup(lookup_keys).collect(), key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    expected = [(key, tokenizer.encode(text or "").ids + [2]) for key, text in rows]
    assert_same_rows(zip((row.doc_id for row in actual), ids), expected)
    assert [row.doc_id for row in actual] == [
        *sorted(key for key, _ in rows[:-1]),
        None,
    ]
    assert [row.start for row in actual] == [0, *accumulate(map(len, ids[:-1]))]

    files = sorted(Path(target).rglob("*.ids"))
    assert np.concatenate([np.fromfile(file, "<u2") for file in files]).tolist() == sum(
        ids, []
    )
    reopened = TokenStore.open(target)
    for key in [None, *range(-20, 40)]:
        expected_ids = sorted(ids for doc_id, ids in expected if doc_id == key)
        assert sorted(ids.tolist() for ids in reopened.get(key)) == expected_ids


def test_empty_store_is_valid_and_not_overwritten(spark, target):
    args = documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), target, 2
    store = write_token_store(*args)
    assert store.get(1) == [] and store.lookup(store.keys(spark)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(*args)
