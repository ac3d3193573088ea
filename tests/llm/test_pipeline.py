"""Test the pipeline end to end on synthetic documents. The email address is fictitious."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col, length, lit, rpad
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyhouse.llm import stages
from tallyhouse.llm.batches import MEGABYTE
from tallyhouse.llm.inputs import SENTENCEPIECE_MODEL, resolve_tokenizer_path
from tests.faults import Stopped, inject_publish_failure
from tests.llm.texts import documents, table, generate_words

CONFLICTING_COLUMN_NAMES = ("row", "key", "kept", "matches", "spans", "ids", "a.b")
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_source(spark, source_dir, rows, items):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    tables = {
        "documents": docs.withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x"))
        ),
        "benchmark": table(spark, items, item_id="int64", text="string"),
        "labels": table(
            spark, [(1, 1, None)], doc_id="int64", quality="int32", toxic="int32"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{source_dir}/{name}.parquet")
    return str(source_dir)


def test_stages_drop_expected_rows_and_interrupted_run_resumes(spark, tmp_path, target):
    clean = " ".join(generate_words(200, 1))
    item = " ".join(generate_words(20, 2))
    texts = [None, clean, clean, f"{clean} more", "too short", "again and " * 99]
    texts += [
        " ".join([item, *generate_words(99, 3)]),
        " ".join(["jo@example.org", *generate_words(30_000, 4)]),
    ]
    source = write_source(spark, tmp_path, [*enumerate(texts), (1, clean)], [(1, item)])
    with inject_publish_failure(3, published=False), pytest.raises(Stopped):
        corpus_pipeline.run(spark, source, target=target)
    result = (
        corpus_pipeline.run(spark, source, target=target).orderBy("doc_id").collect()
    )
    assert len(list(Path(target).glob("near_duplicates-*"))) == 1

    expected_ids_by_stage = [[1, 1, 2, 3, 6, 7], [1, 6, 7], [1, 7], [1, 7]]
    for (name, _), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = spark.read.parquet(
            f"{target}/{Path(target, f'{name}.done').read_text()}"
        )
        rows = docs.orderBy("doc_id").collect()
        assert docs.columns == ["doc_id", "text", "n_chars", *CONFLICTING_COLUMN_NAMES]
        assert [row.doc_id for row in rows] == expected
        assert all(row.n_chars == len(row.text) for row in rows)
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    redacted = texts[7].replace("jo@example.org", "[EMAIL]")
    assert [row.ids for row in result] == tokenizer.encode([clean, redacted])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_source(spark, tmp_path, [], [])).collect()
        == []
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_stage_limits_arrow_batch_size(spark, tmp_path, stage):
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    session = spark.newSession()
    stage(session, documents(session, []), write_source(session, tmp_path, [], []))
    text = rpad(col("id").cast("string"), 20_000, "x")
    batch_sizes = session.range(1_000, numPartitions=1).select(
        arrow_udf(batch_bytes, "long")(text)
    )
    assert max(size for (size,) in batch_sizes.collect()) < 4 * MEGABYTE


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "1m")
    stages.redact(session, documents(session, []), "")
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1m"


def test_rejects_target_built_from_different_input(spark, tmp_path, target):
    first, second = (str(tmp_path / name) for name in ("first", "second"))
    for source in (first, second):
        documents(spark, [(1, source)]).write.parquet(f"{source}/documents.parquet")
    noop_stages = [(name, lambda spark, docs, source: docs) for name in ("a", "b")]
    stages.run_stages(spark, first, noop_stages, target)
    assert (
        stages.run_stages(spark, f"{first}/", noop_stages, target).first().text == first
    )
    for source, steps in ((second, noop_stages), (first, noop_stages[1:])):
        with pytest.raises(ValueError, match="was made from"):
            stages.run_stages(spark, source, steps, target)
