"""Pipeline stages from raw documents to training tokens. Each takes ``(spark, docs, source)``.

All stages but the last preserve the input columns. See the underlying operators for how nulls,
duplicate rows, empty input and extra columns are handled. Stages that send text to Python workers
apply ``limit_arrow_batches`` to the session.
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, sha2, size

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.frames import limit_arrow_batches, releasing_shuffles
from tallyhouse.llm.inputs import (
    SENTENCEPIECE_MODEL,
    resolve_tokenizer_path,
    load_trusted_ids,
)
from tallyhouse.llm.likelihood_ratio import drop_low_quality, fit_weights
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.personal_data import redact_pii
from tallyhouse.llm.pieces import encode_pieces
from tallyhouse.sources.folders import Folder, resolve_target
from tallyhouse.sources.readers import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or dissimilar to those labelled high quality."""
    return drop_low_quality(docs, fit_weights(docs, load_trusted_ids(spark, source)))


def deduplicate(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Rows with null text are kept."""
    limit_arrow_batches(spark)
    return drop_contaminated(docs, read_table(spark, source, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. Null text stays null."""
    limit_arrow_batches(spark)
    redacted = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", coalesce(length, "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Return each row's SentencePiece ``ids``, with SHA-256 digests of the IDs and decoded text.

    Null text is encoded as an empty string.
    """
    limit_arrow_batches(spark)
    texts = docs.select("doc_id", "text")
    model_file = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    return encode_pieces(texts, model_file, also_decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def run_stages(
    spark: SparkSession,
    source: str,
    stages: Sequence[tuple[str, Stage]],
    target: str | None = None,
) -> DataFrame:
    """Run stages on the source documents, writing each result as Parquet for the next stage.

    When a stage completes, its output directory under ``target`` is recorded in ``<stage>.done``.
    Rerunning with the same target resumes after the last completed stage. Directory names include
    a hash of the input's name, so output from a different source or upstream stages is rejected.
    """
    target = resolve_target(spark, target)
    input_name = source.rstrip("/")
    folder = Folder(spark, target)
    docs = read_table(spark, source, "documents")
    for name, stage in stages:
        prefix = f"{name}-{hashlib.sha256(input_name.encode()).hexdigest()[:12]}-"
        if f"{name}.done" not in folder.entries():
            attempt_dir = prefix + uuid.uuid4().hex
            result = stage(spark, docs, source)
            with releasing_shuffles(spark):
                result.write.parquet(f"{target}/{attempt_dir}")
            folder.add_text(f"{name}.done", attempt_dir)
        output_dir = folder.read_text(f"{name}.done")
        if not output_dir.startswith(prefix):
            raise ValueError(
                f"Stage {name} in {target} was made from other input than {input_name}."
            )
        docs = spark.read.parquet(f"{target}/{output_dir}")
        input_name = output_dir
    return docs
