"""Helpers for reading a source's text tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.sources.readers import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
CHAT_RANKS = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a file name against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def load_trusted_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled high quality and not flagged as toxic."""
    labels = read_table(spark, source, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )
