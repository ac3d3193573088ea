"""Corpus pipeline that converts raw documents to cleaned, redacted SentencePiece token ids."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import stages

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("near_duplicates", stages.deduplicate),
    ("decontamination", stages.decontaminate),
    ("personal_data", stages.redact),
    ("sentencepiece", stages.encode),
]


def run(spark: SparkSession, sf_dir: str, *, target: str | None = None) -> DataFrame:
    """Filter, deduplicate, decontaminate, redact and encode the documents in a source directory.

    Each stage writes its output under ``target``, which defaults to a new directory in
    ``spark.checkpoint.dir``. Pass the target of an interrupted run to resume after its last
    completed stage.
    """
    return stages.run_stages(spark, sf_dir, STAGES, target)
