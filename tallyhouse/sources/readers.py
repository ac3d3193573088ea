"""Readers that resolve a source table's logical name to a DataFrame.

A source location is either a directory containing ``<name>.parquet`` (a file or a directory) for
each table, or ``catalog:<database>`` for tables in the session catalog.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import StructType

from tallyhouse.functions.periods import Period
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.schemas import (
    BANK_SOURCES,
    SCHEMAS,
    require_columns,
    schema_ddl,
)

CATALOG_PREFIX = "catalog:"
LOAD_TIME = "loaded_at"

_schema_cache: dict[str, tuple[tuple[int, int], StructType]] = {}


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, caching the schema until the path changes, as inference runs a Spark job."""
    fingerprint = Folder(spark, path).last_change()
    cached_fingerprint, schema = _schema_cache.get(path, (None, None))
    if fingerprint and fingerprint == cached_fingerprint:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    _schema_cache[path] = fingerprint, df.schema
    return df


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read any table from a source location without schema validation."""
    if source.startswith(CATALOG_PREFIX):
        return spark.read.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    return _read_parquet(spark, f"{source}/{name}.parquet")


def _validate_source_schema(df: DataFrame, name: str, load_time: bool) -> DataFrame:
    expected_types = {
        column: data_type
        for column, data_type in SCHEMAS[name].items()
        if load_time or column != LOAD_TIME
    }
    require_columns(df, expected_types, name)
    actual_columns = [column.lower() for column in df.columns]
    ordered_columns = [
        column
        for column in dict.fromkeys([*SCHEMAS[name], *actual_columns])
        if column in actual_columns
    ]
    return df if ordered_columns == df.columns else df.select(*ordered_columns)


def read_source(
    spark: SparkSession, source: str, name: str, load_time: bool = False
) -> DataFrame:
    """Read a source table, failing fast if it does not match its declared schema.

    Not every feed has a load timestamp, so ``loaded_at`` is required only if ``load_time`` is set.
    """
    return _validate_source_schema(read_table(spark, source, name), name, load_time)


def source_files(spark: SparkSession, source: str, name: str) -> DataFrame | None:
    """List each source file's ``path`` and modification time (``written``, in epoch microseconds).

    Reads file metadata only. Returns None for a catalog table or a single-file source.
    """
    table_path = f"{source}/{name}.parquet"
    if source.startswith(CATALOG_PREFIX) or Folder(spark, table_path).is_file():
        return None
    files_df = spark.read.format("binaryFile").load(
        table_path, recursiveFileLookup=True
    )
    return files_df.select("path", unix_micros("modificationTime").alias("written"))


def read_files(
    spark: SparkSession, source: str, name: str, paths: Sequence[str]
) -> DataFrame:
    """Read only the given paths from ``source_files``. The files must contain ``loaded_at``."""
    df = spark.read.option("basePath", f"{source}/{name}.parquet").parquet(*paths)
    return _validate_source_schema(df, name, load_time=True)


def read_sources(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables, in the order given."""
    return [read_source(spark, source, name) for name in names]


def read_bank_sources(
    spark: SparkSession, source: str, names: Sequence[str] = tuple(BANK_SOURCES)
) -> dict[str, DataFrame]:
    """Read customers, transactions and alerts, or a subset of them, keyed by table name."""
    return dict(zip(names, read_sources(spark, source, *names)))


def read_period(
    spark: SparkSession, source: str, name: str, period: Period
) -> DataFrame:
    """Read the usage log rows whose start time falls within ``period``."""
    return period.select(read_source(spark, source, name))


def stream_source(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source as a file stream, first validating the schema of any existing files."""
    if source.startswith(CATALOG_PREFIX):
        raise ValueError("Streams read arriving files, so the source must be a folder.")
    try:
        read_source(spark, source, name)
    except AnalysisException as error:
        is_empty_source = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_empty_source:
            raise
    reader = spark.readStream.schema(schema_ddl(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{source}/{name}.parquet"
    if Folder(spark, path).is_file():
        # The file stream source rejects a plain file path, so use a glob matching only that file.
        path = f"{source}/{name}.{{parquet}}"
    return reader.parquet(path).select(*SCHEMAS[name])


def file_metadata_column(df: DataFrame, name: str) -> Column | None:
    """Return a field of Spark's file ``_metadata`` column, or None if it is unavailable."""
    try:
        metadata_field = df.metadataColumn("_metadata")[name]
        df.select(metadata_field)
    except AnalysisException:
        return None
    return metadata_field
