"""Table size estimation and measurement, used to choose an execution strategy.

A single threshold determines whether a table fits on one executor: the session's
``spark.sql.autoBroadcastJoinThreshold``.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import aggregate, array_size, lit, octet_length, transform
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallyhouse.functions.numbers import zero_if_null, total
from tallyhouse.operators.frames import column, alias_columns, union_all
from tallyhouse.sources.folders import shared_folder

_BYTES_PER_FIELD = 8


def is_small(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether data of this size can be broadcast or sorted in a single task."""
    return size_bytes <= spark._jconf.autoBroadcastJoinThreshold()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, based on file sizes, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _variable_size_terms(value: Column, data_type: DataType) -> list[Column]:
    """Return nullable expressions for the bytes a value adds to its fixed field size."""
    if isinstance(data_type, (StringType, BinaryType)):
        return [octet_length(value)]
    if isinstance(data_type, StructType):
        return [
            _fields_size([(value[field.name], field.dataType) for field in data_type])
        ]
    if isinstance(data_type, ArrayType):
        if not _variable_size_terms(value, data_type.elementType):
            return [_BYTES_PER_FIELD * array_size(value).cast("bigint")]
        sizes = transform(
            value, lambda item: _fields_size([(item, data_type.elementType)])
        )
        return [aggregate(sizes, lit(0).cast("bigint"), lambda acc, size: acc + size)]
    return []


def _fields_size(fields: Sequence[tuple[Column, DataType]]) -> Column:
    variable_sizes = (
        zero_if_null(term) for field in fields for term in _variable_size_terms(*field)
    )
    return sum(variable_sizes, lit(_BYTES_PER_FIELD * len(fields)).cast("bigint"))


def row_size(rows: DataFrame) -> Column:
    """Return an expression for the row size in bytes. Map contents are not counted."""
    return _fields_size([(column(field.name), field.dataType) for field in rows.schema])


def measure_size_bytes(rows: DataFrame) -> int:
    """Measure a DataFrame's size in bytes with a single scan."""
    return rows.agg(total(row_size(rows))).first()[0]


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame checkpointed to the shared folder, with its byte size and observed metrics."""

    rows: DataFrame
    size: int
    measured: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame can be broadcast or sorted in a single task."""
        return is_small(self.rows.sparkSession, self.size)


def checkpoint(rows: DataFrame, **aggregates: Column) -> Checkpoint:
    """Materialize a DataFrame as a reliable checkpoint that survives executor loss.

    The size and any additional aggregates are observed during the write, avoiding an extra scan.
    """
    shared_folder(rows.sparkSession)
    observation = Observation()
    metric_exprs = alias_columns({"_size": total(row_size(rows)), **aggregates})
    checkpointed = rows.observe(observation, *metric_exprs).checkpoint()
    metrics = observation.get
    return Checkpoint(checkpointed, metrics.pop("_size"), metrics)


def union_checkpoints(checkpoints: Collection[Checkpoint]) -> Checkpoint:
    """Union multiple checkpoints without rewriting their data."""
    return Checkpoint(
        union_all(cp.rows for cp in checkpoints), sum(cp.size for cp in checkpoints), {}
    )
