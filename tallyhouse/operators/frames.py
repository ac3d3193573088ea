"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    inline,
    isnotnull,
    lit,
    struct,
    try_element_at,
)


def column(name: str) -> Column:
    """Return a quoted reference to a column whose name may contain dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def map_values(column_name: str, mapping: Mapping[str, object]) -> Column:
    """Look up a column's values in a small literal map. Unmapped values become null."""
    map_expr = create_map(
        *(lit(element) for entry in mapping.items() for element in entry)
    )
    return try_element_at(map_expr, col(column_name))


def single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant expressions."""
    return spark.range(0, 1, 1, numPartitions=1).select(*alias_columns(columns))


def literal_df(
    spark: SparkSession, column_names: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small literal DataFrame. Unlike ``createDataFrame``, this runs no Python task."""
    structs = (
        struct(*alias_columns(dict(zip(column_names, map(lit, row))))) for row in rows
    )
    return single_row_df(spark).select(inline(array(*structs)))


def range_df(spark: SparkSession, num_rows: int, name: str) -> DataFrame:
    """Create a single-partition DataFrame of the integers from 0 to ``num_rows - 1``."""
    return spark.range(0, num_rows, 1, numPartitions=1).select(
        col("id").cast("int").alias(name)
    )


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this is pushed down to scans."""
    return df.filter(reduce(and_, map(isnotnull, columns)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
