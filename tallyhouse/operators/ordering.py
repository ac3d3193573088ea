"""Row numbers and running totals that avoid moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from tallyhouse.operators.joins import join_on
from tallyhouse.operators.sizing import checkpoint


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def descending_with_tiebreakers(measure: str, *tiebreakers: str) -> list[Column]:
    """Return sort expressions for ``measure`` descending, then the tiebreakers ascending."""
    return [desc(measure), *ascending(*tiebreakers)]


def _cumulative_window(by: Sequence[str], order_by: Sequence[Column | str]):
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def running_total(
    df: DataFrame,
    order_by: Sequence[Column],
    value: Column,
    output_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current row, within each ``by`` group.

    Input that is measured to be small uses a single window. Larger input is range-partitioned;
    each partition is summed independently and offset by the totals of the preceding partitions.
    """
    checkpointed = checkpoint(df)
    if checkpointed.is_small:
        return checkpointed.rows.withColumn(
            output_column, F.sum(value).over(_cumulative_window(by, order_by))
        )

    # Range boundaries are sampled, so checkpoint them to keep both uses consistent.
    partitioned_df = checkpointed.rows.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranges_df = checkpoint(partitioned_df).rows
    totals_df = ranges_df.groupBy(*by, "_range").agg(F.sum(value).alias("_weight"))
    preceding_total = F.sum("_weight").over(_cumulative_window(by, ["_range"])) - col(
        "_weight"
    )
    offsets_df = totals_df.select(*by, "_range", preceding_total.alias("_offset"))
    joined_df = join_on(ranges_df, offsets_df, [*by, "_range"], "inner", null_safe=by)
    local_total = F.sum(value).over(_cumulative_window([*by, "_range"], order_by))
    return joined_df.select(
        *df.columns, (col("_offset") + local_total).alias(output_column)
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Append a 1-based row number within each ``by`` group as ``position``."""
    numbered_df = running_total(df, order_by, lit(1), "position", by)
    return numbered_df.withColumn("position", col("position").cast("int"))


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows, prepending a 1-based row number as ``position``."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")
