"""Profile arbitrary flat tables and suggest data quality tests for them.

Each table is scanned once to compute value counts for every column. All statistics are derived from
those counts, so even a heavily skewed value is aggregated to a single row per task.
"""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat_ws,
    count,
    date_format,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    posexplode,
    sqrt,
    trim,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from tallyhouse.functions.numbers import zero_if_null, safe_divide, total, sum_if
from tallyhouse.operators.frames import column, union_with_label, range_df, union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import running_total
from tallyhouse.operators.profiling import DATE_TYPES, EXACT_NUMBER
from tallyhouse.operators.sizing import checkpoint
from tallyhouse.operators.statistics import contains_median

_EXACT_TYPES = (IntegralType, DecimalType)


def _cast_to_string(field: StructField) -> Column:
    """Convert a column to strings so that distinct values remain distinct."""
    if isinstance(field.dataType, BinaryType):
        return F.hex(column(field.name))
    if isinstance(field.dataType, TimestampType):
        return date_format(column(field.name), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    return column(field.name).cast("string")


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Remove leading and trailing spaces in every string column."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: trim(column(name)) for name in string_cols})


class ValueCounts:
    """Value counts as ``(position, value, rows)``; ``position`` indexes columns across tables."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._fields, unpivoted_dfs = [], []
        for name, df in tables.items():
            cells_df = df.select(posexplode(array(*map(_cast_to_string, df.schema))))
            unpivoted_dfs.append(cells_df.select(col("pos") + len(self._fields), "col"))
            self._fields += [(name, field) for field in df.schema]
        values_df = union_all(
            cells_df.toDF("position", "value") for cells_df in unpivoted_dfs
        )
        counts_df = values_df.groupBy("position", "value").agg(count("*").alias("rows"))
        self.rows = checkpoint(counts_df).rows

    def is_of(self, *data_types: type) -> Column:
        """Return a predicate for positions whose column has one of the given data types."""
        column_types = enumerate(field.dataType for _, field in self._fields)
        return col("position").isin(
            [i for i, dtype in column_types if isinstance(dtype, data_types)]
        )

    def labels(self, position_col: str = "position") -> list[Column]:
        """Return the ``table_name``, ``column_name`` and ``data_type`` for a position."""
        metadata = (
            (table, f.name, f.dataType.simpleString()) for table, f in self._fields
        )
        label_values = zip(("table_name", "column_name", "data_type"), zip(*metadata))
        return [
            get(lit(list(values)), position_col).alias(name)
            for name, values in label_values
        ]

    def per_column(self, *extra_aggs: Column) -> DataFrame:
        """Compute basic counts and ``extra_aggs`` for every column, even in empty tables."""
        is_not_null = isnotnull("value")
        positions_df = range_df(self.rows.sparkSession, len(self._fields), "position")
        return (
            union_all([self.rows, positions_df])
            .groupBy("position")
            .agg(
                total("rows").alias("row_count"),
                sum_if(~is_not_null, "rows").alias("null_count"),
                count("value").alias("distinct_count"),
                zero_if_null(F.max(when(is_not_null, col("rows")))).alias("top_count"),
                *extra_aggs,
            )
        )


def profile_tables(
    tables: Mapping[str, DataFrame], run_date: date, z_threshold: float = 3
) -> DataFrame:
    """Compute exact counts and type-specific statistics for each column.

    Integers and decimals get min, max, mean, median, sample standard deviation and outlier count.
    Dates and timestamps get min, max and the count of values after ``run_date``. Strings get their
    maximum length.
    """
    counts = ValueCounts(tables)
    frequency = col("rows")
    is_numeric = counts.is_of(*_EXACT_TYPES)
    is_temporal = counts.is_of(*DATE_TYPES)
    exact_value = when(is_numeric, col("value").try_cast(EXACT_NUMBER))
    number = when(is_numeric, col("value").try_cast("double"))
    timestamp = when(is_temporal, col("value").try_cast("timestamp_ntz"))
    mean = safe_divide(F.sum(number * frequency), sum_if(number.isNotNull(), frequency))
    summary = checkpoint(
        counts.per_column(
            F.min(exact_value).alias("min_number"),
            F.max(exact_value).alias("max_number"),
            # Clamp to [min, max] so that rounding error cannot shift a constant column's mean.
            least(greatest(mean, F.min(number)), F.max(number)).alias("mean_value"),
            F.min(timestamp).alias("min_time"),
            F.max(timestamp).alias("max_time"),
            when(
                is_temporal, sum_if(timestamp.cast("date") > run_date, frequency)
            ).alias("future_count"),
            when(counts.is_of(StringType), F.max(F.length("value"))).alias(
                "max_length"
            ),
        )
    )

    values_df = counts.rows.select(
        "position", number.alias("number"), frequency
    ).dropna()
    cumulative_df = running_total(
        values_df, [asc("number")], frequency, "through", by=["position"]
    )
    distribution_df = join_lookup(cumulative_df, summary, ["position"])
    non_null_count = col("row_count") - col("null_count")
    deviation = col("number") - col("mean_value")
    middle_value = when(
        contains_median(col("through") - frequency, frequency, non_null_count),
        col("number"),
    )
    numeric_stats = checkpoint(
        distribution_df.groupBy("position").agg(
            ((F.min(middle_value) + F.max(middle_value)) / 2).alias("median_value"),
            sqrt(
                safe_divide(F.sum(frequency * deviation**2), F.sum(frequency) - 1)
            ).alias("stddev_value"),
        )
    )
    with_stats_df = join_lookup(
        join_lookup(values_df, summary, ["position"]), numeric_stats, ["position"]
    )
    outliers_df = with_stats_df.filter(
        F.abs(deviation) > z_threshold * col("stddev_value")
    )
    outlier_counts_df = outliers_df.groupBy("position").agg(
        F.sum(frequency).alias("outliers")
    )
    profile_df = join_lookup(summary.rows, numeric_stats, ["position"], "left")
    return profile_df.join(outlier_counts_df, "position", "left").select(
        *counts.labels(),
        *(
            "row_count",
            "null_count",
            "distinct_count",
            "top_count",
            "min_number",
            "max_number",
        ),
        *("mean_value", "median_value", "stddev_value"),
        when(is_numeric, zero_if_null("outliers")).alias("outlier_count"),
        *("min_time", "max_time", "future_count", "max_length"),
    )


def _find_candidate_relationships(
    columns_df: DataFrame, orphan_tolerance: Decimal
) -> list[tuple[int, int]]:
    """Return the (child, parent) position pairs that column statistics do not rule out.

    A child value outside the parent's length range cannot match. Each distinct child value in
    excess of the parent's distinct count implies at least one orphan row.
    """
    column_stats = columns_df.collect()
    unique_columns = [parent for parent in column_stats if parent.top_count == 1]
    return [
        (child.position, parent.position)
        for child in column_stats
        for parent in unique_columns
        if child.table_name != parent.table_name
        and child.is_text == parent.is_text
        and max(child.shortest, parent.shortest) <= min(child.longest, parent.longest)
        and child.distinct_count - parent.distinct_count
        <= ceil(child.filled * orphan_tolerance)
    ]


def propose_tests(
    tables: Mapping[str, DataFrame],
    max_values: int = 10,
    max_orphan_fraction: float = 0.01,
) -> DataFrame:
    """Suggest data quality tests based only on column values, never on column names.

    A column with at least one non-null value gets ``not_null`` if it has no nulls, and ``unique``
    if it has no duplicates. A non-unique string column with at most ``max_values`` distinct values
    gets ``accepted_values``. A string or integer column gets ``relationships`` to each unique
    column of the same kind in another table that leaves at most ``max_orphan_fraction`` of its
    non-null rows orphaned. The orphan count is reported as ``failing_rows``.
    """
    if not 0 <= max_orphan_fraction < 1:
        raise ValueError("The share of orphans must be at least 0 and below 1.")
    counts = ValueCounts(tables)
    orphan_tolerance = Decimal(str(max_orphan_fraction))
    length = octet_length("value")
    stats_df = counts.per_column(
        F.min(length).alias("shortest"), F.max(length).alias("longest")
    )
    summary = checkpoint(stats_df.filter(col("distinct_count") > 0))
    is_text = counts.is_of(StringType)
    is_unique = col("top_count") == 1
    is_key_type = is_text | counts.is_of(IntegralType)
    values_df = counts.rows.filter(isnotnull("value") & is_key_type).withColumn(
        "is_text", is_text
    )
    is_categorical = is_text & ~is_unique & (col("distinct_count") <= max_values)
    categories_df = join_lookup(values_df, summary, ["position"]).filter(is_categorical)

    table_name, column_name, _ = counts.labels()
    non_null_count = col("row_count") - col("null_count")
    columns_df = summary.rows.select(
        "*", table_name, is_text.alias("is_text"), non_null_count.alias("filled")
    )
    candidates = _find_candidate_relationships(
        columns_df.filter(is_key_type), orphan_tolerance
    )
    child_df = values_df.filter(
        col("position").isin({child for child, _ in candidates})
    )
    parent_df = values_df.filter(
        col("position").isin({parent for _, parent in candidates})
    )

    # Each value appears once per column, so join fan-out is bounded by the number of unique columns.
    parent_keys_df = parent_df.select(
        "is_text", "value", col("position").alias("parent")
    )
    matches_df = (
        child_df.join(parent_keys_df.hint("merge"), ["is_text", "value"])
        .groupBy("position", "parent")
        .agg(F.sum("rows").alias("matched"))
    )
    relationships_df = (
        join_lookup(matches_df, summary, ["position"])
        .withColumn("failing_rows", non_null_count - col("matched"))
        .filter(col("failing_rows") <= non_null_count * lit(orphan_tolerance))
    )
    parent_table, parent_column, _ = counts.labels("parent")
    parent_ref = concat_ws(".", parent_table, parent_column).alias("argument")
    foreign_keys_df = relationships_df.filter(table_name != parent_table)
    proposals = {
        "not_null": summary.rows.filter(col("null_count") == 0).select("position"),
        "unique": summary.rows.filter(is_unique).select("position"),
        "accepted_values": categories_df.select(
            "position", col("value").alias("argument")
        ),
        "relationships": foreign_keys_df.select("position", parent_ref, "failing_rows"),
    }
    failing_rows = zero_if_null("failing_rows").alias("failing_rows")
    return union_with_label("test_name", proposals).select(
        table_name, column_name, "test_name", "argument", failing_rows
    )
