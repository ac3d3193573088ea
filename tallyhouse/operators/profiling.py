"""Table profiling: size, column statistics, keys, value distributions and referential integrity."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.numbers import (
    zero_if_null,
    scalar_aggregate,
    percent,
    safe_divide,
    total,
    sum_if,
)
from tallyhouse.operators.frames import (
    alias_columns,
    range_df,
    single_row_df,
    union_all,
)
from tallyhouse.sources.readers import file_metadata_column

EXACT_NUMBER = "decimal(38,18)"

DATE_TYPES = (DateType, TimestampType, TimestampNTZType)

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_MERGE_GROUPS = 256


def _aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute the metrics of all columns in one aggregation and return one row per column."""
    structs = [
        struct(lit(name).alias("column_name"), *alias_columns(aggs))
        for name, aggs in metrics.items()
    ]
    return df.agg(array(*structs).alias("columns")).select(inline("columns"))


def _stored_bytes(df: DataFrame) -> Column:
    row_index = file_metadata_column(df, "row_index")
    file_size = file_metadata_column(df, "file_size")
    return (
        lit(None).cast("bigint")
        if row_index is None
        else sum_if(row_index == 0, file_size)
    )


def count_future_dates(column: str, run_date: date) -> Column:
    """Return an aggregate that counts the rows dated after the run date."""
    return count_if(col(column) > lit(run_date))


def table_overview(df: DataFrame, date_column: str, run_date: date) -> DataFrame:
    """Return a table's size and date range. ``stored_bytes`` is null for non-Parquet sources."""
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        F.min(date_column).alias("min_date"),
        F.max(date_column).alias("max_date"),
        count_future_dates(date_column, run_date).alias("future_rows"),
        _stored_bytes(df).alias("stored_bytes"),
    )


def control_totals(df: DataFrame, column: str) -> DataFrame:
    """Return the row count and one column's sum, for reconciliation with another copy or run."""
    checksum = total(col(column).cast("decimal(38,2)"), "decimal(38,2)")
    return df.agg(count("*").alias("row_count"), checksum.alias("control_total"))


def value_counts(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Count rows per value in columns of the same type, as ``(column_name, value, row_count)``."""
    unpivoted_df = df.select(*columns).unpivot([], None, "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )


def value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with each value's percentage of the total row count."""
    total_rows = scalar_aggregate(df, count("*"))
    return value_counts(df, columns).withColumn("pct", percent("row_count", total_rows))


def unexpected_values(
    df: DataFrame, accepted_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``value_counts`` for trimmed values that are not in their column's accepted list."""
    unexpected_exprs = {
        name: when(~trim(name).isin(*values), trim(name))
        for name, values in accepted_values.items()
    }
    return value_counts(df, alias_columns(unexpected_exprs)).filter(isnotnull("value"))


def _typed_value_counts(df: DataFrame) -> tuple[DataFrame, dict[DataType, str]]:
    """Compute value counts for all columns in one pass, keyed by column ``position``.

    Values of the same data type share one output column, which keeps shuffled rows narrow however
    wide the table is. Also return the mapping from data type to output column name.
    """
    exprs_by_type: dict[DataType, list[Column]] = {}
    for position, field in enumerate(df.schema):
        value_expr = when(col("_position") == position, col(field.name))
        exprs_by_type.setdefault(field.dataType, []).append(value_expr)
    value_columns = {
        data_type: f"value{i}" for i, data_type in enumerate(exprs_by_type)
    }
    values = [
        coalesce(*exprs_by_type[data_type]).alias(column)
        for data_type, column in value_columns.items()
    ]
    positions = explode(sequence(lit(0), lit(len(df.columns) - 1)))
    exploded_df = df.withColumn("_position", positions)
    return (
        exploded_df.groupBy(col("_position").alias("position"), *values).count(),
        value_columns,
    )


def column_profile(
    df: DataFrame, measures: Sequence[str] = (), number_type: str = EXACT_NUMBER
) -> DataFrame:
    """Return each column's type, nulls, exact distinct count, range and, for measures, mean."""
    counts_df, value_columns = _typed_value_counts(df)

    def cast_value(target_type: str, *source_types: type) -> Column:
        matching_columns = [
            column
            for data_type, column in value_columns.items()
            if isinstance(data_type, source_types)
        ]
        values = [lit(None), *map(col, matching_columns)]
        return coalesce(*(value.try_cast(target_type) for value in values))

    is_not_null = reduce(or_, map(isnotnull, value_columns.values()))
    numeric_value = cast_value(number_type, NumericType)
    date_value = cast_value("date", *DATE_TYPES)
    name, data_type = (get(lit(list(labels)), "position") for labels in zip(*df.dtypes))
    weighted_value = cast_value("double", NumericType) * col("count")
    mean = safe_divide(F.sum(weighted_value), sum_if(is_not_null, "count"))
    null_count = sum_if(~is_not_null, "count")
    all_positions_df = range_df(df.sparkSession, len(df.columns), "position")
    return (
        union_all([counts_df, all_positions_df])
        .groupBy("position")
        .agg(
            name.alias("column_name"),
            data_type.alias("data_type"),
            null_count.alias("null_count"),
            percent(null_count, total("count")).alias("null_pct"),
            count_if(is_not_null).alias("distinct_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min(date_value).alias("min_date"),
            F.max(date_value).alias("max_date"),
            when(name.isin(*measures), mean).alias("mean_value"),
        )
        .drop("position")
    )


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count in one pass, shuffling only HyperLogLog sketches.

    The sketches are merged in two stages, so no task receives one from every partition.
    """
    hashes, partial_aggs, metrics = {}, {}, {}
    for i, name in enumerate(df.columns):
        hashes[f"hash{i}"] = when(isnotnull(name), xxhash64(name))
        partial_aggs[f"rows{i}"] = count(f"hash{i}")
        partial_aggs[f"sketch{i}"] = hll_sketch_agg(f"hash{i}", _SKETCH_BITS)
        metrics[name] = {
            "non_null_count": total(f"rows{i}"),
            "approx_distinct": zero_if_null(
                hll_sketch_estimate(hll_union_agg(f"sketch{i}"))
            ),
        }
    merge_group = (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger")
    sketches_df = (
        df.select(merge_group, *alias_columns(hashes))
        .groupBy("merger")
        .agg(*alias_columns(partial_aggs))
    )
    return _aggregate_per_column(sketches_df, metrics)


def duplicate_key_summary(df: DataFrame, key: str) -> DataFrame:
    """Return null, distinct and duplicate counts for a candidate key column."""
    group_size = when(isnotnull(key), col("count"))
    return (
        df.groupBy(key)
        .count()
        .agg(
            lit(key).alias("key_column"),
            sum_if(isnull(key), "count").alias("null_key_rows"),
            count(key).alias("distinct_keys"),
            count_if(group_size > 1).alias("duplicate_groups"),
            total(group_size - 1).alias("excess_rows"),
            zero_if_null(F.max(group_size)).alias("largest_group"),
        )
    )


def _encode_category(name: str, common_values: Sequence[str]) -> Column:
    """Encode common values as their list position, others as ``length:text``, and null as empty.

    The length prefix delimits the text, so distinct rows stay distinct after concatenation.
    """
    position = array_position(lit(list(common_values)), col(name))
    length_prefixed = concat_ws(":", octet_length(name), name)
    return when(position > 0, position.cast("string")).otherwise(length_prefixed)


def key_collisions(
    df: DataFrame, key: str, categories: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Classify duplicate keys as ``copies`` (identical rows), ``reused`` (all differ) or ``mixed``.

    The comparison shuffles every distinct row. ``categories`` maps non-key string columns to their
    common values, which are dictionary-encoded to shrink the shuffle. It never affects the result.
    """
    if categories:
        encoded_columns = (
            _encode_category(name, common_values)
            for name, common_values in categories.items()
        )
        df = df.withColumn("_categories", concat_ws(",", *encoded_columns)).drop(
            *categories
        )
    variants_df = (
        df.filter(isnotnull(key)).groupBy(*df.columns).agg(count("*").alias("_rows"))
    )
    key_counts_df = variants_df.groupBy(col(key).alias("key_value")).agg(
        F.sum("_rows").alias("row_count"), count("*").alias("variant_count")
    )
    kind = (
        when(col("variant_count") == 1, "copies")
        .when(col("variant_count") == col("row_count"), "reused")
        .otherwise("mixed")
    )
    return key_counts_df.filter(col("row_count") > 1).withColumn("kind", kind)


def negative_amount_profile(
    df: DataFrame, amount_column: str, group_column: str
) -> DataFrame:
    """Return statistics on negative amounts per group, plus a grand total row."""
    negative_amount = when(col(amount_column) < 0, col(amount_column))
    grouped_df = df.groupBy(group_column).agg(
        count("*").alias("rows"),
        count(negative_amount).alias("negatives"),
        F.min(negative_amount).alias("least"),
        F.max(negative_amount).alias("greatest"),
        F.sum(negative_amount).alias("sum"),
    )
    rollup_levels_df = grouped_df.withColumn("is_total", explode(lit([False, True])))
    total_placeholder_df = single_row_df(df.sparkSession, is_total=lit(True))
    return (
        union_all([rollup_levels_df, total_placeholder_df])
        .groupBy(
            "is_total", when(~col("is_total"), col(group_column)).alias(group_column)
        )
        .agg(
            total("rows").alias("row_count"),
            total("negatives").alias("negative_count"),
            percent(total("negatives"), total("rows")).alias("negative_pct"),
            F.min("least").alias("min_negative"),
            F.max("greatest").alias("max_negative"),
            safe_divide(F.sum("sum"), total("negatives")).alias("avg_negative"),
        )
    )


def accepted_counts(name: str, accepted_values: Sequence[str]) -> Column:
    """Return an aggregate array with the row count of each accepted value of a trimmed column."""
    position = array_position(lit(list(accepted_values)), trim(name))
    return array(*(count_if(position == i + 1) for i in range(len(accepted_values))))


def uniformity_metrics(counts: Column, tolerance: float = 0.05) -> dict[str, Column]:
    """Return metrics on whether all nonzero ``accepted_counts`` are within tolerance of their mean."""
    nonzero_counts = array_remove(counts, 0)
    value_count = size(nonzero_counts).cast("bigint")
    total_count = aggregate(
        nonzero_counts, lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    # Scale by the number of values so that the final division is the only inexact step.
    max_scaled_deviation = array_max(
        transform(nonzero_counts, lambda n: F.abs(n * value_count - total_count))
    )
    deviation = safe_divide(max_scaled_deviation, total_count)
    is_uniform = (value_count >= 2) & (deviation <= tolerance)
    return {
        "value_count": value_count,
        "max_deviation": deviation,
        "is_uniform": is_uniform,
    }


def uniformity(
    df: DataFrame, accepted_values: Mapping[str, Sequence[str]], tolerance: float = 0.05
) -> DataFrame:
    """Flag columns whose observed accepted values are uniformly distributed, within a tolerance."""
    count_aggs = {
        name: {"counts": accepted_counts(name, values)}
        for name, values in accepted_values.items()
    }
    metrics = uniformity_metrics(col("counts"), tolerance)
    return _aggregate_per_column(df, count_aggs).select(
        "column_name", *alias_columns(metrics)
    )


def referential_integrity(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Count a foreign key's orphan rows and keys, and the parent keys that have children.

    The status is ``PASS`` or ``FAIL``, or ``N/A`` with null metrics if the child has no key column.
    """
    if key not in child_df.columns:
        null_metric = lit(None).cast("bigint")
        return single_row_df(
            child_df.sparkSession,
            column_name=lit(key),
            status=lit("N/A"),
            orphan_rows=null_metric,
            orphan_keys=null_metric,
            covered_parents=null_metric,
            coverage_pct=null_metric.cast("double"),
        )

    marker = lit(1)
    tagged_dfs = [
        child_df.select(key, marker.alias("child")),
        parent_df.select(key, marker.alias("parent")),
    ]
    key_counts_df = (
        union_all(tagged_dfs)
        .groupBy(key)
        .agg(count("child").alias("children"), count("parent").alias("parents"))
    )
    has_parent = isnotnull(key) & (col("parents") > 0)
    orphan_rows = sum_if(~has_parent, "children")
    covered_parents = count_if(has_parent & (col("children") > 0))
    return key_counts_df.agg(
        lit(key).alias("column_name"),
        when(orphan_rows == 0, "PASS").otherwise("FAIL").alias("status"),
        orphan_rows.alias("orphan_rows"),
        count_if(isnotnull(key) & ~has_parent).alias("orphan_keys"),
        covered_parents.alias("covered_parents"),
        percent(covered_parents, count_if(has_parent)).alias("coverage_pct"),
    )
