"""Declarative data quality checks. Each check defines a constraint and reports its violations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    to_json,
    unhex,
    when,
)

from tallyhouse.functions.numbers import safe_divide, total, sum_if
from tallyhouse.operators.frames import union_with_label, range_df, union_all
from tallyhouse.operators.joins import lookup_join

CHECK_KEY = ("model", "column_name", "check_name")


@dataclass(frozen=True)
class NotNull:
    """Check that a column contains no nulls."""

    column: str
    name = "not_null"

    def suspect(self) -> Column:
        """Return a predicate for rows that fail the check."""
        return isnull(self.column)

    def failures(self, df: DataFrame) -> DataFrame:
        """Return the rows where the column is null."""
        return df.filter(self.suspect())


@dataclass(frozen=True)
class AcceptedValues:
    """Check that every value is in the accepted list. Nulls pass."""

    column: str
    values: Sequence[str]
    name = "accepted_values"

    def suspect(self) -> Column:
        """Return a predicate for rows that fail the check."""
        return isnotnull(self.column) & ~col(self.column).isin(*self.values)

    def failures(self, df: DataFrame) -> DataFrame:
        """Return the invalid values with their row counts."""
        return df.filter(self.suspect()).groupBy(self.column).count()


@dataclass(frozen=True)
class Unique:
    """Check that a column has no duplicates. Nulls pass.

    Set ``is_digest`` for lowercase hex digests to shuffle them as raw bytes.
    """

    column: str
    is_digest: bool = False
    name = "unique"

    def suspect(self) -> Column:
        """Return a predicate for rows that could fail the check."""
        return isnotnull(self.column)

    def failures(self, df: DataFrame) -> DataFrame:
        """Return the duplicate values with their row counts."""
        return (
            df.filter(self.suspect())
            .groupBy(self.column)
            .count()
            .filter(col("count") > 1)
        )


@dataclass(frozen=True)
class UniqueCombination:
    """Check that a composite key has no duplicates. Null is treated as a value."""

    columns: Sequence[str]
    name = "unique_combination"

    @property
    def column(self) -> str:
        """The column names as a comma-separated label."""
        return ",".join(self.columns)

    def suspect(self) -> Column:
        """Return a predicate for rows that could fail the check."""
        return lit(True)

    def failures(self, df: DataFrame) -> DataFrame:
        """Return the duplicate combinations with their row counts."""
        return df.groupBy(*self.columns).count().filter(col("count") > 1)


@dataclass(frozen=True)
class Relationship:
    """Check referential integrity: every value must exist in the parent column. Nulls pass."""

    column: str
    parent: DataFrame
    parent_column: str
    name = "relationships"

    def suspect(self) -> Column:
        """Return a predicate for rows that could fail the check."""
        return isnotnull(self.column)

    def parent_keys(self) -> DataFrame:
        """Return the distinct parent keys, aliased to the child column's name."""
        return self.parent.select(col(self.parent_column).alias(self.column)).distinct()

    def failures(self, df: DataFrame) -> DataFrame:
        """Return the rows with no matching parent key."""
        child_df = df.filter(self.suspect())
        orphans_df = lookup_join(
            child_df, self.parent_keys(), [self.column], "left_anti"
        )
        return orphans_df.select(*df.columns)


Check = NotNull | AcceptedValues | Unique | UniqueCombination | Relationship


def _value_text(check: Check) -> Column:
    """Serialize the checked value as a string, which is empty for a ``NotNull`` violation."""
    if isinstance(check, NotNull):
        return lit("")
    if isinstance(check, UniqueCombination):
        micros_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
        options = {
            "timestampFormat": f"{micros_format}XXX",
            "timestampNTZFormat": micros_format,
        }
        return to_json(struct(*check.columns), options)
    return col(check.column).cast("string")


def _is_digest(check: Check) -> bool:
    return isinstance(check, Unique) and check.is_digest


def _value_bytes(check: Check) -> Column:
    return (
        unhex(check.column) if _is_digest(check) else _value_text(check).cast("binary")
    )


def _extract_check_values(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    """Emit ``(check, value, row_count)`` in one scan, plus one scan per relationship check.

    A row that passes all row-level checks emits only the keys needed for uniqueness checks.
    """
    value_dfs, single_pass_checks = [], {}
    for check_id, check in checks.items():
        if isinstance(check, Relationship):
            counts_df = df.filter(check.suspect()).groupBy(check.column).count()
            orphans_df = counts_df.join(check.parent_keys(), check.column, "left_anti")
            value_dfs.append(
                orphans_df.select(lit(check_id), _value_bytes(check), "count")
            )
        else:
            single_pass_checks[check_id] = check
    if single_pass_checks:
        uniqueness_ids = [
            i
            for i, check in single_pass_checks.items()
            if isinstance(check, (Unique, UniqueCombination))
        ]
        is_invalid = reduce(
            or_,
            (
                single_pass_checks[i].suspect()
                for i in single_pass_checks
                if i not in uniqueness_ids
            ),
            lit(False),
        )
        check_ids = when(is_invalid, lit(list(single_pass_checks))).otherwise(
            lit(uniqueness_ids).cast("array<int>")
        )
        values = (
            when((col("_check") == check_id) & check.suspect(), _value_bytes(check))
            for check_id, check in single_pass_checks.items()
        )
        exploded_df = df.withColumn("_check", explode(check_ids))
        value_dfs.append(exploded_df.select("_check", coalesce(*values), lit(1)))
    return union_all(
        value_df.toDF("check", "value", "row_count") for value_df in value_dfs
    )


class CheckSuite:
    """Checks on several named tables, all evaluated with one pass over each table."""

    def __init__(
        self, models: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
    ):
        self._models = models
        self._checks = [
            (model, check)
            for model, model_checks in checks.items()
            for check in model_checks
        ]

    def failing_values(self) -> DataFrame:
        """Return each check's failing values as strings, with their row counts."""
        digest_ids = [
            i for i, (_, check) in enumerate(self._checks) if _is_digest(check)
        ]
        value = when(col("check").isin(digest_ids), lower(F.hex("value")))
        value = value.when(~self._is_of(NotNull), col("value").cast("string"))
        return self._with_labels(self._failing(), value.alias("value"), "row_count")

    def results(self) -> DataFrame:
        """Report the ``failures`` and ``status`` of every check.

        Not-null and relationship checks count failing rows; others count distinct failing values.
        """
        failing_df = self._failing()
        failure_count = when(
            self._is_of(NotNull, Relationship), col("row_count")
        ).otherwise(1)
        counts_df = failing_df.select("check", failure_count.alias("failures"))
        all_checks_df = range_df(failing_df.sparkSession, len(self._checks), "check")
        totals_df = (
            union_all([counts_df, all_checks_df])
            .groupBy("check")
            .agg(total("failures").alias("n"))
        )
        status = when(col("n") == 0, "pass").otherwise("fail")
        return self._with_labels(
            totals_df, col("n").alias("failures"), status.alias("status")
        )

    def evidence(self, results_df: DataFrame) -> dict[str, DataFrame]:
        """Return the ``failures`` of each failed check in ``results_df``, keyed by name."""
        failed_checks = set(
            results_df.filter(col("status") == "fail").select(*CHECK_KEY).collect()
        )
        return {
            f"{model}.{check.column}.{check.name}": check.failures(self._models[model])
            for model, check in self._checks
            if (model, check.column, check.name) in failed_checks
        }

    def _is_of(self, *check_types: type) -> Column:
        check_ids = [
            i
            for i, (_, check) in enumerate(self._checks)
            if isinstance(check, check_types)
        ]
        return col("check").isin(*check_ids)

    def _failing(self) -> DataFrame:
        checks_by_model: dict[str, dict[int, Check]] = {}
        for check_id, (model, check) in enumerate(self._checks):
            checks_by_model.setdefault(model, {})[check_id] = check
        candidates_df = union_all(
            _extract_check_values(self._models[m], c)
            for m, c in checks_by_model.items()
        )
        counts_df = candidates_df.groupBy("check", "value").agg(
            total("row_count").alias("row_count")
        )
        # A single predicate prevents pushdown below the aggregate, which would compute values twice.
        max_count = when(
            isnotnull("value"), self._is_of(Unique, UniqueCombination).cast("int")
        )
        return counts_df.filter(col("row_count") > max_count)

    def _with_labels(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        labels = zip(
            *((model, check.column, check.name) for model, check in self._checks)
        )
        label_cols = [
            get(lit(list(values)), "check").alias(name)
            for name, values in zip(CHECK_KEY, labels)
        ]
        return df.select(*label_cols, *columns)


def check_freshness(
    df: DataFrame,
    column: str,
    checked_at: Column,
    warn_hours: int = 24,
    error_hours: int = 48,
) -> DataFrame:
    """Check the age of a table's latest date or timestamp. The status is ``error`` if it has none."""
    latest_df = df.agg(F.max(column).cast("timestamp_ntz").alias("newest"))
    age_hours = (checked_at - col("newest")).cast("bigint") / 3600
    status = when(age_hours <= warn_hours, "pass").when(
        age_hours <= error_hours, "warn"
    )
    return latest_df.select(
        col("newest").cast("date").alias("newest_date"),
        floor(age_hours).alias("age_hours"),
        status.otherwise("error").alias("status"),
    )


def measure_row_fraction(df: DataFrame, condition: Column) -> DataFrame:
    """Measure the fraction of rows that meet a condition. Null for an empty table."""
    return df.agg(safe_divide(count_if(condition), count("*")).alias("observed"))


def measure_orphan_fraction(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Measure the fraction of child rows whose key is null or missing from the parent table."""
    parent_keys_df = parent_df.select(key).distinct().withColumn("known", lit(True))
    counts_df = child_df.groupBy(key).count().join(parent_keys_df, key, "left")
    return counts_df.agg(
        safe_divide(sum_if(isnull("known"), "count"), total("count")).alias("observed")
    )


def measure_row_count(df: DataFrame) -> DataFrame:
    """Measure the row count of a table."""
    return df.agg(count("*").cast("double").alias("observed"))


def filter_out_of_range(
    df: DataFrame, column: str, low: float, high: float
) -> DataFrame:
    """Return the rows whose value lies outside an inclusive range. Nulls are not returned."""
    return df.filter(~col(column).between(low, high))


@dataclass(frozen=True)
class ThresholdCheck:
    """A single-row metric, with error and warning conditions on its ``observed`` value."""

    measurement: DataFrame
    error_if: Callable[[Column], Column]
    warn_if: Callable[[Column], Column] | None = None

    def graded(self) -> DataFrame:
        """Add ``status``: ``error``, ``warn`` or ``pass``. A null measurement passes."""
        status = when(self.error_if(col("observed")), "error")
        if self.warn_if:
            status = status.when(self.warn_if(col("observed")), "warn")
        return self.measurement.withColumn("status", status.otherwise("pass"))


def evaluate_thresholds(thresholds: Mapping[str, ThresholdCheck]) -> DataFrame:
    """Report ``(check_name, observed, status)`` for each named threshold."""
    return union_with_label(
        "check_name", {name: check.graded() for name, check in thresholds.items()}
    )


def reconcile_counts(
    detail_df: DataFrame, summary_df: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Return the groups whose detail row count differs from the count in the summary.

    A group missing from one side counts as zero there, and key comparison is null-safe.
    """
    count_dfs = [
        detail_df.select(*keys, lit(1).alias("raw_count")),
        summary_df.select(*keys, count_column),
    ]
    comparison_df = (
        union_all(count_dfs)
        .groupBy(*keys)
        .agg(
            total("raw_count").alias("raw_count"),
            total(count_column).alias(count_column),
        )
        .withColumn("count_diff", col("raw_count") - col(count_column))
    )
    return comparison_df.filter(col("count_diff") != 0)
