"""Markdown rendering for audit reports.

A report consists of a score and a series of short tables. Each table is limited to its top rows
and rendered in Spark, so report size is bounded regardless of data volume. The report shows the
top findings and total count for each kind, and references an appendix with the full list.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_number,
    format_string,
    greatest,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from tallyhouse.domain import SEVERITIES
from tallyhouse.functions.numbers import total, sum_if
from tallyhouse.operators.frames import map_values, union_all
from tallyhouse.operators.ordering import descending_with_tiebreakers, top_rows

# Points deducted from 100 per kind of finding, regardless of how many subjects it affects.
# Penalising each kind once keeps scores comparable between small and large accounts.
PENALTIES = {"Critical": 25, "High": 10, "Medium": 5, "Low": 2}

FINDINGS_SHOWN_PER_KIND = 10


@dataclass(frozen=True)
class Section:
    """A report heading and its table. ``rows`` must be small unless ``limit`` is set."""

    heading: str
    rows: DataFrame
    order: Sequence[Column | str]
    limit: int | None = None


def _format_cell(column: str, data_type: DataType) -> Column:
    if isinstance(data_type, (IntegralType, FractionalType)):
        text = format_number(column, 2 if isinstance(data_type, FractionalType) else 0)
    else:
        single_line = regexp_replace(col(column).cast("string"), r"\R", " ")
        text = regexp_replace(single_line, r"[\\|<\[`*]", r"\\$0")
    return coalesce(text, lit("-"))


def _concat_ordered(text_col: str, separator: str) -> Column:
    ordered = sort_array(collect_list(struct("position", text_col)))
    return array_join(ordered[text_col], separator)


def _render_section(section: Section) -> DataFrame:
    fields = section.rows.schema.fields
    titles = " | ".join(field.name.replace("_", " ").capitalize() for field in fields)
    header = f"| {titles} |\n|{' --- |' * len(fields)}\n"
    cells = concat_ws(
        " | ", *(_format_cell(field.name, field.dataType) for field in fields)
    )
    if section.limit:
        ranked = top_rows(section.rows, section.order, section.limit)
    else:
        row_number = F.row_number().over(Window.orderBy(*section.order))
        ranked = section.rows.withColumn("position", row_number)
    lines = ranked.select("position", format_string("| %s |", cells).alias("line"))
    table = when(count("*") > 0, concat(lit(header), _concat_ordered("line", "\n")))
    text = concat(lit(f"## {section.heading}\n\n"), table.otherwise("None."))
    return lines.agg(text.alias("text"))


def _finding_sections(findings_df: DataFrame) -> list[Section]:
    severity_desc = map_values("severity", PENALTIES).desc()
    kind_summary = findings_df.groupBy("severity", "finding").agg(
        count("*").alias("subjects"), F.min("action").alias("action")
    )
    rank_window = Window.partitionBy("finding").orderBy(
        *descending_with_tiebreakers("metric", "subject")
    )
    # Spark also applies this limit before the shuffle, so no task receives all rows of a large kind.
    ranked = findings_df.withColumn("place", F.row_number().over(rank_window))
    top_findings = ranked.filter(col("place") <= FINDINGS_SHOWN_PER_KIND)
    # Safe to broadcast: there is at most one row per entry in ``FINDING_KINDS``.
    with_counts = top_findings.join(
        broadcast(kind_summary.select("finding", "subjects")), "finding"
    )
    rank_label = format_string("%d of %d", "place", "subjects").alias("rank")
    return [
        Section("Recommendations", kind_summary, [severity_desc, "finding"]),
        Section(
            "Worst findings of each kind",
            with_counts.select("severity", "finding", rank_label, "subject", "metric"),
            [
                severity_desc,
                "finding",
                *descending_with_tiebreakers("metric", "subject"),
            ],
        ),
    ]


def write_appendix(findings_df: DataFrame, path: str) -> None:
    """Write all findings as CSV to a new directory, sorted by kind and descending metric."""
    ordered = findings_df.orderBy(
        "finding", *descending_with_tiebreakers("metric", "subject")
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    ordered.write.csv(path, header=True, escape='"', **whitespace_options)


def score(findings_df: DataFrame) -> DataFrame:
    """Score an audit from 0 to 100, and count its findings by severity."""
    kind_counts = findings_df.groupBy("severity", "finding").count()
    audit_score = greatest(100 - total(map_values("severity", PENALTIES)), lit(0)).cast(
        "int"
    )
    severity_counts = [
        sum_if(col("severity") == severity, "count").alias(
            f"{severity.lower()}_findings"
        )
        for severity in SEVERITIES
    ]
    return kind_counts.agg(audit_score.alias("score"), *severity_counts)


def build_report(
    title: str, findings_df: DataFrame, evidence: Sequence[Section], appendix_path: str
) -> DataFrame:
    """Return one row with the audit's ``score``, severity counts and full ``markdown`` report."""
    sections = [*_finding_sections(findings_df), *evidence]
    rendered = (
        _render_section(s).withColumn("position", lit(i))
        for i, s in enumerate(sections)
    )
    score_df = score(findings_df)
    score_exprs = [F.max(name).alias(name) for name in score_df.columns]
    body = _concat_ordered("text", "\n\n").alias("body")
    report_df = union_all([score_df, *rendered]).agg(*score_exprs, body)
    counts_template = ", ".join(f"%d {severity.lower()}" for severity in SEVERITIES)
    template = f"# %s\n\n**Score: %d of 100.** Findings: {counts_template}. All are listed in `%s`.\n\n%s"
    markdown = format_string(
        template, lit(title), *score_df.columns, lit(appendix_path), "body"
    )
    return report_df.select(*score_df.columns, markdown.alias("markdown"))
