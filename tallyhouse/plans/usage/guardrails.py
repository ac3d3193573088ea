"""Full-text scans for PII and destructive SQL commands. All are row-level and need no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_remove, col, explode, size, when

from tallyhouse.functions.text import (
    PII_PATTERNS,
    Pattern,
    destructive_keywords,
    mentions_destructive_keyword,
)
from tallyhouse.operators.frames import alias_columns


def find_personal_data(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    text_columns: Sequence[str],
    patterns: Mapping[str, Pattern] = PII_PATTERNS,
) -> DataFrame:
    """Return match counts per pattern for rows containing PII. Matched values are not returned."""
    counts = {
        f"{pii_type}_count": sum(pattern.count(column) for column in text_columns)
        for pii_type, pattern in patterns.items()
    }
    return df.select(*passthrough_columns, *alias_columns(counts)).filter(
        sum(map(col, counts)) > 0
    )


def find_destructive_commands(statements: DataFrame) -> DataFrame:
    """Count each statement's DROP, TRUNCATE and DELETE commands outside comments and quotes."""
    candidates = statements.filter(
        mentions_destructive_keyword("query_text")
    ).withColumn("keywords", destructive_keywords("query_text"))
    other_keywords = array_remove("keywords", col("keyword"))
    return candidates.withColumn("keyword", explode(array_distinct("keywords"))).select(
        "query_id",
        "keyword",
        (size("keywords") - size(other_keywords)).alias("command_count"),
        "user_name",
        "start_time",
    )


def find_guardrail_violations(statements: DataFrame) -> DataFrame:
    """Return statements containing destructive commands or PII, checking both in a single pass."""
    command_count = size(destructive_keywords("query_text"))
    counts = {
        "destructive_commands": when(
            mentions_destructive_keyword("query_text"), command_count
        ),
        "personal_values": sum(
            pattern.count("query_text") for pattern in PII_PATTERNS.values()
        ),
    }
    with_counts = statements.select(
        "query_id", "start_time", "user_name", "role_name", *alias_columns(counts)
    )
    return with_counts.fillna(0, list(counts)).filter(sum(map(col, counts)) > 0)
