"""Regex patterns for detecting PII and destructive SQL commands. All run in linear time."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    transform,
    upper,
    when,
)


@dataclass(frozen=True)
class Pattern:
    """A regex with a ``marker`` substring that every match contains, used as a cheap prefilter."""

    regex: str
    marker: str = ""

    def count(self, text_col: str) -> Column:
        """Count non-overlapping matches, returning zero for null text."""
        match_count = regexp_count(text_col, lit(self.regex))
        return when(col(text_col).contains(self.marker), match_count).otherwise(0)


# Patterns by PII type. The email pattern matches only the last character of the local part:
# matching all of it finds the same addresses, but takes quadratic time on long runs of letters.
PII_PATTERNS = {
    "ssn": Pattern(r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])", marker="-"),
    "email": Pattern(r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", marker="@"),
    "account": Pattern(r"(?<![0-9])[0-9]{16}(?![0-9])"),
}

# SQL commands that destroy data.
DESTRUCTIVE_KEYWORDS = ("DROP", "TRUNCATE", "DELETE")

_KEYWORD = "|".join(DESTRUCTIVE_KEYWORDS)
COMMENT_OR_QUOTE = r"""(?s)--[^\n]*|/\*.*?(?:\*/|\z)|(')[^']*'?|(")[^"]*"?"""
_DESTRUCTIVE_COMMAND = rf"(?i)(?:\A|;)\s*+({_KEYWORD})(?![A-Za-z0-9_])"


def strip_comments_and_quotes(query_col: str) -> Column:
    """Replace each SQL comment with a space, and each quoted string with its quote and a space."""
    return regexp_replace(query_col, COMMENT_OR_QUOTE, "$1$2 ")


def mentions_destructive_keyword(query_col: str) -> Column:
    """Check for a destructive keyword anywhere, as a cheap prefilter with no false negatives."""
    return col(query_col).rlike(f"(?i){_KEYWORD}")


def destructive_keywords(query_col: str) -> Column:
    """Return an array with the uppercase keyword of each destructive command in a query."""
    keywords = regexp_extract_all(
        strip_comments_and_quotes(query_col), lit(_DESTRUCTIVE_COMMAND), 1
    )
    return transform(keywords, lambda keyword: upper(keyword))
