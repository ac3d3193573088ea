"""URL allow and block rules, matched through an inverted index on each rule's rarest token.

A token is a maximal run of ASCII letters and digits. Each rule is indexed by one token that every
matching URL must contain: the least frequent one in the input URLs. An equi-join on a URL's tokens
retrieves a few candidate rules, and only their regular expressions are evaluated, so the cost is
nearly independent of the number of rules. Everything runs in Spark SQL.

Site rules specify a host and a path. They match the host and its subdomains when the rule's path is
a prefix of the URL's. Pattern rules are case-insensitive and may match anywhere after ``://``. In a
pattern, ``*`` matches any text, ``^`` a token boundary, a leading ``||`` the start of the host or
of one of its labels, and a trailing ``|`` the end of the URL.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from tallyhouse.llm.frames import save
from tallyhouse.operators.joins import join_lookup, skew_aware_join, lookup_join
from tallyhouse.operators.sizing import Checkpoint

_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "pattern")
_SUBDOMAIN_PREFIX = r"(?:[^/?#]*?\.)??"

# Every URL emits the empty token, which is the index key for rules without a complete token.
_CATCH_ALL_TOKEN = ""


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: after the first ``://``, up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, "://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Extract the path: after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_complete_tokens(template: Column) -> Column:
    """Extract the tokens not adjacent to a ``*``, which a matching URL therefore cannot extend."""
    token_regex = lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)")
    return regexp_extract_all(_ascii_lower(template), token_regex, 0).alias("tokens")


def compile_site_rules(rules_df: DataFrame) -> DataFrame:
    """Compile ``(verdict, host, path)`` rows into regexes and index tokens.

    A null path is treated as empty. Rules with a null verdict or host are dropped.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex_parts = [
        lit(rf"\A{_SUBDOMAIN_PREFIX}"),
        _escape_regex(host),
        lit("(?![^/?#])"),
        _escape_regex(path),
    ]
    return rules_df.dropna(subset=["verdict", "host"]).select(
        lit(True).alias("is_site"),
        concat(host, path).alias("name"),
        "verdict",
        concat(*regex_parts).alias("regex"),
        _extract_complete_tokens(concat(host, lit("/"), path, lit("*"))),
    )


def compile_pattern_rules(rules_df: DataFrame) -> DataFrame:
    """Compile ``(verdict, pattern)`` rows into regexes and index tokens, dropping rows with nulls.

    The segments between wildcards become atomic groups to prevent catastrophic backtracking.
    """
    pattern = col("pattern")
    body = _escape_regex(regexp_replace(pattern, r"\A\|\||\|\z", ""))
    for symbol, replacement in ((r"\^", r"(?:\A|[^a-z0-9]|\z)"), (r"\*", ")(?>.*?")):
        body = replace(body, lit(symbol), lit(replacement))
    prefix = when(pattern.startswith("||"), _SUBDOMAIN_PREFIX).otherwise(".*?")
    suffix = when(pattern.endswith("|"), r"\z)").otherwise(")")
    return rules_df.dropna(subset=["verdict", "pattern"]).select(
        lit(False).alias("is_site"),
        pattern.alias("name"),
        "verdict",
        concat(lit(r"(?is)\A(?>"), prefix, body, suffix).alias("regex"),
        _extract_complete_tokens(concat(lit("*"), pattern, lit("*"))),
    )


def explode_address_tokens(addresses_df: DataFrame) -> DataFrame:
    """Explode each ``address`` (a URL without its scheme) into one row per distinct ``token``."""
    tokens = regexp_extract_all(_ascii_lower(col("address")), lit("[a-z0-9]+"), 0)
    distinct_tokens = array_append(array_distinct(tokens), _CATCH_ALL_TOKEN)
    return addresses_df.select("address", explode(distinct_tokens).alias("token"))


def index_rules(rules_df: DataFrame, tokens_df: DataFrame) -> Checkpoint:
    """Index each rule by its least frequent ``token`` in ``tokens_df``; the longest wins ties."""
    rule_tokens_df = rules_df.withColumn("token", explode_outer("tokens")).fillna(
        {"token": _CATCH_ALL_TOKEN}
    )
    distinct_tokens = save(rule_tokens_df.select("token").distinct())
    counts_df = (
        join_lookup(tokens_df.select("token"), distinct_tokens, ["token"])
        .groupBy("token")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    frequencies_df = skew_aware_join(rule_tokens_df, counts_df, ["token"], "left")
    by_rule = frequencies_df.groupBy("is_site", "name", "verdict", "regex")
    return save(by_rule.agg(min_by("token", sort_key).alias("token")))


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` for each row's ``url``.

    ``rules_df`` is a union of the outputs of ``compile_site_rules`` and ``compile_pattern_rules``.
    ``rule`` and ``pattern`` name the longest matching rule of each kind; block wins ties. The
    verdict comes from the site rule, falling back to the pattern rule and then to ``default``.

    A URL that is null or lacks ``://`` gets an empty host and path and the default verdict.
    Duplicate rows are preserved, empty input produces empty output, and input columns with the
    same names as the result columns are replaced.
    """
    url = col("url")
    address = concat(extract_host(url), _extract_url_part(url, "(?s)://[^/?#]*(.*)"))
    keyed_df = pages_df.drop(*_RESULT_COLUMNS).select(
        struct("*").alias("row"), address.alias("address")
    )
    tokens_df = explode_address_tokens(keyed_df.filter(col("address") != ""))
    index = index_rules(rules_df, tokens_df)
    candidates_df = lookup_join(
        tokens_df,
        index.rows,
        ["token"],
        "inner",
        lookup_size=index.size,
        lookup_repeats=True,
    )
    matches_df = candidates_df.filter(regexp_like("address", "regex"))
    priority = struct(length("name"), "verdict", "name")
    best_matches_df = matches_df.groupBy("address").agg(
        F.max(when(col("is_site"), priority)).alias("site"),
        F.max(when(~col("is_site"), priority)).alias("pattern"),
    )
    return skew_aware_join(keyed_df, best_matches_df, ["address"], "left").select(
        "row.*",
        extract_host(col("row.url")).alias("host"),
        extract_path(col("row.url")).alias("path"),
        col("site.name").alias("rule"),
        coalesce("site.verdict", "pattern.verdict", lit(default)).alias("verdict"),
        col("pattern.name").alias("pattern"),
    )
