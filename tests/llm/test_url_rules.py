"""Test indexed URL rule matching against brute force. All URLs are synthetic."""

import re
from random import Random

from pyspark.sql.functions import col, isnotnull, lit, when

from tallyhouse.llm import jobs
from tallyhouse.llm.url_rules import (
    explode_address_tokens,
    index_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.texts import run_reference_sql, table


def make_block_rules(spark, patterns):
    rows = [("block", pattern) for pattern in patterns]
    return compile_pattern_rules(table(spark, rows, verdict="string", pattern="string"))


def matches_url_pattern(pattern, address):
    wildcard_regexes = {"*": ".*", "^": r"(?:^|[^a-z0-9]|$)"}
    unanchored = pattern.removeprefix("||").removesuffix("|")
    body = "".join(wildcard_regexes.get(char, re.escape(char)) for char in unanchored)
    prefix = r"^([^/?#]*\.)?" if pattern.startswith("||") else ""
    return re.search(
        prefix + body + "$" * pattern.endswith("|"), address, re.IGNORECASE
    )


def test_site_rules_handle_edge_case_urls(any_spark):
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "HTTP://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://a.org:80/", "a.org:80", "/", None, "allow"),
        ("x://É.net/a.com/de/?u=y://b.org/", "É.net", "/a.com/de/", None, "allow"),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
        (
            "http://casino.com/" + "a" * 99_999,
            "casino.com",
            "/" + "a" * 99_999,
            None,
            "block",
        ),
    ] * 2
    rule_rows = [*jobs.SITE_RULES, (None, "net", "/"), ("block", None, None)]
    site_rules = compile_site_rules(
        table(any_spark, rule_rows, verdict="string", host="string", path="string")
    )
    rules = site_rules.union(
        make_block_rules(any_spark, ["^casino^", "a*a*a*a*a*z", None])
    )
    pages = table(any_spark, cases, url="string", rule="string").withColumn(
        "address", lit(1)
    )
    assert_same_rows(apply_url_rules(pages, rules).drop("pattern", "address"), cases)
    assert apply_url_rules(pages.limit(0), rules).collect() == []


def test_indexed_pattern_matching_equals_brute_force(spark):
    rng = Random(5)
    parts = ["ad", "ads", "X", "1", ".", ".", "/", "-", "?"]
    addresses = ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(400)]
    patterns = {
        rng.choice(["", "||"])
        + "".join(rng.choices([*parts, "*", "^", "^"], k=rng.randint(3, 6)))
        + rng.choice(["", "", "|"])
        for _ in range(400)
    }
    sorted_patterns = sorted(patterns, key=lambda pattern: (len(pattern), pattern))
    expected = [
        (
            f"http://{address}",
            [None, *(p for p in sorted_patterns if matches_url_pattern(p, address))][
                -1
            ],
        )
        for address in addresses
    ]
    actual = apply_url_rules(
        table(spark, expected, url="string"), make_block_rules(spark, patterns)
    )
    assert_same_rows(actual.select("url", "pattern"), expected)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    addresses = table(
        spark, [("shopping.com/a",), ("shopping.com/ad/",)], address="string"
    )
    rules = make_block_rules(spark, ["||shopping.com/ad/banner", "banner"])
    index = index_rules(rules, explode_address_tokens(addresses)).rows.select(
        "name", "token"
    )
    assert_same_rows(index, [("||shopping.com/ad/banner", "ad"), ("banner", "")])


def test_job_matches_reference_sql_without_python_udfs_or_cross_joins(
    spark, sample_source
):
    actual = jobs.classify_page_urls(spark, sample_source)
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_physical_plan(actual))
    site_verdicts = actual.withColumn(
        "verdict", when(isnotnull("rule"), col("verdict"))
    )
    assert_same_rows(
        site_verdicts.drop("pattern"),
        run_reference_sql("longest_site_rules", sample_source),
    )
