"""Tests for workload analysis boundary conditions and text scans on adversarial input.

All query texts, including the PII they contain, are synthetic.
"""

import re
from datetime import date
from random import Random
from time import monotonic

import pytest

from tallyhouse.plans.usage import jobs
from tests.comparing import assert_same_rows
from tests.tables import make_metering_row, make_query_row


def make_query_history_rows(query_texts):
    return [
        make_query_row(query_id=query_id, query_text=text)
        for query_id, text in enumerate(query_texts)
    ]


def test_busy_period_spans_long_queries_and_gaps_up_to_one_minute(spark, source_of):
    rows = [
        make_query_row("2026-04-01 23:50:00", execution_ms=1_200_000),
        make_query_row("2026-04-01 23:55:00", execution_ms=-5),
        make_query_row("2026-04-02 00:11:00", execution_ms=None),
        make_query_row("2026-04-02 00:12:00.000001", execution_ms=500),
    ]
    periods_df = jobs.warehouse_busy_periods(spark, source_of(query_history=rows))
    expected = [(3, None), (1, 60.000001)]
    assert_same_rows(periods_df.select("query_count", "idle_seconds_before"), expected)


def test_repeat_interval_is_measured_from_previous_execution(spark, source_of):
    durations_by_start = {
        "10:00:00": 1,
        "10:10:00": 10,
        "10:20:00": 100,
        "10:30:00.000001": 1000,
    }
    rows = [
        make_query_row(f"2026-04-01 {start}", execution_ms=ms)
        for start, ms in durations_by_start.items()
    ]
    shared_prefix_rows = [
        make_query_row(query_text="x" * 60_000 + suffix) for suffix in "ab"
    ]
    candidates_df = jobs.result_cache_candidates(
        spark, source_of(query_history=rows + shared_prefix_rows)
    )
    assert_same_rows(candidates_df, [(rows[0]["query_id"], 4, 2, 110)])


def test_credits_are_allocated_by_execution_time_and_sum_to_total(spark, source_of):
    source = source_of(
        warehouse_metering=[
            make_metering_row("2026-04-01 10:00", "8"),
            make_metering_row("2026-04-01 11:00", "3"),
        ],
        query_history=[
            make_query_row("2026-04-01 10:59", execution_ms=900_000),
            make_query_row("2026-04-01 10:00", execution_ms=300_000, user_name=None),
            make_query_row("2026-04-01 11:00", execution_ms=0),
        ],
    )
    expected = [(False, "U1", 1, 6.0), (False, None, 1, 2.0), (True, None, 0, 3.0)]
    assert_same_rows(jobs.user_cost_attribution(spark, source), expected)
    assert jobs.warehouse_efficiency(spark, source).first().total_credits == 11


def test_usage_summary_projects_short_period_to_full_month(spark, source_of):
    credits_by_hour = {"2026-03-31 23:00": "99", "2026-04-01": "4", "2026-04-10": "6"}
    rows = [make_metering_row(*pair) for pair in credits_by_hour.items()]
    source = source_of(service_metering=rows, warehouse_metering=rows)
    summary = jobs.usage_summary(
        spark, source, run_date=date(2026, 4, 10), days=10
    ).first()
    assert summary[:5] == (10, 2, 8, 1, "WH")
    assert summary[5:] == pytest.approx((100, 30, 21, 24))


def test_declining_forecast_is_clamped_at_zero(spark, source_of):
    rows = [make_metering_row(f"2026-04-0{day}", str(6 - day)) for day in (1, 2, 3)]
    source = source_of(warehouse_metering=rows)
    forecast = jobs.warehouse_credit_forecast(
        spark, source, run_date=date(2026, 4, 3), days=3
    ).first()
    assert forecast[2:] == pytest.approx((-1, 6, 2 + 1))


COMMAND_COUNT_CASES = {
    "drop table t; DROP view v;\n\x0bDelete from t": {"DROP": 2, "DELETE": 1},
    "/* ; */truncate/**/t": {"TRUNCATE": 1},
    '-- it\'s fine\ndrop"t"': {"DROP": 1},
    "select '--'; dropé": {"DROP": 1},
    "select 'a\\'; delete": {"DELETE": 1},
    "ALTER TABLE t DROP COLUMN c": {},
    "dr/**/op t; drop_t; delete1": {},
    "'' drop t": {},
    "select '; drop t": {},
    "/*/ ; drop t": {},
    "-- x\r; drop t": {},
    "\xa0drop t": {},
}


def test_detects_destructive_commands_outside_comments_and_quotes(spark, source_of):
    result_df = jobs.destructive_statements(
        spark, source_of(query_history=make_query_history_rows(COMMAND_COUNT_CASES))
    )
    expected = [
        (i, *item)
        for i, counts in enumerate(COMMAND_COUNT_CASES.values())
        for item in counts.items()
    ]
    assert_same_rows(result_df.select("query_id", "keyword", "command_count"), expected)


def test_email_counts_match_reference_regex(spark, source_of):
    rng = Random(7)
    fragments = ["a", "ab", ".", "@", "-", "_", " ", ".io", "1"]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(2000)]
    counts = [
        len(re.findall(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", t))
        for t in texts
    ]
    result_df = jobs.pii_scan(
        spark, source_of(query_history=make_query_history_rows(texts))
    )
    expected = [(query_id, count) for query_id, count in enumerate(counts) if count]
    assert max(counts) > 1
    assert_same_rows(result_df.select("query_id", "email_count"), expected)


def test_ssn_and_card_matches_require_non_digit_boundaries(spark, source_of):
    texts = [
        "x000-12-3456,000-12-3456",
        "0" * 16,
        "0" * 17,
        "1000-12-3456",
        "0000 1111 2222 3333",
    ]
    result_df = jobs.pii_scan(
        spark, source_of(query_history=make_query_history_rows(texts))
    ).drop("user_name")
    assert_same_rows(result_df, [(0, 2, 0, 0), (1, 0, 0, 1)])


def test_long_query_texts_are_fully_scanned_in_linear_time(spark, source_of):
    size = 10**6
    prefixes = [
        "a" * size,
        "a@" + "b." * size,
        f"/*{'*' * size}/",
        "''" * size,
        ";" + " " * size,
    ]
    source = source_of(
        query_history=make_query_history_rows(
            f"{prefix} x; drop a@example.org" for prefix in prefixes
        )
    )
    start = monotonic()
    assert jobs.pii_scan(spark, source).filter("email_count = 1").count() == len(
        prefixes
    )
    assert jobs.destructive_statements(spark, source).count() == len(prefixes)
    assert monotonic() - start < 60


def test_queries_differing_only_in_literals_normalize_to_same_pattern(spark, source_of):
    texts = [
        "select c1 from \"t--'\" where x in (1, 'a;', 22) -- first",
        "SELECT/**/c1\n FROM \"T--'\" WHERE x IN ('');;",
        "/* nothing */ ;",
    ]
    rows = [make_query_row(query_text=text, execution_ms=500) for text in texts]
    hotspots_df = jobs.statement_hotspots(spark, source_of(query_history=rows))
    pattern = 'SELECT C1 FROM "T--\'" WHERE X IN (?)'
    assert_same_rows(hotspots_df, [(pattern, 2, 1, 1.0, 0.5, rows[0]["query_id"])])


def test_back_to_back_queries_are_not_counted_as_concurrent(spark, source_of):
    durations_by_start = {
        "2026-03-26 23:30": 60,
        "2026-03-27 00:30": 60,
        "2026-03-27 01:15": 45,
    }
    rows = [
        make_query_row(start, execution_ms=minutes * 60_000)
        for start, minutes in durations_by_start.items()
    ]
    hourly_df = jobs.warehouse_concurrency(spark, source_of(query_history=rows))
    assert_same_rows(
        hourly_df.select(hourly_df.columns[3:]),
        [(2, 1, 1.0, 3600.0), (2, 2, 1.25, 3600.0)],
    )
