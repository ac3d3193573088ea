"""Tests for the command-line interface."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.cli import get_available_jobs, build_parser, main
from tallyhouse.streaming.runner import Pace


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in get_available_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_options_are_parsed_to_job_parameter_types():
    def parse(*args):
        return build_parser().parse_args(args)

    assert parse("top_users", "raw", "--run-date", "2026-01-31").run_date == date(
        2026, 1, 31
    )
    assert parse("budget_breaches", "raw", "--levels", "50", "90").levels == [50, 90]
    assert parse("incremental_daily_summary", "raw", "--cutoffs").cutoffs == []
    assert parse("routing_summary", "raw", "--route-only").route_only
    hourly_trigger = '{"interval": "1 hour"}'
    options = parse(
        "stream_cost_guard", "raw", "--threshold", "0.5", "--pace", hourly_trigger
    )
    assert (options.threshold, options.pace) == (
        Decimal("0.5"),
        Pace(interval="1 hour"),
    )


def test_exports_result_to_csv(spark, awkward_source, target):
    export_args = ["--output", target, "--format", "csv"]
    assert main(["top_users", awkward_source, "--top", "3", *export_args]) == 0
    assert spark.read.csv(target, header=True).select("user_name").count() == 3


def test_fail_if_condition_sets_exit_code(spark, awkward_source, empty_source):
    fail_if_args = ["--fail-if", "status = 'FAIL'"]
    assert main(["referential_integrity", awkward_source, *fail_if_args]) == 1
    assert main(["referential_integrity", empty_source, *fail_if_args]) == 0
