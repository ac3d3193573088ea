"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tallyhouse.operators.sizing import checkpoint
from tallyhouse.plans.access import jobs as access
from tallyhouse.plans.dashboard import jobs as dashboard
from tallyhouse.plans.health import jobs as health
from tallyhouse.plans.quality import jobs as quality
from tallyhouse.plans.risk import jobs as risk
from tallyhouse.plans.usage import jobs as usage
from tallyhouse.plans.warehouse import jobs as warehouse
from tallyhouse.session import build_session
from tallyhouse.streaming import jobs as streaming

Jobs = dict[str, Callable[..., DataFrame]]


def collect_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_available_jobs() -> Jobs:
    """Return all job entry points, keyed by name."""
    return collect_jobs(
        warehouse, dashboard, quality, risk, usage, access, health, streaming
    )


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _argparse_kwargs(annotation) -> dict[str, object]:
    """Map a type annotation to keyword arguments for ``add_argument``."""
    if get_origin(annotation) is UnionType:
        return _argparse_kwargs(
            next(arg for arg in get_args(annotation) if arg is not NoneType)
        )
    if get_origin(annotation) is Sequence:
        return {**_argparse_kwargs(get_args(annotation)[0]), "nargs": "*"}
    if dataclasses.is_dataclass(annotation):
        return {"type": lambda text: annotation(**json.loads(text)), "metavar": "JSON"}
    if annotation is bool:
        return {"action": "store_true"}
    parsers = {date: _day, time: time.fromisoformat, datetime: datetime.fromisoformat}
    return {"type": parsers.get(annotation, annotation)}


def _add_job_subparser(subparsers, name: str, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(job=job)
    parser.add_argument(
        "source", help="a folder of <table>.parquet, or catalog:<database>"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help=None if required else "default: %(default)s",
                **_argparse_kwargs(parameter.annotation),
            )
    output = parser.add_argument_group("what to do with the result")
    output.add_argument(
        "--output", help="write it to this new folder instead of showing it"
    )
    output.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )
    output.add_argument(
        "--show", type=int, default=50, help="rows to show (default: 50)"
    )
    output.add_argument(
        "--fail-if", metavar="CONDITION", help="exit with 1 if any row meets it"
    )


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or get_available_jobs()).items():
        _add_job_subparser(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> int:
    """Run the selected job and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, output_path, file_format, rows_to_show, fail_if = (
        options.pop(name) for name in ("job", "output", "format", "show", "fail_if")
    )
    result_df = job(build_session(), **options)
    if fail_if:
        result_df = checkpoint(result_df).rows
    if output_path:
        result_df.write.format(file_format).option("header", True).save(output_path)
    else:
        result_df.show(rows_to_show, truncate=60)
    return int(bool(fail_if) and not result_df.filter(fail_if).isEmpty())
