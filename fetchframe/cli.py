"""Command-line interface: ``python -m fetchframe <job> <inputs> [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fetchframe.client.sockets import SocketConnection
from fetchframe.jobs import (
    archives,
    caching,
    calls,
    cookies,
    crawling,
    delivery,
    estimates,
    fetching,
    files,
    freshness,
    health,
    predictions,
    preflight,
    responses,
    streams,
)
from fetchframe.options import parse_setting
from fetchframe.session import get_or_create_session
from fetchframe.sources.live import LiveWeb
from fetchframe.sources.tables import Table

_JOB_MODULES = (
    fetching,
    caching,
    calls,
    delivery,
    archives,
    files,
    preflight,
    responses,
    cookies,
    health,
    freshness,
    crawling,
    streams,
    estimates,
    predictions,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*_JOB_MODULES)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job and show its report. With ``--output``, also write it to the ``report`` table."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        job_kwargs = _build_job_arguments(job, args)
    except ValueError as error:
        parser.error(str(error))

    spark = get_or_create_session(
        SparkSession.builder.appName(f"fetchframe {args.job}")
    )
    report = job(spark, args.inputs, **job_kwargs)
    if args.output:
        report = Table(spark, f"{args.output}/report").replace(report)
    report.show(truncate=60)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    summaries = (
        f"  {name:28}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="fetchframe",
        description="Run a bulk HTTP job on Spark.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("inputs", help="the folder that holds the input tables")
    parser.add_argument(
        "--output", help="the folder for the job's tables; reuse it to resume"
    )
    parser.add_argument(
        "--live", action="store_true", help="ask real servers, not the recording"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job or a fetch setting, such as max_depth=2 or timeout=5",
    )
    return parser


def _build_job_arguments(
    job: Callable[..., DataFrame], args: argparse.Namespace
) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    candidate_kwargs = {"output": args.output}
    if args.live:
        candidate_kwargs |= {"web": LiveWeb(), "connect": SocketConnection}
    job_kwargs = {
        name: value for name, value in candidate_kwargs.items() if name in parameters
    }
    for assignment in args.set:
        name, _, raw_value = assignment.partition("=")
        default = parameters[name].default if name in parameters else None
        if isinstance(default, (str, int, float)):
            job_kwargs[name] = type(default)(raw_value)
        elif "settings" in parameters:
            job_kwargs[name] = parse_setting(name, raw_value)
        else:
            raise ValueError(f"{args.job} has no parameter {name!r}")
    return job_kwargs
