"""Command-line interface: ``python -m propensity <job> <data_dir>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from propensity.plans import (
    cleaning,
    evaluation,
    exports,
    features,
    feeds,
    profiles,
    sampling,
    studies,
    tables,
    training,
    tuning,
)
from propensity.session import get_session

_JOB_MODULES = (
    exports,
    tables,
    profiles,
    cleaning,
    sampling,
    features,
    training,
    evaluation,
    tuning,
    studies,
    feeds,
)


def find_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the modules' public functions that take ``(spark, data_dir)`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job_function(function)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job, then write its result to Parquet or show its first rows."""
    args = _build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("propensity").setLevel(logging.INFO)
    job_kwargs = {"output_dir": args.output_dir} if "output_dir" in args else {}
    result = args.job(get_session(args.master), args.data_dir, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


def _is_job_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation == "DataFrame"


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="propensity", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, function in find_jobs(modules).items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        job = subparsers.add_parser(name, help=summary, description=description)
        job.set_defaults(job=function)
        job.add_argument("data_dir", help="the folder that holds the input")
        job.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        job.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        job.add_argument(
            "--rows", type=int, default=20, help="how many rows to show otherwise"
        )
        if "output_dir" in inspect.signature(function).parameters:
            job.add_argument(
                "--output-dir", help="where the job keeps its tables and reports"
            )
    return parser
