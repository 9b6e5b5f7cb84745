"""Run the built-in jobs from the command line: ``python -m tabledoc --help``."""

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import ModuleType
from typing import Any, get_args

from pyspark.sql import DataFrame

from tabledoc import jobs
from tabledoc.session import start_session

_CONVERTERS = {str: str, int: int, datetime: datetime.fromisoformat}

Jobs = Mapping[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the public functions defined in a module whose first parameters are ``spark`` and ``data_dir``."""
    jobs_by_name = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        has_job_signature = list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "data_dir",
        ]
        if (
            has_job_signature
            and function.__module__ == module.__name__
            and not name.startswith("_")
        ):
            jobs_by_name[name] = function
    return jobs_by_name


def discover_jobs() -> Jobs:
    """Return the jobs from all modules in ``tabledoc.jobs``, sorted by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        jobs_by_name |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs_by_name.items()))


def build_parser(offered: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each parameter of a supported type."""
    parser = argparse.ArgumentParser(
        prog="tabledoc", description="Run a job over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in offered.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables as NAME.parquet"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, some rows are shown",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run the job selected on the command line, then write or show its result."""
    options = vars(build_parser(offered or discover_jobs()).parse_args(argv))
    job = options["job"]
    params = list(inspect.signature(job).parameters.values())[1:]
    result_df = job(
        start_session(options["master"]),
        *(_resolve_option(options, param.name, param.default) for param in params),
    )
    if options["output"]:
        result_df.write.parquet(options["output"])
    else:
        result_df.show(truncate=60)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: Any
) -> None:
    """Add an option for a parameter, or for each field of a dataclass, skipping unsupported types."""
    flag = "--" + name.replace("_", "-")
    option_type, *_ = get_args(annotation) or [annotation]
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    elif option_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif option_type in _CONVERTERS:
        parser.add_argument(
            flag,
            type=_CONVERTERS[option_type],
            default=default,
            help="default: %(default)s",
        )


def _resolve_option(options: dict, name: str, default: Any) -> Any:
    if not dataclasses.is_dataclass(default):
        return options.get(name, default)
    overrides = {
        field.name: options[field.name]
        for field in dataclasses.fields(default)
        if field.name in options
    }
    return dataclasses.replace(default, **overrides)
