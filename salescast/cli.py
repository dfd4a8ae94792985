"""Command-line interface: ``python -m salescast JOB --input DIR [--output DIR]``."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from salescast.plans import (
    audit,
    coverage,
    estimates,
    evaluation,
    features,
    fitting,
    forecasts,
    loading,
    model_steps,
    name_steps,
    preparation,
    prices,
    reports,
    sales_steps,
)
from salescast.plans.rules import Rules
from salescast.session import start_session
from salescast.sources.folders import Outputs
from salescast.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MODULES = (
    *(loading, audit, prices, preparation, coverage, reports, estimates, features),
    *(fitting, evaluation, forecasts, streams, sales_steps, name_steps, model_steps),
)


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Return public functions whose signature starts with ``spark, input_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if hint is Rules:
        for field in dataclasses.fields(Rules):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    elif hint is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            type=(typing.get_args(hint) or [hint])[0],
            nargs="+" if typing.get_origin(hint) is tuple else None,
            default=default,
            help="default: %(default)s",
        )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Expose job-specific parameters as command-line options."""
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in ("spark", "input_dir", "output_dir"):
            _add_option(parser, name, parameter.annotation, parameter.default)


def _add_commands(parser: argparse.ArgumentParser, jobs: dict[str, Job]) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        command.add_argument(
            "--output", help="folder to write to; omit it to only see the result"
        )
        _add_job_options(command, job)


def run_command(
    parser: argparse.ArgumentParser,
    jobs: dict[str, Job],
    argv: Sequence[str] | None = None,
) -> None:
    """Parse the arguments, run the selected job and show the first rows of its result."""
    _add_commands(parser, jobs)
    options = vars(parser.parse_args(argv))
    name, input_dir, output_dir = (
        options.pop(key) for key in ("job", "input", "output")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("salescast").setLevel(logging.INFO)

    spark, job = start_session(), jobs[name]
    if "rules" in inspect.signature(job).parameters:
        options["rules"] = Rules(
            *(options.pop(field.name) for field in dataclasses.fields(Rules))
        )
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, input_dir, output_dir, **options)
    elif output_dir:
        result = Outputs(spark, output_dir).write(
            name, job(spark, input_dir, **options)
        )
    else:
        result = job(spark, input_dir, **options)
    result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the retail jobs."""
    parser = argparse.ArgumentParser(
        prog="salescast", description="Retail sales jobs on Spark."
    )
    run_command(parser, discover_jobs(), argv)
