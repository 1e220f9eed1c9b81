"""Command-line interface: ``python -m panelcast JOB --data-dir FOLDER [options]``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import date
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelcast.learning.forest import Forest
from panelcast.plans import (
    chain,
    cycles,
    exchange,
    features,
    fitting,
    forecasting,
    mllib,
    monitoring,
    planning,
    quality,
    scoring,
    training,
    updates,
)
from panelcast.spec import Backtests, FeatureGrid, Horizon
from panelcast.streaming import models as live_models
from panelcast.streaming import monitoring as live_monitoring
from panelcast.streaming import panel as live_panel

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    *(
        forecasting,
        cycles,
        planning,
        updates,
        features,
        scoring,
        training,
        fitting,
        mllib,
    ),
    *(exchange, quality, monitoring, chain, live_panel, live_models, live_monitoring),
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions in ``modules`` whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_JOB_MODULES)
# Jobs whose only required arguments are spark and data_dir.
STANDALONE_JOBS: dict[str, Job] = {
    name: job
    for name, job in JOBS.items()
    if sum(p.default is p.empty for p in inspect.signature(job).parameters.values())
    == 2
}

# argparse settings by parameter type. Other types, such as user functions, are Python API only.
_OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    tuple[int, ...]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
}
# Parameters of these types get one option per field.
_OPTION_GROUPS = (Horizon, FeatureGrid, Backtests, Forest)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job. Configure Spark through ``spark-submit`` or ``spark-defaults.conf``."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options["job"]]
    arguments = _build_job_arguments(job, options)
    result = job(SparkSession.builder.getOrCreate(), **arguments)
    if options["save_result"]:
        result.write.parquet(options["save_result"])
    else:
        result.show(truncate=False)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in _get_job_parameters(job):
            if parameter.annotation in _OPTION_GROUPS:
                for field in fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            elif parameter.annotation in _OPTION_TYPES:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--save-result",
            metavar="NEW_FOLDER",
            help="store the result instead of showing it",
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": default, "help": f"default: {default}"}
    parser.add_argument(
        f"--{name.replace('_', '-')}", **kwargs, **_OPTION_TYPES[annotation]
    )


def _build_job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in options.items()
    }
    arguments = {}
    for parameter in _get_job_parameters(job):
        if parameter.annotation in _OPTION_GROUPS:
            overrides = {
                field.name: values[field.name] for field in fields(parameter.default)
            }
            arguments[parameter.name] = replace(parameter.default, **overrides)
        elif parameter.annotation in _OPTION_TYPES:
            arguments[parameter.name] = values[parameter.name]
    return arguments


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]
