"""Command-line interface for listing, describing and running jobs and tasks."""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import Any, Union, get_args, get_origin

from loadwright.errors import ConfigurationError, LoadwrightError
from loadwright.functions.times import utc_now
from loadwright.plans import Job, all_jobs
from loadwright.session import build_session
from loadwright.sources.datasets import write_dataset
from loadwright.tasks import TASKS


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code: 0 on success, 2 for configuration errors, 1 for other Loadwright errors."""
    jobs = all_jobs()
    registry = {**jobs, **TASKS}
    options = _build_parser(registry).parse_args(argv)
    try:
        if options.command == "list":
            for name, job in sorted((TASKS if options.tasks else jobs).items()):
                print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        elif options.command == "describe":
            _print_job_parameters(registry[options.name])
        else:
            _run_job(registry[options.name], options)
    except LoadwrightError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 2 if isinstance(error, ConfigurationError) else 1
    return 0


def build_job_arguments(job: Job, settings: dict[str, Any]) -> dict[str, Any]:
    """Convert config file or CLI settings to keyword arguments for ``job``, rejecting unknown names."""
    parameters = _get_job_parameters(job)
    if unknown := sorted(set(settings) - set(parameters)):
        raise ConfigurationError(
            f"{job.__name__} has no settings {unknown}; it has {list(parameters)}"
        )
    return {
        name: _coerce_value(value, parameters[name].annotation)
        for name, value in settings.items()
    }


def _build_parser(registry: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    list_cmd = subparsers.add_parser("list", help="list all jobs")
    list_cmd.add_argument("--tasks", action="store_true", help="list the tasks instead")
    describe_cmd = subparsers.add_parser(
        "describe", help="show what a job or task does and which settings it has"
    )
    run_cmd = subparsers.add_parser("run", help="run a job or task")
    for command in (describe_cmd, run_cmd):
        command.add_argument("name", choices=sorted(registry), metavar="NAME")
    run_cmd.add_argument(
        "--tables", help="a job's input tables: a folder, or catalog:DATABASE"
    )
    run_cmd.add_argument("--output", help="folder for the files that a job writes")
    run_cmd.add_argument(
        "--result",
        help="new folder for the result as Parquet; without it, a few rows are shown",
    )
    run_cmd.add_argument("--config", type=Path, help="JSON or YAML file of settings")
    run_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one setting, as JSON or text",
    )
    run_cmd.add_argument("--master", help="Spark master, unless spark-submit names one")
    return parser


def _print_job_parameters(job: Job) -> None:
    print(inspect.getdoc(job), end="\n\n")
    for name, parameter in _get_job_parameters(job).items():
        if parameter.default is parameter.empty:
            print(f"{name} (required)")
        else:
            print(
                f"{name} = {getattr(parameter.default, '__name__', parameter.default)}"
            )


def _run_job(job: Job, options: argparse.Namespace) -> None:
    settings = _read_config(options.config) if options.config else {}
    settings |= {
        name: _parse_json_or_text(value)
        for name, _, value in (pair.partition("=") for pair in options.set)
    }
    settings |= {
        name: value
        for name in ("tables", "output")
        if (value := getattr(options, name))
    }
    if "as_of" in _get_job_parameters(job):
        settings.setdefault("as_of", utc_now())
    job_kwargs = build_job_arguments(job, settings)
    required = [
        name
        for name, parameter in _get_job_parameters(job).items()
        if parameter.default is parameter.empty
    ]
    if missing := [name for name in required if name not in job_kwargs]:
        raise ConfigurationError(f"{job.__name__} needs the settings {missing}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadwright").setLevel(logging.INFO)
    result_df = job(build_session(job.__name__, options.master), **job_kwargs)
    if options.result:
        print(
            f"{write_dataset(result_df, options.result)} rows written to {options.result}"
        )
    else:
        result_df.show(truncate=40)


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session."""
    return dict(list(inspect.signature(job).parameters.items())[1:])


def _read_config(path: Path) -> dict[str, Any]:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ConfigurationError(
            "reading YAML needs the package pyyaml; JSON needs nothing"
        ) from error
    return yaml.safe_load(text) or {}


def _parse_json_or_text(value: str) -> Any:
    try:
        return json.loads(value)
    except ValueError:
        return value


def _coerce_value(value: Any, annotation: Any) -> Any:
    """Coerce a setting to its annotated type: strings to dates, datetimes or callables, and mappings to dataclasses."""
    target_type = (
        get_args(annotation)[0]
        if get_origin(annotation) in (Union, UnionType)
        else annotation
    )
    if target_type is bytes:
        raise ConfigurationError(
            "a key belongs in the environment, not in a file or on the command line"
        )
    try:
        if value is None:
            return None
        if target_type in (date, datetime):
            return target_type.fromisoformat(str(value))
        if get_origin(target_type) is Callable:
            return pkgutil.resolve_name(value)
        return target_type(**value) if is_dataclass(target_type) else value
    except (TypeError, ValueError, ImportError, AttributeError) as error:
        raise ConfigurationError(
            f"{value!r} is no {target_type.__name__}: {error}"
        ) from error
