"""Command-line interface: ``python -m tallyforge <job> [options]``.

Each job is exposed as a subcommand, with options generated from the job function's parameters.
"""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import os
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tallyforge import jobs
from tallyforge.session import build_session

# Read the password from the environment because command-line arguments are visible to other users on the host.
PASSWORD_ENV_VAR = "TALLYFORGE_DATABASE_PASSWORD"

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in :mod:`tallyforge.jobs`, keyed by command name."""
    module_names = (
        f"{jobs.__name__}.{module_info.name}"
        for module_info in pkgutil.iter_modules(jobs.__path__)
    )
    return {
        command: job
        for name in module_names
        for command, job in get_module_jobs(importlib.import_module(name)).items()
    }


def get_module_jobs(module: types.ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``, keyed by command name."""
    module_jobs = {}
    for name, func in inspect.getmembers(module, inspect.isfunction):
        is_local_public = func.__module__ == module.__name__ and not name.startswith(
            "_"
        )
        if (
            is_local_public
            and next(iter(inspect.signature(func).parameters), None) == "spark"
        ):
            module_jobs[name.replace("_", "-")] = func
    return module_jobs


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the jobs from :func:`discover_jobs`."""
    parser = argparse.ArgumentParser(
        prog="tallyforge",
        description="Run a job on Spark and show or store its result.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print otherwise (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyforge").setLevel(logging.INFO)
    result_df = args.job(
        build_session(f"tallyforge {args.job.__name__}"),
        **_build_arguments(args.job, args),
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(args.show, truncate=60)


def _get_typed_parameters(target: Callable) -> list[tuple[inspect.Parameter, Any]]:
    """Return (parameter, type) pairs, unwrapping optionals. Skip ``spark`` and keyword-only (Python API) parameters."""
    hints = typing.get_type_hints(target)
    typed_params = []
    for name, param in inspect.signature(target).parameters.items():
        if name != "spark" and param.kind is not param.KEYWORD_ONLY:
            param_type = hints[name]
            typed_params.append(
                (
                    param,
                    (
                        typing.get_args(param_type)[0]
                        if isinstance(param_type, types.UnionType)
                        else param_type
                    ),
                )
            )
    return typed_params


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for param, param_type in _get_typed_parameters(target):
        flag = "--" + param.name.replace("_", "-")
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param.name == "password":
            parser.set_defaults(password=os.environ.get(PASSWORD_ENV_VAR, ""))
            parser.epilog = f"The password is read from the environment variable {PASSWORD_ENV_VAR}."
        elif param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=param.default
            )
        else:
            is_list = typing.get_origin(param_type) is Sequence
            is_required = param.default is param.empty
            parser.add_argument(
                flag,
                type=typing.get_args(param_type)[0] if is_list else param_type,
                nargs="*" if is_list else None,
                required=is_required,
                default=param.default,
                help=None if is_required else "default: %(default)s",
            )


def _build_arguments(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    kwargs = {}
    for param, param_type in _get_typed_parameters(target):
        is_dataclass = dataclasses.is_dataclass(param_type)
        kwargs[param.name] = (
            param_type(**_build_arguments(param_type, args))
            if is_dataclass
            else getattr(args, param.name)
        )
    return kwargs
