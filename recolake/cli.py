"""Command-line interface: ``python -m recolake JOB INPUT [--output-dir DIR] [options]``.

Options are derived from each job's signature. A dataclass parameter adds one option per field.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args, get_origin

from recolake.registry import get_all_jobs
from recolake.session import build_session
from recolake.sources.folders import Folder
from recolake.sources.table import Table


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="recolake", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in get_all_jobs().items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--output-dir", help="the folder to write to")
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        input_param, *option_params = _get_parameters(job)[1:]
        subparser.add_argument(input_param.name)
        for param in option_params:
            if dataclasses.is_dataclass(param.annotation):
                for field in _get_parameters(param.annotation):
                    _add_option(
                        subparser,
                        field.replace(default=getattr(param.default, field.name)),
                    )
            elif param.name != "output_dir":
                _add_option(subparser, param)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. If it writes no output itself, ``--output-dir`` saves a table named after it."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("recolake").setLevel(logging.INFO)
    spark = build_session(f"recolake {args.job.__name__}")
    job_kwargs = _build_arguments(_get_parameters(args.job)[1:], args)
    result_df = args.job(spark, **job_kwargs)
    if args.output_dir and "output_dir" not in job_kwargs:
        result_df = Table(Folder(spark, args.output_dir) / args.job.__name__).replace(
            result_df
        )
    if args.show:
        result_df.show(args.show)


def _get_parameters(func: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(func).parameters.values())


class _KeyValues(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type = param.annotation
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if param_type is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Mapping:
        option_kwargs = {"action": _KeyValues, "nargs": "+", "metavar": "KEY=VALUE"}
    elif get_origin(param_type) is Sequence:
        option_kwargs = {"type": get_args(param_type)[0], "nargs": "*"}
    else:
        option_kwargs = {
            "type": datetime.fromisoformat if param_type is datetime else param_type
        }
    if param.default is param.empty:
        option_kwargs.update(required=True)
    else:
        option_kwargs.update(default=param.default, help="default: %(default)s")
    parser.add_argument("--" + param.name.replace("_", "-"), **option_kwargs)


def _build_arguments(
    params: list[inspect.Parameter], args: argparse.Namespace
) -> dict[str, object]:
    def resolve_value(param: inspect.Parameter) -> object:
        if dataclasses.is_dataclass(param.annotation):
            return param.annotation(
                **_build_arguments(_get_parameters(param.annotation), args)
            )
        return getattr(args, param.name)

    return {param.name: resolve_value(param) for param in params}
