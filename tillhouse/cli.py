"""Run a job from the command line."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from tillhouse import jobs
from tillhouse.session import build_session
from tillhouse.streaming.runner import StreamOptions


def _parse_argument(text: str) -> tuple[str, object]:
    """Parse `name=value`, reading the value as a date, a Python literal or otherwise a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    if re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        return name, date.fromisoformat(value)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _format_job_options(job: Callable) -> str:
    """Format the job's keyword arguments and their defaults for its help text."""
    names = []
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.VAR_KEYWORD:
            names += StreamOptions.__annotations__
        elif parameter.default is not parameter.empty and name != "out_dir":
            names.append(f"{name}={parameter.default}")
    return ", ".join(names) or "none"


def _build_parser(catalogue: ModuleType) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name in catalogue.__all__:
        job = getattr(catalogue, name)
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument(
            "data_dir", help="an export with its logs, or the output of a job"
        )
        if "out_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "out_dir", help="the store that the job writes its tables to"
            )
        job_parser.add_argument(
            "--set",
            type=_parse_argument,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"an argument of the job, which has: {_format_job_options(job)}",
        )
        job_parser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None, catalogue: ModuleType = jobs) -> None:
    """Run a job from `catalogue`, then save its result as Parquet or print its first rows."""
    args = _build_parser(catalogue).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    job_kwargs = dict(args.set)
    if "out_dir" in args:
        job_kwargs["out_dir"] = args.out_dir
    result_df = getattr(catalogue, args.job)(
        build_session(), args.data_dir, **job_kwargs
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        display_df = (
            result_df.orderBy("sort_position")
            if "sort_position" in result_df.columns
            else result_df
        )
        display_df.show(args.show, truncate=False)
