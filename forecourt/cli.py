"""Command-line interface: `forecourt JOB --source FOLDER ...`.

Each job in `forecourt.plans` is exposed as a subcommand, with its parameters as options. `--today`
defaults to the current date in UTC.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import sys
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from forecourt.plans import (
    changes,
    dashboard,
    exports,
    incremental,
    loads,
    predictions,
    quality,
    sales,
    stock,
    streams,
    users,
)
from forecourt.session import build_session
from forecourt.sources.sql_statements import DumpRefused
from forecourt.sources.tables import SchemaMismatch

discover_jobs = (
    dashboard,
    exports,
    loads,
    quality,
    changes,
    incremental,
    sales,
    stock,
    users,
    predictions,
    streams,
)


def jobs() -> dict[str, Callable]:
    """Return the public plan functions that take a `spark` parameter, keyed by name."""
    return {
        name: function
        for module in discover_jobs
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _argument_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Run a dealership data job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            default = (
                datetime.now(UTC).date()
                if parameter.name == "today"
                else parameter.default
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=default is parameter.empty,
                default=default,
                help=(
                    None
                    if default in (parameter.empty, None)
                    else "default: %(default)s"
                ),
                **_parse_json_arg(type_hints[parameter.name]),
            )
        subparser.add_argument(
            "--output", help="a new folder for the result, which is else printed"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "json", "csv"), default="parquet"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job. Return exit code 1 if its input fails validation."""
    options = vars(_argument_options().parse_args(argv))
    job, output, file_format = (
        options.pop(name) for name in ("job", "output", "format")
    )
    try:
        result = job(spark or build_session(), **options)
    except (loads.LoadRefused, DumpRefused, SchemaMismatch) as error:
        print(f"forecourt: {error}", file=sys.stderr)
        return 1
    if result is not None and output:
        result.write.save(output, file_format, header=True, ignoreNullFields=False)
    elif result is not None:
        result.show(truncate=False)
    return 0


def _parse_json_arg(type_hint: object) -> dict:
    """Return the `add_argument` keyword arguments for a parameter annotated with `type_hint`."""
    if isinstance(type_hint, types.UnionType):
        type_hint = typing.get_args(type_hint)[0]
    arg_type = typing.get_origin(type_hint) or type_hint
    if arg_type is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if arg_type is typing.Literal:
        return {"choices": typing.get_args(type_hint)}
    if arg_type is Sequence:
        return {"nargs": "*"}
    if arg_type is Mapping:
        return {"type": _json, "metavar": "JSON|@FILE"}
    if dataclasses.is_dataclass(arg_type):
        return {"type": lambda text: arg_type(**_json(text)), "metavar": "JSON|@FILE"}
    return {"type": arg_type}


def _json(text: str) -> dict:
    """Parse a JSON object given inline or, to keep credentials off the command line, as `@FILE`."""
    return json.loads(Path(text[1:]).read_text() if text.startswith("@") else text)
