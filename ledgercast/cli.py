"""Command-line interface: one subcommand per job, with its parameters as options, plus ``query`` for named queries."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from ledgercast.catalog import JOBS, discover_queries
from ledgercast.session import build_session
from ledgercast.sources.files import read_table, write_table

CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    DataFrame: str,
}


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query over the standard tables in a directory, optionally writing its result to a table."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"Unknown query {name!r}. Known queries: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    return write_table(result, output) if output else result


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Config dataclass fields become options such as ``--panel-target``."""
    parser = argparse.ArgumentParser(
        prog="ledgercast", description="Forecast and monitor daily series on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in (query, *JOBS):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.partition("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for name, param_type, default in _get_job_parameters(job):
            if dataclasses.is_dataclass(param_type):
                for field, field_type in get_type_hints(param_type).items():
                    _add_option(
                        subparser,
                        f"{name}_{field}",
                        field_type,
                        getattr(default, field),
                    )
            else:
                _add_option(subparser, name, param_type, default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its result, showing only the first rows of a DataFrame."""
    options = vars(build_parser().parse_args(argv))
    options = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in options.items()
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgercast").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    job_kwargs = {}
    for name, param_type, default in _get_job_parameters(options["job"]):
        if param_type is SparkSession:
            job_kwargs[name] = spark
        elif param_type is DataFrame:
            job_kwargs[name] = read_table(spark, options[name])
        elif dataclasses.is_dataclass(param_type):
            job_kwargs[name] = param_type(
                **{
                    field: options[f"{name}_{field}"]
                    for field in get_type_hints(param_type)
                }
            )
        else:
            job_kwargs[name] = options.get(name, default)
    result = options["job"](**job_kwargs)
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    else:
        print(result)


def _get_job_parameters(job: Callable) -> list[tuple[str, Any, Any]]:
    type_hints = get_type_hints(job)
    return [
        (name, type_hints[name], p.default)
        for name, p in inspect.signature(job).parameters.items()
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> None:
    """Add an option for a job parameter, skipping types that cannot be parsed from the command line."""
    param_type = (
        get_args(param_type)[0] if get_origin(param_type) is UnionType else param_type
    )
    if param_type is bool:
        type_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is tuple:
        type_kwargs = {"nargs": "*", "type": get_args(param_type)[0]}
    elif param_type in CONVERTERS:
        type_kwargs = {"type": CONVERTERS[param_type]}
    else:
        return
    required = default is inspect.Parameter.empty
    usage_kwargs = (
        {"required": True}
        if required
        else {"default": default, "help": "default: %(default)s"}
    )
    parser.add_argument(f"--{name.replace('_', '-')}", **type_kwargs, **usage_kwargs)
