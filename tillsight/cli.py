"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from tillsight.plans import (
    affinity,
    catalogue,
    catch_up,
    dashboards,
    demand,
    estimates,
    incremental,
    learning,
    loading,
    migrations,
    publishing,
    quality,
    recurring,
    refresh,
    retention,
    sales,
    segments,
    stock,
    stored_facts,
    tuning,
)
from tillsight.session import build_session
from tillsight.sources.csv_files import write_csv
from tillsight.sources.database import Database
from tillsight.sources.scratch import scratch_scope
from tillsight.sources.star import open_star
from tillsight.streaming import intake, lift, live, pairs, running_totals, weekly

_LOAD_MODULES = (
    recurring,
    refresh,
    loading,
    incremental,
    migrations,
    stored_facts,
    catch_up,
    quality,
    dashboards,
    publishing,
)
_ANALYSIS_MODULES = (
    segments,
    retention,
    sales,
    catalogue,
    affinity,
    demand,
    stock,
    estimates,
    learning,
    tuning,
)
_STREAMING_MODULES = (intake, running_totals, weekly, pairs, lift, live)
JOB_MODULES = (*_LOAD_MODULES, *_ANALYSIS_MODULES, *_STREAMING_MODULES)

DATABASE_SOURCE = "database"
_ARGUMENT_TYPES = {"int": int, "Sequence[int]": int, "float": float}
_OPTION_HELP = {
    "source": f"where to look for tables, in order: folders, catalog:<schema>, or last '{DATABASE_SOURCE}' for JDBC",
    "warehouse": "the folder that holds the stored tables",
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the modules' public functions whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=parameter.default is parameter.empty or parameter.name == "warehouse",
        default=argparse.SUPPRESS,
        type=_ARGUMENT_TYPES.get(parameter.annotation.removesuffix(" | None"), str),
        nargs=(
            "+"
            if parameter.annotation.startswith(("list", "Sequence", "Source"))
            else None
        ),
        help=_OPTION_HELP.get(parameter.name),
    )


def _supports_date_range(job: Callable) -> bool:
    """Return whether the job is an analysis or audit of a source, and so can be filtered by date.

    Fact loads are excluded because they would lose all rows outside the date range.
    """
    is_report = (
        inspect.getmodule(job) in (*_ANALYSIS_MODULES, quality)
        and job is not quality.invoice_backfill
    )
    return is_report and "source" in inspect.signature(job).parameters


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser for all jobs. Database settings come from the environment, never from arguments."""
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Retail warehouse analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        summary = (
            inspect.getdoc(job).splitlines()[0].replace("``", "").replace("%", "%%")
        )
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job).replace("``", "")
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "database"):
                _add_option(subparser, parameter)
        if _supports_date_range(job):
            date_range_kwargs = {
                "nargs": 2,
                "type": date.fromisoformat,
                "metavar": ("FIRST", "LAST"),
            }
            subparser.add_argument(
                "--days",
                help="read only the lines sold from one day to another",
                **date_range_kwargs,
            )
        subparser.add_argument(
            "--csv", help="a new folder to which the returned rows are also written"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many of the returned rows to print",
        )
    return parser


def _parse_location(location: str) -> str | Database:
    return Database.from_environment() if location == DATABASE_SOURCE else location


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the selected job and print the first rows of its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name, csv_folder, show_limit = (
        options.pop(option) for option in ("job", "csv", "show")
    )
    if "source" in options:
        options["source"] = [
            _parse_location(location) for location in options["source"]
        ]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)

    spark = build_session()
    if date_range := options.pop("days", None):
        options["source"] = open_star(spark, options["source"], tuple(date_range))
    with scratch_scope(spark):
        result = discover_jobs(modules)[job_name](spark, **options)
        for table, df in (
            {job_name: result} if isinstance(result, DataFrame) else result
        ).items():
            if csv_folder:
                write_csv(df, f"{csv_folder}/{table}")
            df.show(show_limit, truncate=60)
