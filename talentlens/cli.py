"""Command-line interface to initialize, refresh and maintain a warehouse and run jobs by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from talentlens.functions.dates import utc_now
from talentlens.jobs import Job, get_all_jobs
from talentlens.plans import refresh, retention
from talentlens.plans.context import Run
from talentlens.plans.lookups import apply_categories
from talentlens.schemas import (
    LATEST_SURVEY_YEAR,
    LOADED_SURVEY_FILES,
    MARKET_TABLES,
    UNMATCHED_VALUES,
)
from talentlens.session import build_session
from talentlens.sources.database import DatabaseUnavailable
from talentlens.sources.inputs import FolderInputs, TableInputs
from talentlens.streaming.activity import LISTING_SESSIONS
from talentlens.streaming.offers import FEED_POSITIONS
from talentlens.warehouse.layout import Warehouse
from talentlens.warehouse.views import count_rows_by_table

Options = argparse.Namespace

_ARGUMENT_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def _show_or_save(rows: DataFrame, options: Options) -> None:
    if options.save:
        rows.write.parquet(options.save)
    else:
        rows.show(options.show, truncate=False)


def _create_run(spark: SparkSession, options: Options) -> Run:
    if options.landing:
        inputs = FolderInputs(spark, options.landing, options.year)
    else:
        inputs = TableInputs(spark, options.data, options.year)
    return Run(
        Warehouse.open(spark, options.data or options.warehouse, options.warehouse),
        inputs,
    )


def _init(spark: SparkSession, options: Options) -> None:
    """Create missing tables, keeping any plain Parquet tables already in the directory."""
    Warehouse.open(spark, options.warehouse, options.warehouse).create(options.reset)


def _tables(spark: SparkSession, options: Options) -> None:
    """List the warehouse tables and their row counts."""
    count_rows_by_table(Warehouse.at(spark, options.warehouse).read_all()).show(
        truncate=False
    )


def _refresh(spark: SparkSession, options: Options) -> None:
    """Load the sources and rebuild the summary, or resume an interrupted refresh."""
    if options.dry_run:
        for step in refresh.plan_steps(options.step, options.source):
            print(f"{step:<15} planned")
        return
    for report in refresh.refresh(
        _create_run(spark, options), options.step, options.source
    ):
        counts = " ".join(f"{name}={value}" for name, value in report.counts.items())
        print(
            f"{report.step:<15} {report.status:<12} {report.seconds:>7.1f}s  {counts}".rstrip()
        )


def _categorize(spark: SparkSession, options: Options) -> None:
    """Apply the landed category script to the stored skills."""
    apply_categories(_create_run(spark, options))


def _purge(spark: SparkSession, options: Options) -> None:
    """Delete expired offers and their links, and update the summary for the affected skills."""
    warehouse = Warehouse.open(spark, options.warehouse, options.warehouse)
    run_time = options.run_time or utc_now()
    retention.purge_and_update_summary(
        warehouse, run_time, options.months, options.year
    )


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact tables that have accumulated many small files from incremental loads."""
    log_tables = (
        UNMATCHED_VALUES,
        LOADED_SURVEY_FILES,
        FEED_POSITIONS,
        LISTING_SESSIONS,
    )
    Warehouse.at(spark, options.warehouse).market.compact([*MARKET_TABLES, *log_tables])


def _obsolete(spark: SparkSession, options: Options) -> None:
    """List data files no longer referenced by any table, for manual deletion."""
    warehouse = Warehouse.at(spark, options.warehouse)
    obsolete_files = warehouse.market.obsolete_files().union(
        warehouse.population.obsolete_files()
    )
    _show_or_save(obsolete_files, options)


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _run_job(spark: SparkSession, options: Options) -> None:
    """Run a job on a data directory, and show or save its result."""
    job = get_all_jobs()[options.job]
    job_kwargs = {
        param.name: getattr(options, param.name) for param in _job_parameters(job)
    }
    _show_or_save(job(spark, options.data, **job_kwargs), options)


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="DIR", help="write the whole result to a new folder"
    )


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--landing", metavar="DIR", help="folder of raw files, by kind"
    )
    input_group.add_argument("--data", metavar="DIR", help="folder of raw input tables")
    parser.add_argument(
        "--year", type=int, default=LATEST_SURVEY_YEAR, help="latest survey year"
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Expose each keyword-only job parameter as a CLI option of the same name and type."""
    parser.add_argument("data", help="folder of tables, or root of a warehouse")
    _add_output_options(parser)
    for parameter in _job_parameters(job):
        option = f"--{parameter.name.replace('_', '-')}"
        arg_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        if arg_type is bool:
            parser.add_argument(option, action="store_true")
            continue
        parser.add_argument(
            option,
            type=_ARGUMENT_PARSERS.get(arg_type, arg_type),
            nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="talentlens", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_warehouse_command(
        name: str, action: Callable[[SparkSession, Options], None]
    ):
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.add_argument("warehouse", help="root folder of the warehouse")
        command.set_defaults(action=action)
        return command

    add_warehouse_command("init", _init).add_argument(
        "--reset", action="store_true", help="recreate all tables empty"
    )
    add_warehouse_command("tables", _tables)

    command = add_warehouse_command("refresh", _refresh)
    _add_input_options(command)
    command.add_argument("--step", choices=refresh.STAGES, default="all")
    command.add_argument("--source", choices=[*refresh.SOURCES, "all"], default="all")
    command.add_argument(
        "--dry-run", action="store_true", help="list the steps, write nothing"
    )

    _add_input_options(add_warehouse_command("categorize", _categorize))

    command = add_warehouse_command("purge", _purge)
    command.add_argument(
        "--run-time", type=datetime.fromisoformat, help="default: now, in UTC"
    )
    command.add_argument("--months", type=int, default=retention.RETENTION_MONTHS)
    command.add_argument(
        "--year", type=int, default=LATEST_SURVEY_YEAR, help="latest survey year"
    )

    add_warehouse_command("compact", _compact)
    _add_output_options(add_warehouse_command("obsolete", _obsolete))

    command = commands.add_parser(
        "run", help=_run_job.__doc__, description=_run_job.__doc__
    )
    command.set_defaults(action=_run_job)
    job_parsers = command.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        doc = inspect.getdoc(job)
        _add_job_options(
            job_parsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.action(build_session(options.master), options)
    except (FileNotFoundError, DatabaseUnavailable, ValueError) as error:
        print(f"talentlens: {error}", file=sys.stderr)
        return 1
    return 0
