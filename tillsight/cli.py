"""Command-line interface: ``python -m tillsight JOB SOURCE [options]``.

Each job's options are generated from its function signature, which keeps the two in sync.
"""

import inspect
import logging
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Sequence
from datetime import date
from types import NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillsight.catalog import JOBS, Job
from tillsight.functions.periods import ONE_DAY, add_months, last_sunday
from tillsight.plans.customer_master import get_master_table
from tillsight.plans.daily_sales import get_sales_table
from tillsight.rules import Rules
from tillsight.session import get_session
from tillsight.sources.warehouse import CATALOG_PREFIX, Warehouse

EXPORT_FORMATS = ("parquet", "orc", "csv", "json")

# Help text for common options. Job-specific options are documented in each job's docstring.
OPTION_HELP = {
    "run_date": "the day on which the periods end",
    "period_name": "L12M, FYTD, STD or YTD",
    "target": "the folder for what the job stores, which is otherwise not kept",
    "view": "a catalog view to point at the stored table",
    "sales_table": "the target of daily_sales_refresh",
    "kpi_table": "the target of weekly_kpi_refresh",
    "history_table": "the target of activity_history_refresh",
    "every": "keep running, and look for new files at this interval",
    "files_per_batch": "the most files to take in one step",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and export or show its result."""
    args = build_parser(date.today()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)

    job = JOBS[args.job]
    spark = get_session(f"tillsight {args.job}", dict(args.conf))
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result = job(spark, _open_warehouse(spark, args), **options)
    if args.output:
        export(result, args.output, args.format)
    else:
        result.show(args.show)


def build_parser(today: date) -> ArgumentParser:
    """Build a parser with one subcommand per job and date defaults relative to ``today``."""
    date_defaults = {
        "run_date": today,
        "measure_date": today,
        "first_run_date": add_months(today, -12),
        "last_run_date": today,
        "first_sunday": last_sunday(today - ONE_DAY),
        "last_sunday": last_sunday(today - ONE_DAY),
    }
    parser = ArgumentParser(
        prog="tillsight", description="Retail customer KPIs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for option in _get_job_options(job):
            _add_option(
                subparser, option, date_defaults.get(option.name, option.default)
            )
        _add_shared_arguments(subparser)
    return parser


def export(result: DataFrame, output: str, file_format: str) -> None:
    """Write a result to a new directory, or to a new table given as ``catalog:<database>.<table>``."""
    writer = result.write.format(file_format).option("header", file_format == "csv")
    if output.startswith(CATALOG_PREFIX):
        writer.saveAsTable(output.removeprefix(CATALOG_PREFIX))
    else:
        writer.save(output)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    table_overrides = {}
    if args.sales:
        table_overrides["fact_sales"] = (
            get_sales_table(spark, args.sales).required().read()
        )
    if args.master:
        table_overrides["dim_customer"] = (
            get_master_table(spark, args.master).required().read()
        )
    rules = Rules.from_file(args.rules) if args.rules else Rules()
    return Warehouse(spark, args.source, rules, table_overrides)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return [parameters[name] for name in parameters if name not in ("spark", "source")]


def _add_option(
    parser: ArgumentParser, option: inspect.Parameter, default: object
) -> None:
    """Add a CLI option for a job parameter annotated as ``T``, ``T | None`` or ``Sequence[T]``."""
    (value_type,) = set(get_args(option.annotation) or [option.annotation]) - {NoneType}
    argument_kwargs = {"type": _parse_date if value_type is date else value_type}
    if value_type is bool:
        argument_kwargs = {"action": BooleanOptionalAction}
    elif get_origin(option.annotation) is Sequence:
        argument_kwargs["nargs"] = "+"
    flag = f"--{option.name.replace('_', '-')}"
    help_text = OPTION_HELP.get(option.name, "see above")
    default_suffix = "" if default is None else " (default: %(default)s)"
    parser.add_argument(
        flag, default=default, help=help_text + default_suffix, **argument_kwargs
    )


def _add_shared_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "source", help="the folder of Parquet tables, or catalog:<database>"
    )
    shared = parser.add_argument_group("options of every job")
    shared.add_argument(
        "--sales", help="read sales from this target of daily_sales_refresh"
    )
    shared.add_argument(
        "--master", help="read customers from this target of first_purchase_upsert"
    )
    shared.add_argument("--rules", help="a TOML file of the business rules that differ")
    shared.add_argument(
        "--output", help="a new folder, or catalog:<table>, for the result"
    )
    shared.add_argument(
        "--format", choices=EXPORT_FORMATS, default="parquet", help="of the export"
    )
    shared.add_argument(
        "--show", type=int, default=10, help="rows to print if nothing is exported"
    )
    shared.add_argument(
        "--conf",
        type=_parse_spark_conf,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )


def _parse_date(text: str) -> date:
    return date.fromisoformat(text)


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
