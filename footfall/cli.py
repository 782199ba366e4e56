"""Command-line interface: ``python -m footfall JOB --data FOLDER [options]``.

Each job's options come from its function's keyword parameters, and its help text from the docstring.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from footfall.catalog import Job, all_jobs
from footfall.functions.clock import parse_date, parse_days
from footfall.plans.cleaning import BotThresholds
from footfall.session import create_cluster_session, create_local_session
from footfall.sources.tables import Days

# Date and time options are required so that a scheduled run never falls back to a hard-coded date.
_DATETIME_PARSERS = {
    date: parse_date,
    date | str: parse_date,
    datetime: datetime.fromisoformat,
}

_HELP = {
    "folder": "where the job's stored tables lie",
    "export_to": "a new folder for the exported files",
    "compression": "the codec of the exported files, or none; default: %(default)s",
    "day": "the day to read, as yyyy-MM-dd",
    "run_date": "the day of the run, as yyyy-MM-dd; the seven days before it are refreshed",
    "run_time": "the time of the run, as yyyy-MM-ddTHH:mm; the seven days before it are merged",
    "cutoff": "the first day that is not learned from, as yyyy-MM-dd",
    "first_day": "the first day to forecast, as yyyy-MM-dd",
    "question": "the SQL to run on the view",
}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    help_text = _HELP.get(option.name, "default: %(default)s")
    if option.annotation is BotThresholds:
        help_text = (
            "the count that an address must reach to be a bot; default: %(default)s"
        )
        parser.add_argument(
            "--min-page-views",
            type=int,
            default=option.default.page_views,
            help=help_text,
        )
        parser.add_argument(
            "--min-purchases",
            type=int,
            default=option.default.purchases,
            help=help_text,
        )
        parser.add_argument(
            "--bots-from",
            help="a result store whose bots an analysis of clean events may reuse",
        )
    elif option.annotation is Days:
        parser.add_argument(
            flag,
            type=parse_days,
            help="only these days, as yyyy-MM-dd or FIRST..LAST; default: all",
        )
    elif option.annotation in _DATETIME_PARSERS:
        parser.add_argument(
            flag,
            type=_DATETIME_PARSERS[option.annotation],
            required=True,
            help=help_text,
        )
    else:
        parser.add_argument(
            flag,
            type=int if option.annotation is int else str,
            default=option.default,
            help=help_text,
        )


def build_parser(jobs: Mapping[str, Job] | None = None) -> ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to all registered jobs."""
    parser = ArgumentParser(
        prog="footfall", description="Web-behaviour analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.partition("\n")[0],
            description=docstring,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--format",
            default="parquet",
            help="the output's Spark data source; default: parquet",
        )
        subparser.add_argument(
            "--option",
            type=_parse_key_value,
            action="append",
            default=[],
            help="KEY=VALUE for that data source",
        )
        subparser.add_argument(
            "--local",
            action="store_true",
            help="run on this machine and not on a cluster",
        )
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the selected job and write or show its result."""
    options = {
        option.name: (
            BotThresholds(args.min_page_views, args.min_purchases, args.bots_from)
            if option.annotation is BotThresholds
            else getattr(args, option.name)
        )
        for option in _get_job_options(args.job)
    }
    result = args.job(spark, args.data, **options)
    if args.output or args.option:
        writer = result.write.format(args.format).option("header", True)
        writer.options(**dict(args.option)).save(args.output)
    else:
        result.show(truncate=40)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments, start Spark and run the job. Any failure exits with a non-zero status."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    with create_local_session() if args.local else create_cluster_session() as spark:
        run(spark, args)
