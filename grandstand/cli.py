"""Command-line interface: ``python -m grandstand <command> --input <folder> [--output <folder>]``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, to_json

from grandstand.catalog import COMMANDS, SECTIONS, Command
from grandstand.session import build_session
from grandstand.sources.csv_files import write_csv
from grandstand.sources.tables import store
from grandstand.streaming.runner import Pace


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected name=value")
    return name.strip(), value.strip()


def _settings(text: str) -> dict[str, str]:
    return dict(map(_setting, text.split(",")))


def _properties_file(path: str) -> dict[str, str]:
    try:
        lines = Path(path).read_text(encoding="utf-8").splitlines()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return dict(
        _setting(line) for line in lines if line.strip() and not line.startswith("#")
    )


# Maps each supported command parameter to its type converter and help text.
OPTIONS = {
    "count": (int, "how many to return"),
    "days_after": (int, "the last day after a game to show"),
    "days_around": (int, "the days to show on either side of a move"),
    "dimensions": (
        lambda text: text.split(","),
        "the files to load, such as seasons,teams,players,awards",
    ),
    "first_day": (dt.date.fromisoformat, "the first requested day to cover"),
    "iterations": (int, "the number of iterations"),
    "jdbc_properties": (
        _properties_file,
        "a file of name=value lines for the database connection",
    ),
    "jdbc_url": (str, "also replace the table in this database"),
    "last_day": (dt.date.fromisoformat, "the last requested day to cover"),
    "league_id": (int, "the league of the schedules that are not filed under one"),
    "max_columns": (
        int,
        "the most fields of an entity that become columns; the others share a map",
    ),
    "max_lag": (int, "the greatest lag"),
    "min_cases": (int, "the fewest days that a player must have to be fitted"),
    "min_idle_days": (
        int,
        "the days without a game from which a player counts as long inactive",
    ),
    "rename": (
        _settings,
        "header names to read as other columns, such as date=feed_date,id=team_id",
    ),
    "start_year": (int, "the first year of schedules to flatten"),
    "stopped_on": (
        dt.date.fromisoformat,
        "the first run sees only what arrived before this day",
    ),
    "test_from": (
        dt.date.fromisoformat,
        "learn from the days before this one and test on the rest",
    ),
}


def _format_command_overview() -> str:
    lines = []
    for section, commands in SECTIONS.items():
        lines.append(f"\n{section}")
        lines.extend(
            f"  {command.__name__:<33}{command.__doc__.splitlines()[0]}"
            for command in commands
        )
    return "\n".join(lines)


def _add_arguments(parser: argparse.ArgumentParser, command: Command) -> None:
    parameters = inspect.signature(command).parameters
    parser.add_argument(
        "--input", required=True, help="the folder with the input tables"
    )
    if "output_dir" in parameters:
        parser.add_argument(
            "--output", required=True, help="the folder that the job writes to"
        )
    else:
        parser.add_argument(
            "--output",
            help="the folder to write the report to; without it, the first rows are shown",
        )
        parser.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="the format of the report",
        )
    if "pace" in parameters:
        parser.add_argument(
            "--interval",
            help="keep running, with a batch at this interval, such as '5 minutes'",
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files to take into one batch"
        )
    for name in filter(OPTIONS.get, parameters):
        parse, help_text = OPTIONS[name]
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag,
            type=parse,
            default=parameters[name].default,
            help=f"{help_text} (default: %(default)s)",
        )
    parser.add_argument(
        "--sort",
        nargs="+",
        metavar="COLUMN",
        help="the order of the result; name:desc for descending",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="the rows of the result to print",
    )
    parser.add_argument(
        "--master", help="the Spark master, when not run through spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as name=value",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per catalog entry, deriving its options from the entry's signature."""
    parser = argparse.ArgumentParser(
        prog="grandstand",
        description="Baseball crawl processing and fan engagement analytics on Apache Spark.",
        epilog=_format_command_overview(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="command", required=True, metavar="command", help="one of those below"
    )
    for name, command in COMMANDS.items():
        _add_arguments(
            subparsers.add_parser(name, description=inspect.getdoc(command)), command
        )
    return parser


def _sort_key(text: str) -> Column:
    return (
        desc_nulls_last(text.removesuffix(":desc"))
        if text.endswith(":desc")
        else asc_nulls_last(text)
    )


def _write_report(report_df: DataFrame, path: str, file_format: str) -> None:
    if file_format == "parquet":
        store(report_df, path)
    else:
        json_columns = {
            name: to_json(name)
            for name, data_type in report_df.dtypes
            if "<" in data_type
        }
        write_csv(report_df.withColumns(json_columns), path)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command. Jobs write their own outputs; reports are written or displayed here."""
    command = COMMANDS[args.command]
    parameters = inspect.signature(command).parameters
    options = {name: getattr(args, name) for name in parameters if name in OPTIONS}
    if "pace" in parameters:
        options["pace"] = Pace(args.files_per_batch, args.interval)
    is_job = "output_dir" in parameters
    if is_job:
        options["output_dir"] = args.output
    result_df = command(spark, args.input, **options)
    if args.sort:
        result_df = result_df.orderBy(*map(_sort_key, args.sort))
    if args.output and not is_job:
        _write_report(
            result_df, f"{args.output}/{args.command}.{args.format}", args.format
        )
    elif args.show:
        result_df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start Spark and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("grandstand").setLevel(logging.INFO)
    with build_session(args.master, dict(args.conf)) as spark:
        run(spark, args)
