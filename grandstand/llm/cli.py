"""Command-line interface: ``python -m grandstand.llm <command> --input <folder> --output <folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from grandstand.llm import queries
from grandstand.session import build_session
from grandstand.sources.tables import store, table_path

Command = Callable[[SparkSession, str], DataFrame]

COMMANDS: tuple[Command, ...] = (
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.license_scan,
    queries.personal_data_spans,
    queries.boilerplate_removal,
    queries.exact_duplicates,
    queries.jaccard_components,
    queries.source_mixture,
    queries.sequence_packing,
    queries.training_sequences,
)


def build_parser(commands: Sequence[Command] = COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per command."""
    parser = argparse.ArgumentParser(
        description="Prepare a text corpus for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--input", required=True, help="the folder with the tables of the corpus"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder in which to write <command>.parquet",
        )
        subparser.add_argument(
            "--master", help="the Spark master, when not run through spark-submit"
        )
        subparser.set_defaults(command=command)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and write its result."""
    store(
        args.command(spark, args.input), table_path(args.output, args.command.__name__)
    )


def main(commands: Sequence[Command] = COMMANDS) -> None:
    """Parse the command line, start Spark and run the command."""
    args = build_parser(commands).parse_args()
    with build_session(args.master) as spark:
        run(spark, args)
