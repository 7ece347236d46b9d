"""Tests for the command-line interface."""

from __future__ import annotations

import inspect
import re

import pytest

from grandstand import cli
from grandstand.catalog import COMMANDS
from tests.support import assert_matches_statement, assert_rows_equal, get_file_mtimes


def run_cli(spark, *args: str) -> None:
    cli.run(spark, cli.build_parser().parse_args(args))


@pytest.mark.parametrize("name", COMMANDS)
def test_help_lists_an_option_for_every_command_parameter(name, capsys):
    parameters = set(inspect.signature(COMMANDS[name]).parameters) - {
        "spark",
        "data_dir",
        "output_dir",
        "pace",
    }
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([name, "--help"])
    help_text = capsys.readouterr().out
    assert all(
        "--" + parameter.replace("_", "-") in help_text for parameter in parameters
    )


def test_report_without_output_dir_prints_in_requested_sort_order(spark, messy, capsys):
    run_cli(
        spark,
        "monthly_target_means",
        "--input",
        messy,
        "--sort",
        "quarter:desc",
        "month",
        "--show",
        "3",
    )
    assert re.findall(r"^\|(\w+)", capsys.readouterr().out, re.MULTILINE) == [
        "month",
        "10",
        "11",
        "7",
    ]


def test_report_is_written_as_parquet_or_csv(spark, messy, out):
    run_cli(spark, "teams_per_year", "--input", messy, "--output", out)
    assert_matches_statement(
        spark.read.parquet(f"{out}/teams_per_year.parquet"), "teams_per_year", messy
    )
    run_cli(
        spark,
        "autocorrelation_by_lag",
        "--input",
        messy,
        "--output",
        out,
        "--format",
        "csv",
        "--max-lag",
        "1",
    )
    assert_rows_equal(
        spark.read.csv(f"{out}/autocorrelation_by_lag.csv", header=True).select("lag"),
        [("0",), ("1",)],
    )


def test_job_accepts_paths_and_date_range(spark, messy, out):
    run_cli(
        spark,
        "game_flatten_csv",
        "--input",
        messy,
        "--output",
        out,
        "--first-day",
        "2023-01-01",
        "--show",
        "0",
    )
    assert {
        name.rpartition("/")[0] for name in get_file_mtimes(f"{out}/processed_games")
    } == {"year=2023/month=12/day=31"}


def test_stream_accepts_files_per_batch(spark, messy, out):
    run_cli(
        spark,
        "stream_team_results",
        "--input",
        messy,
        "--output",
        out,
        "--files-per-batch",
        "1",
        "--show",
        "0",
    )
    assert_matches_statement(
        spark.read.parquet(f"{out}/team_results/rows"), "stream_team_results", messy
    )


def test_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(["game_flatten_csv", "--input", "somewhere"])
    assert "--output" in capsys.readouterr().err
