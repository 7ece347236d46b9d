"""Test the query plan and shuffle properties that commands need to scale to a large cluster."""

from __future__ import annotations

import inspect
import json
import re
import time
import uuid
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from grandstand.catalog import COMMANDS
from grandstand.plans import persistence
from grandstand.sources.tables import read_table
from grandstand.streaming import player_state, summaries
from tests.messy_league import generate_messy_tables
from tests.rows import (
    delivery_row,
    engagement_row,
    game_row,
    roster_row,
    player_box_score_row,
    response_row,
    schedule_document,
    team_box_score_row,
)
from tests.support import parse_date, write_rows, write_tables

HOT_KEY_ROWS = 20_000
# AQE size thresholds for splitting skewed partitions, scaled down for the test tables.
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}


def explain_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [name for name, command in COMMANDS.items() if ".plans." in command.__module__],
)
def test_reports_use_equi_joins_and_avoid_python_udfs(spark, messy, capsys, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        explain_plan(COMMANDS[name](spark, messy), capsys),
    )


def test_autocorrelation_uses_one_scan_and_one_window_for_all_lags(
    spark, messy, capsys
):
    plan = explain_plan(persistence.player_autocorrelation(spark, messy), capsys)
    assert [
        count_nodes(plan, node_type) for node_type in ("Scan", "Exchange", "Window")
    ] == [1, 2, 1]


@pytest.fixture(scope="module")
def piled(tmp_path_factory):
    """Write the messy league tables, skewed by many duplicate rows for a single player, team, game and date."""
    date = "2021-07-10"
    tables = generate_messy_tables()
    hot_row_by_table = {
        "engagement": engagement_row(date, 99, 1.0, 2.0, 3.0, 4.0),
        "rosters": roster_row(date, 99, 1),
        "player_box_scores": player_box_score_row(date, 99, game=999, rbi=1),
        "games": game_row(date, 999, 1, 4, 2, 1),
        "team_box_scores": team_box_score_row(date, 999, 1),
        "standings": {"data_date": parse_date(date), "team_id": 1, "division_rank": 1},
    }
    for table_name, row in hot_row_by_table.items():
        tables[table_name] += [row] * HOT_KEY_ROWS
    # Models train on dates before August 2021 and are evaluated on the rest, so both splits need a hot key.
    tables["engagement"] += [
        engagement_row("2021-09-01", 99, 1.0, 2.0, 3.0, 4.0)
    ] * HOT_KEY_ROWS
    tables["players"].append(
        {"player_id": 99, "player_name": "Piled", "primary_position_name": "Pitcher"}
    )
    payloads = {
        "engagement": [{"playerId": 99}],
        "rosters": [{"playerId": 99}],
        "games": [{"gamePk": 999}],
    }
    for record_id in range(1000, 1000 + HOT_KEY_ROWS):
        tables["daily_feed"].append(delivery_row(record_id, "20221001", **payloads))
        tables["schedule_responses"].append(
            response_row(record_id, date, schedule_document(999), league_id=1)
        )
        tables["game_responses"].append(response_row(record_id, date, {}, game_pk=999))
    return write_tables(tmp_path_factory.mktemp("piled"), **tables)


def collect_task_metrics(spark, action: Callable[[], object]) -> list[dict]:
    """Run the action and return its per-task metrics from the Spark event log."""
    log_path = next(Path(spark.conf.get("spark.eventLog.dir")).glob("local-*"))
    start_offset = log_path.stat().st_size
    sentinel = uuid.uuid4().hex
    action()
    # Event logging is asynchronous; once the sentinel job appears, all of the action's events have been written.
    spark.sparkContext.setJobDescription(sentinel)
    spark.range(1).collect()
    spark.sparkContext.setJobDescription(None)
    with log_path.open() as log_file:
        log_file.seek(start_offset)
        events = log_file.read()
        while sentinel not in events:
            time.sleep(0.05)
            events += log_file.read()
    task_end_events = (
        json.loads(line)
        for line in events.split(sentinel)[0].splitlines()
        if '"SparkListenerTaskEnd"' in line
    )
    return [
        event["Task Metrics"] for event in task_end_events if "Task Metrics" in event
    ]


def shuffle_rows_per_task(spark, action: Callable[[], object]) -> list[int]:
    """Run the action and return the number of shuffle records read by each task."""
    return [
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in collect_task_metrics(spark, action)
    ]


def max_task_shuffle_rows(
    spark, command_name: str, data_dir: str, output_dir: str
) -> int:
    """Run the command and return the maximum number of shuffle records read by any task."""
    command = COMMANDS[command_name]
    options = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(command).parameters
        else {}
    )
    return max(
        shuffle_rows_per_task(
            spark,
            lambda: command(spark, data_dir, **options).write.save(
                None, "noop", "overwrite"
            ),
        )
    )


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write skewed tables: many players on one team and date, plus duplicate engagement and team box score rows."""
    date = "2021-07-10"
    data_dir = tmp_path_factory.mktemp("crowded")
    tables = generate_messy_tables()
    for player in range(1000, 1000 + HOT_KEY_ROWS):
        tables["engagement"] += [
            engagement_row(date, player, player / 1000),
            engagement_row(date, 7777777, 1.0),
        ]
        tables["rosters"].append(roster_row(date, player, 1))
        tables["player_box_scores"].append(player_box_score_row(date, player))
        tables["team_box_scores"].append(team_box_score_row(date, 999, 1))
    tables["players"].append({"player_id": 7777777, "primary_position_name": "Pitcher"})
    for table_name, rows in tables.items():
        for part in range(8):
            write_rows(
                data_dir / f"{table_name}.parquet" / f"{part}.parquet",
                table_name,
                rows[part::8],
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "team_season_win_ratio",
            "team_top_ten_players",
            "team_runs_engagement",
            "stream_team_engagement",
        ),
    ],
)
def test_hot_join_key_is_split_across_tasks(
    spark, crowded, out, as_if_large, settings, name
):
    settings(SKEW_JOIN_CONF)
    assert max_task_shuffle_rows(spark, name, crowded, out) < HOT_KEY_ROWS


@pytest.mark.parametrize(
    "stream",
    [
        summaries.stream_feed_daily_means,
        summaries.stream_team_engagement,
        summaries.stream_team_results,
        player_state.stream_player_idle_state,
    ],
)
def test_incremental_stream_run_does_not_rescan_history(spark, tmp_path, out, stream):
    def write_input_batch(batch_name: str, dates: list[str], ids: range) -> None:
        keys = [(date, entity_id) for date in dates for entity_id in ids]
        tables = {
            "engagement": [engagement_row(date, player, 1.0) for date, player in keys],
            "rosters": [roster_row(date, player, 1) for date, player in keys],
            "player_box_scores": [
                player_box_score_row(date, player) for date, player in keys
            ],
            "games": [game_row(date, game_pk, 1, 2, 1, 0) for date, game_pk in keys],
            "team_box_scores": [
                team_box_score_row(date, game_pk, 1) for date, game_pk in keys
            ],
            "daily_feed": [
                delivery_row(
                    int(date[-2:]),
                    date.replace("-", ""),
                    engagement=[{"playerId": player} for player in ids],
                )
                for date in dates
            ],
        }
        for table_name, rows in tables.items():
            write_rows(
                tmp_path / f"{table_name}.parquet" / f"{batch_name}.parquet",
                table_name,
                rows,
            )

    write_input_batch(
        "earlier", [f"2021-05-{day:02d}" for day in range(1, 31)], range(300)
    )
    stream(spark, str(tmp_path), out)
    write_input_batch("later", ["2021-05-31"], range(1))
    task_metrics = collect_task_metrics(
        spark, lambda: stream(spark, str(tmp_path), out)
    )
    assert (
        sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)
        < 30 * 300 / 4
    )
