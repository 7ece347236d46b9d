"""Test the shuffle cost of feed snapshots. All deliveries, including malformed ones, are synthetic."""

from __future__ import annotations

import re

from grandstand.jobs import snapshots
from grandstand.sources.tables import read_table
from tests.rows import delivery_row
from tests.support import assert_rows_equal, parse_date, get_file_mtimes, write_tables
from tests.test_scaling import explain_plan, collect_task_metrics


def test_score_and_calendar_columns_are_not_shuffled(spark, empty, capsys):
    plan = explain_plan(
        snapshots._build_wide_table_from_feed(
            read_table(spark, empty, "daily_feed"), empty
        ),
        capsys,
    )
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    shuffled_cols = set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
    assert {"target1", "player_name"} <= shuffled_cols
    assert not shuffled_cols & {
        "target_avg",
        "year",
        "quarter",
        "month",
        "in_season",
        "season_part",
        "gameday",
    }


def test_payloads_are_shuffled_at_most_once(spark, tmp_path, out):
    payload_bytes = 1_000_000
    deliveries = [
        delivery_row(
            1, "20220501", engagement=[{"playerId": 7, "note": "x" * payload_bytes}]
        )
    ]
    data_dir = write_tables(tmp_path / "in", daily_feed=deliveries)
    task_metrics = collect_task_metrics(
        spark, lambda: snapshots.wide_snapshot_update(spark, data_dir, out)
    )
    assert (
        sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for metrics in task_metrics
        )
        < 1.5 * payload_bytes
    )


def test_edge_case_deliveries_produce_expected_scores_calendar_and_load_log(
    spark, tmp_path, out
):
    records = [{"playerId": 7, "target1": 1, "target2": 4}] * 2 + [{"target1": 3}]
    deliveries = [
        delivery_row(1, "20220501", engagement=records),
        delivery_row(2, "20220501", engagement="[{"),
        delivery_row(3, "20220502", engagement=[]),
        delivery_row(4, "20220502"),
        delivery_row(5, None, engagement=records),
        *[delivery_row(6, "20300101", engagement=[{"playerId": 7}])] * 2,
    ]
    seasons = [{"season_year": 2022, "pre_season_start_date": parse_date("2022-06-01")}]
    snapshots.wide_snapshot_update(
        spark,
        write_tables(tmp_path / "in", daily_feed=deliveries, seasons=seasons),
        out,
    )
    snapshot_df = spark.read.parquet(f"{out}/feed_snapshot")
    assert_rows_equal(
        snapshot_df.select(
            "player_id", "n_copies", "target_avg", "year", "season_part"
        ),
        [
            (7, 2, 2.5, 2022, "Offseason"),
            (None, 1, 3.0, 2022, "Offseason"),
            (7, 2, None, 2030, None),
        ],
    )
    assert len(get_file_mtimes(f"{out}/feed_snapshot")) == 2
    expected_load_log = [
        (1, True),
        (2, False),
        (3, False),
        (4, False),
        (6, True),
        (6, True),
    ]
    assert_rows_equal(spark.read.parquet(f"{out}/loaded_deliveries"), expected_load_log)
