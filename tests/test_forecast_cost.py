"""Performance tests for forecast evaluation: shuffle volume, materialized row width and codegen method size."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import Row

from grandstand.models import forecast
from grandstand.sources.tables import store
from grandstand.sources.workspace import materialize
from tests.rows import engagement_row, roster_row, player_box_score_row
from tests.support import assert_rows_equal, write_tables
from tests.test_scaling import collect_task_metrics


def test_error_report_shuffles_history_once(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dates = [f"2021-{month:02d}-{day:02d}" for month in (7, 8) for day in range(1, 21)]
    player_days = [(date, player_id) for date in dates for player_id in range(2000)]
    data_dir = write_tables(
        tmp_path,
        engagement=[
            engagement_row(date, player_id, 2.0) for date, player_id in player_days
        ],
        rosters=[roster_row(date, player_id, 1) for date, player_id in player_days],
    )
    expected = [("target1", len(player_days) // 2, 0.0, 0.0)]
    task_metrics = collect_task_metrics(
        spark,
        lambda: assert_rows_equal(forecast.forecast_errors(spark, data_dir), expected),
    )
    assert sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    ) < 2.75 * len(player_days)


def count_values(row: Row) -> int:
    return sum(count_values(value) if isinstance(value, Row) else 1 for value in row)


def test_days_without_games_materialize_fewer_values_than_features(
    spark, tmp_path, monkeypatch
):
    materialized_rows = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        materialized_rows.extend(materialized_df.collect())
        return materialized_df

    monkeypatch.setattr(forecast, "materialize", materialize_spy)
    data_dir = write_tables(
        tmp_path,
        engagement=[engagement_row(f"2021-07-0{day}", 1, 2.0) for day in (1, 2, 3)],
    )
    assert [
        len(row.features)
        for row in forecast.build_feature_table(spark, data_dir).collect()
    ] == [45] * 3
    assert (
        len(materialized_rows) == 3 and max(map(count_values, materialized_rows)) <= 30
    )


def test_codegen_methods_for_stored_results_stay_within_jit_limit(
    spark, messy, monkeypatch, capsys
):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    effective_sizes = []
    original_limit = spark.conf.get(config_key)

    def store_spy(df, path):
        df.explain("codegen")
        method_sizes = map(
            int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        )
        # Spark disables whole-stage codegen for a stage whose generated method exceeds the limit.
        effective_sizes.extend(
            min(size, int(spark.conf.get(config_key))) for size in method_sizes
        )
        return store(df, path)

    monkeypatch.setattr(forecast, "store", store_spy)
    forecast.forecast_errors(spark, messy)
    assert max(effective_sizes) <= 8000
    assert spark.conf.get(config_key) == original_limit


def test_features_include_current_and_previous_day_values(spark, tmp_path):
    july_1, july_2, july_3 = (f"2021-07-0{day}" for day in (1, 2, 3))
    data_dir = write_tables(
        tmp_path,
        engagement=[engagement_row(date, 1, 2.0) for date in (july_1, july_2, july_3)],
        rosters=[roster_row(july_2, 1, 1), roster_row(july_3, 1, 1, "D10")],
        player_box_scores=[
            player_box_score_row(july_2, 1, hits=1),
            player_box_score_row(july_2, 1, game=2, hits=2),
        ],
    )
    missing_day = [0] * 10
    no_game_day = [0, 0.5, 0, *[0] * 7]
    game_day = [
        1,
        1,
        1,
        *(math.log(4) if stat == "hits" else 0 for stat in forecast.GAME_STATS),
    ]
    actual = [
        list(row.features)[16:36]
        for row in forecast.build_feature_table(spark, data_dir)
        .sort("data_date")
        .collect()
    ]
    assert actual == [
        pytest.approx(features)
        for features in (
            no_game_day + missing_day,
            game_day + no_game_day,
            no_game_day + game_day,
        )
    ]
