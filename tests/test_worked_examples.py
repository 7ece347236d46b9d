"""Test reports on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

import math

from grandstand.models import baseline
from grandstand.plans import feed, performance, quality, rosters
from tests.rows import delivery_row, engagement_row, roster_row, player_box_score_row
from tests.support import assert_rows_equal, parse_date, write_tables

MAY_1 = "2021-05-01"
MAY_2 = "2021-05-02"
MAY_3 = "2021-05-03"
SEASON = {
    "season_year": 2021,
    "regular_season_start_date": parse_date(MAY_1),
    "post_season_end_date": parse_date(MAY_2),
}


def standing_row(date: str, team: int, **ranks) -> dict:
    return {"data_date": parse_date(date), "team_id": team, **ranks}


def test_each_missing_enrichment_counts_once_per_player_day(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        engagement=[engagement_row(MAY_1, player) for player in (1, 1, 2, 3)]
        + [engagement_row("2019-05-09", 1)],
        seasons=[SEASON],
        players=[{"player_id": 1}],
        teams=[{"team_id": 7, "team_name": "Owls"}, {"team_id": 8}],
        rosters=[
            roster_row(MAY_1, 1, 7),
            roster_row(MAY_1, 1, 8),
            roster_row(MAY_1, 2, 8),
            roster_row(MAY_1, 2, None),
        ],
        player_box_scores=[
            player_box_score_row(MAY_1, 1, team=7),
            player_box_score_row(MAY_1, 1, team=8),
            player_box_score_row(MAY_1, 2, team=None),
        ],
        standings=[standing_row(MAY_1, 8)],
    )
    expected = [
        (parse_date(MAY_1), 3, 0, 2, 1, 1, 1, 1),
        (parse_date("2019-05-01"), 1, 1, 0, 1, 0, 1, 0),
    ]
    assert_rows_equal(quality.wide_join_coverage(spark, data_dir), expected)


def test_field_drift_counts_null_fields_as_present_and_ignores_nested_fields(
    spark, tmp_path
):
    deliveries = [
        delivery_row(1, "20210501", awards=[{"a": None}, {}]),
        delivery_row(2, "20210503", awards=[{"a": {"b": 1}, "A": "null"}]),
        delivery_row(3, "20210532", awards=[{"c": 1}]),
        delivery_row(4, "20210502", awards='[{"d": 1}, 2]'),
    ]
    drift_df = feed.feed_field_drift(
        spark, write_tables(tmp_path, daily_feed=deliveries)
    )
    assert_rows_equal(
        drift_df.drop("entity"),
        [
            ("a", 2, 1, 1, parse_date(MAY_1), parse_date(MAY_3)),
            ("A", 1, 0, 2, parse_date(MAY_3), parse_date(MAY_3)),
        ],
    )


def test_roster_runs_span_date_gaps_and_use_lowest_team_id(spark, tmp_path):
    roster_entries = [
        (1, 7, "A"),
        (2, 7, "A"),
        (2, 8, "A"),
        (2, None, "A"),
        (9, 7, "A"),
        (10, 7, "a"),
    ]
    roster_entries += [(11, None, None), (12, None, None)]
    data_dir = write_tables(
        tmp_path,
        rosters=[
            roster_row(f"2021-05-{day:02d}", 1, *rest) for day, *rest in roster_entries
        ],
    )
    runs_df = rosters.roster_runs(spark, data_dir).selectExpr(
        "run_number",
        "team_id",
        "status_code",
        "day(first_date)",
        "day(last_date)",
        "n_days",
    )
    assert_rows_equal(
        runs_df,
        [(1, 7, "A", 1, 9, 3), (2, 7, "a", 10, 10, 1), (3, None, None, 11, 12, 2)],
    )


def test_baseline_uses_global_fallback_for_unseen_players_and_counts_duplicates(
    spark, tmp_path
):
    training_rows = [
        engagement_row(MAY_1, 1, 10.0),
        engagement_row(MAY_1, 1, 10.0),
        engagement_row(MAY_2, 1, 40.0),
        engagement_row(MAY_1, 2, 100.0),
    ]
    holdout_rows = [engagement_row("2021-08-01", 1, 10.0)] * 2 + [
        engagement_row("2021-08-02", 1, 20.0, 5.0, math.nan)
    ]
    data_dir = write_tables(
        tmp_path,
        engagement=[
            *training_rows,
            *holdout_rows,
            engagement_row("2021-08-01", 3, 30.0),
        ],
    )
    # The forecast is 0.85 * (20 + 10) / 2 = 12.75 for player 1 and 0.85 * (40 + 25) / 2 = 27.625 for the unseen player.
    expected = [
        ("target1", False, 3, 4.25, -1.75 / 3),
        ("target1", True, 1, 2.375, -2.375),
    ]
    assert_rows_equal(
        baseline.baseline_backtest(spark, data_dir),
        [*expected, ("target2", True, 1, None, None)],
    )


def test_in_season_game_day_counts_once_per_standings_row(spark, tmp_path):
    scores_by_date = {MAY_1: 10.0, MAY_2: 40.0, MAY_3: 99.0}
    data_dir = write_tables(
        tmp_path,
        seasons=[SEASON],
        engagement=[
            engagement_row(date, 1, score) for date, score in scores_by_date.items()
        ]
        + [engagement_row(MAY_1, 2, 99.0)],
        player_box_scores=[
            player_box_score_row(date, 1, team)
            for date in scores_by_date
            for team in (7, 8)
        ],
        standings=[standing_row(date, 7, division_rank=1) for date in scores_by_date]
        + [
            standing_row(MAY_1, 7, division_rank=1, league_rank=4),
            standing_row(MAY_1, 8, division_rank=2),
        ],
    )
    assert_rows_equal(
        performance.standings_rank_engagement(spark, data_dir),
        [("division", 1, 20.0), ("league", 4, 10.0)],
    )
