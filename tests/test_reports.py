"""Test report edge cases using small inputs and hard-coded expected results."""

from __future__ import annotations

import math

import pytest

from grandstand.plans import activity, crawl_progress, performance, rosters, teams
from tests.rows import (
    engagement_row,
    game_row,
    roster_row,
    player_box_score_row,
    response_row,
    team_box_score_row,
)
from tests.support import assert_rows_equal, parse_date, write_tables


@pytest.fixture
def idle_player(tmp_path):
    engagement = [
        engagement_row(f"2021-05-{day:02d}", 1, float(day))
        for day in (1, 2, 2, 3, 4, 7, 8, 9)
    ]
    box_scores = [
        player_box_score_row("2021-05-03", 1),
        player_box_score_row("2021-05-05", 1),
        player_box_score_row("2021-05-08", 1, team=None),
    ]
    return write_tables(
        tmp_path,
        engagement=engagement,
        player_box_scores=box_scores,
        players=[{"player_id": 1, "player_name": "Ada"}],
        rosters=[roster_row("2021-05-09", 1, 5)],
        teams=[{"team_id": 5, "team_name": "Owls"}],
    )


def test_idle_days_count_rows_and_ignore_games_without_engagement_or_team(
    spark, idle_player
):
    rows = (
        activity.days_since_last_game(spark, idle_player).orderBy("data_date").collect()
    )
    assert [row.days_since_last_game for row in rows] == [1, 2, 0, 1, 2, 3, 4]
    assert_rows_equal(
        activity.engagement_immediate_drop(spark, idle_player, days_after=1),
        [(0, 3.0, 1, 1), (1, 2.5, 1, 2)],
    )


def test_long_inactive_threshold_is_inclusive(spark, idle_player):
    assert_rows_equal(
        activity.long_inactive_top_players(spark, idle_player, min_idle_days=3),
        [(1, "Ada", 8.5)],
    )
    by_team_df = activity.long_inactive_by_team(spark, idle_player, min_idle_days=3)
    assert_rows_equal(by_team_df, [("No Team", 1, 1, 8.0), ("Owls", 1, 1, 9.0)])


@pytest.fixture
def double_header(tmp_path):
    """Write tables where team 1 has a win and a loss on the same day and its player has a duplicate engagement row."""
    date = "2021-05-01"
    return write_tables(
        tmp_path,
        engagement=[engagement_row(date, 7, 2.0, math.nan, 4.0)] * 2,
        player_box_scores=[
            player_box_score_row(date, 7, game=1, rbi=2),
            player_box_score_row(date, 7, game=2, rbi=1),
        ],
        games=[game_row(date, 1, 1, 2, 5, 3), game_row(date, 2, 3, 1, 4, 1)],
        team_box_scores=[
            team_box_score_row(date, 1, 1),
            team_box_score_row(date, 2, 1),
        ],
        rosters=[roster_row(date, 7, 1)],
        teams=[{"team_id": 1, "team_name": "Owls"}],
    )


def test_win_ratio_counts_each_game_once_per_engagement_row(spark, double_header):
    assert_rows_equal(
        teams.team_season_win_ratio(spark, double_header),
        [("Owls", 2021, "Owls_2021", 3.0, 2, 4, 0.5)],
    )


def test_batter_has_zero_pitching_score(spark, double_header):
    assert_rows_equal(
        performance.pitching_score_engagement(spark, double_header), [(0, 3.0, 2)]
    )


def test_top_ten_contribution_keeps_ties_and_excludes_small_teams(spark, tmp_path):
    scores = [10.0, 9.0, 8.0, 7.0, 6.0, 5.0, 4.0, 3.0, 2.0, 1.0, 1.0, 0.0]
    data_dir = write_tables(
        tmp_path,
        engagement=[
            engagement_row("2021-05-01", player, score)
            for player, score in enumerate(scores)
        ],
        rosters=[roster_row("2021-05-01", player, 1) for player in range(12)]
        + [roster_row("2021-05-01", 0, 2)],
        players=[
            {"player_id": player, "player_name": f"P{player:02d}"}
            for player in range(12)
        ],
        teams=[
            {"team_id": 1, "team_name": "Owls"},
            {"team_id": 2, "team_name": "Elks"},
        ],
    )
    expected = [
        ("Owls", "P09", 55.0, 56.0, 55 / 56, 56 / 12),
        ("Owls", "P10", 56.0, 56.0, 1.0, 56 / 12),
    ]
    assert_rows_equal(teams.team_top_ten_contribution(spark, data_dir), expected)


def test_day_in_overlapping_roster_move_windows_counts_for_both(spark, tmp_path):
    roster_rows = [
        roster_row("2020-01-01", 1, 1),
        roster_row("2021-05-02", 1, 2),
        roster_row("2021-05-03", 1, None),
    ]
    data_dir = write_tables(
        tmp_path,
        rosters=[*roster_rows, roster_row("2021-05-06", 1, 1)],
        engagement=[
            engagement_row("2021-05-04", 1, 8.0),
            engagement_row("2021-05-14", 1, 9.0),
        ],
    )
    assert_rows_equal(
        rosters.roster_move_engagement(spark, data_dir), [(2, 1, 8.0), (-2, 1, 8.0)]
    )


def test_crawl_gaps_include_leading_and_trailing_gaps(spark, tmp_path):
    responses = [
        response_row(1, "2021-05-03", {"schedule": None}, league_id=1),
        response_row(2, "2021-05-04", {}, league_id=1),
        response_row(3, "2021-05-06", None, status=503, league_id=2),
    ]
    gaps_df = crawl_progress.schedule_crawl_gaps(
        spark,
        write_tables(tmp_path, schedule_responses=responses),
        parse_date("2021-05-01"),
    )
    expected = [
        (1, "2021-05-01", "2021-05-02", 2, 0),
        (1, "2021-05-04", "2021-05-06", 3, 1),
    ]
    expected.append((2, "2021-05-01", "2021-05-06", 6, 1))
    assert_rows_equal(
        gaps_df,
        [
            (league, parse_date(start), parse_date(end), *counts)
            for league, start, end, *counts in expected
        ],
    )
