"""Test the join and shuffle cost of a stream's first micro-batch."""

from __future__ import annotations

import math

from grandstand.streaming import summaries
from tests.rows import engagement_row, roster_row
from tests.support import (
    assert_matches_statement,
    assert_rows_equal,
    parse_date,
    write_rows,
    write_tables,
)
from tests.test_scaling import shuffle_rows_per_task

MAY_1, MAY_2 = "2021-05-01", "2021-05-02"


def test_first_batch_joins_rosters_once(spark, tmp_path, out):
    player_days = [(date, player) for date in (MAY_1, MAY_2) for player in range(500)]
    data_dir = write_tables(
        tmp_path / "in",
        engagement=[
            engagement_row(date, player, player / 10) for date, player in player_days
        ],
        rosters=[roster_row(date, player, player % 3) for date, player in player_days],
    )

    def run_and_verify_stream() -> None:
        assert_matches_statement(
            summaries.stream_team_engagement(spark, data_dir, out),
            "stream_team_engagement",
            data_dir,
        )

    # Engagement is shuffled once, rosters twice, and the joined rows once more by date.
    assert sum(shuffle_rows_per_task(spark, run_and_verify_stream)) < 4.5 * len(
        player_days
    )


def test_stored_first_batch_handles_duplicates_nulls_and_multi_team_players(
    spark, tmp_path, out
):
    engagement = [engagement_row(MAY_1, 1, 2.0, math.nan, 4.0)] * 2
    engagement += [
        engagement_row(MAY_1, 2),
        engagement_row(MAY_1, 3, 9.0),
        engagement_row(MAY_1, None, 9.0),
        engagement_row(MAY_2, 1, 9.0),
    ]
    player_teams = [(1, 7), (1, 7), (1, 8), (2, 7), (2, 9), (3, None), (None, 7)]
    rosters = [roster_row(MAY_1, player, team) for player, team in player_teams]
    data_dir = write_tables(tmp_path / "in", engagement=engagement, rosters=rosters)
    expected = [
        (7, parse_date(MAY_1), 2, 3.0),
        (8, parse_date(MAY_1), 1, 3.0),
        (9, parse_date(MAY_1), 1, None),
    ]
    assert_rows_equal(summaries.stream_team_engagement(spark, data_dir, out), expected)


def test_stream_accepts_new_rows_after_first_batch_without_roster_matches(
    spark, tmp_path, out
):
    data_dir = tmp_path / "in"
    write_rows(data_dir / "rosters.parquet", "rosters", [roster_row(MAY_1, 1, 7)])
    for player, expected in [(2, []), (1, [(7, parse_date(MAY_1), 1, 5.0)])]:
        write_rows(
            data_dir / "engagement.parquet" / f"{player}.parquet",
            "engagement",
            [engagement_row(MAY_1, player, 5.0)],
        )
        assert_rows_equal(
            summaries.stream_team_engagement(spark, str(data_dir), out), expected
        )
