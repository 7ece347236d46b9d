"""Reports on game-day engagement by player and team performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from grandstand.operators.aggregates import group_by_each
from grandstand.plans.box_scores import aggregate_daily_stats, get_game_days
from grandstand.plans.scores import (
    PLAYER_DAY_KEYS,
    mean_score,
    sum_score_totals,
    scale_score_totals,
    aggregate_score_totals,
)
from grandstand.plans.team_results import (
    GAME_TEAM_DAY,
    as_game_team,
    standings_features,
    team_day_results,
)
from grandstand.sources.tables import read_table


def _player_totals_on_game_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score totals per player-day, limited to dates on which a game was played.

    The number of dates is bounded by the calendar, so broadcast them to filter out the offseason before the shuffle.
    """
    game_dates = (
        read_table(spark, data_dir, "player_box_scores").select("data_date").distinct()
    )
    engagement = read_table(spark, data_dir, "engagement").join(
        broadcast(game_dates), "data_date", "left_semi"
    )
    return aggregate_score_totals(engagement, *PLAYER_DAY_KEYS)


def player_day_totals_with_stats(
    spark: SparkSession, data_dir: str, stats: Sequence[str]
) -> DataFrame:
    """Return score totals per player-day that has a box score, with the daily sums of the given statistics."""
    daily_stats = aggregate_daily_stats(
        read_table(spark, data_dir, "player_box_scores"), stats
    )
    return _player_totals_on_game_dates(spark, data_dir).join(
        daily_stats, PLAYER_DAY_KEYS
    )


def _team_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score totals per team and day, summed over the players who played for the team."""
    game_days = get_game_days(read_table(spark, data_dir, "player_box_scores"))
    return (
        _player_totals_on_game_dates(spark, data_dir)
        .join(game_days, PLAYER_DAY_KEYS)
        .groupBy(*GAME_TEAM_DAY)
        .agg(*sum_score_totals())
    )


def _team_day_totals_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _team_day_totals(spark, data_dir).join(
        as_game_team(team_day_results(spark, data_dir)), GAME_TEAM_DAY
    )


def _count_measured_days() -> Column:
    return F.sum("n_target1").alias("n_days")


def pitching_score_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean engagement by daily pitching game score. Players who did not pitch are grouped under 0."""
    grouped = player_day_totals_with_stats(
        spark, data_dir, ["pitching_game_score"]
    ).groupBy("pitching_game_score")
    return grouped.agg(mean_score(), F.sum("n_rows").alias("n_days"))


def runs_home_runs_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean engagement by a player's daily runs and home runs; n_days counts rows with a non-null target1."""
    stats = ("runs_scored", "home_runs")
    return (
        player_day_totals_with_stats(spark, data_dir, stats)
        .groupBy(*stats)
        .agg(mean_score(), _count_measured_days())
    )


def box_stat_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean engagement by RBI, by strikeouts and by runs allowed; n_days counts rows with a non-null target1."""
    stats = ("rbi", "strike_outs", "runs_pitching")
    grouped = group_by_each(
        player_day_totals_with_stats(spark, data_dir, stats),
        stats,
        "stat",
        "value",
        "bigint",
    )
    return grouped.agg(mean_score(), _count_measured_days())


def game_type_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean player engagement by game type, counting each player-day once per opponent of the team."""
    return (
        _team_day_totals_with_results(spark, data_dir)
        .groupBy("game_type")
        .agg(mean_score())
    )


def team_runs_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean player engagement by the runs the team scored against an opponent that day."""
    return (
        _team_day_totals_with_results(spark, data_dir)
        .groupBy("runs_scored_team")
        .agg(mean_score(), _count_measured_days())
    )


def standings_rank_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players' mean in-season engagement by the division rank and league rank of the team they played for."""
    rank_kinds = ("division", "league")
    team_ranks = (
        as_game_team(standings_features(spark, data_dir))
        .groupBy(
            *GAME_TEAM_DAY,
            *(col(f"{kind}_rank_team").alias(kind) for kind in rank_kinds),
        )
        .agg(count("*").alias("n_standings"))
    )
    weighted_totals = scale_score_totals(
        _team_day_totals(spark, data_dir).join(team_ranks, GAME_TEAM_DAY), "n_standings"
    )
    return group_by_each(weighted_totals, rank_kinds, "rank_kind", "rank", "int").agg(
        mean_score()
    )
