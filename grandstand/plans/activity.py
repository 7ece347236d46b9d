"""Engagement on game days and its decay over the following days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from grandstand.operators.aggregates import group_by_non_null_keys
from grandstand.operators.joins import enrich
from grandstand.operators.ranking import top
from grandstand.operators.sequences import with_rows_since
from grandstand.plans.box_scores import get_game_days
from grandstand.plans.rosters import resolve_roster_teams
from grandstand.plans.scores import (
    PLAYER_DAY_KEYS,
    mean_score,
    compute_player_day_scores,
    aggregate_score_totals,
)
from grandstand.sources.tables import read_table

LONG_IDLE_DAYS = 1000
NO_TEAM = "No Team"


def with_gameday_flag(player_days: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Flag the player-days on which the player played for a known team."""
    joined = enrich(player_days, get_game_days(box_scores), PLAYER_DAY_KEYS)
    return joined.withColumn("gameday", isnotnull("game_team_id")).drop("game_team_id")


def compute_idle_days(engagement: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Return each player-day with its score and days_since_last_game.

    Counts days with engagement data, not calendar days. The count is 0 on a game day; before a player's
    first game, it starts from their first day of data.
    """
    player_days = with_gameday_flag(compute_player_day_scores(engagement), box_scores)
    return with_rows_since(
        player_days, "player_id", "data_date", "gameday", "days_since_last_game"
    )


def _read_idle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_idle_days(
        read_table(spark, data_dir, "engagement"),
        read_table(spark, data_dir, "player_box_scores"),
    )


def days_since_last_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game-day flag and the number of days with data since the last game, per player-day."""
    return _read_idle_days(spark, data_dir).select(
        "player_id", "data_date", "gameday", "days_since_last_game"
    )


def gameday_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean engagement for game days (flag 0) and other days (flag -1)."""
    player_days = aggregate_score_totals(
        read_table(spark, data_dir, "engagement"), *PLAYER_DAY_KEYS
    )
    return (
        with_gameday_flag(player_days, read_table(spark, data_dir, "player_box_scores"))
        .groupBy("gameday", when(col("gameday"), 0).otherwise(-1).alias("flag"))
        .agg(F.sum("n_rows").alias("n_rows"), mean_score())
    )


def engagement_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean engagement, player count and player-day count by days since the player's last game.

    See ``engagement_immediate_drop`` for just the first days of this curve.
    """
    return (
        _read_idle_days(spark, data_dir)
        .groupBy("days_since_last_game")
        .agg(
            avg("target_avg").alias("target_avg"),
            count_distinct("player_id").alias("n_players"),
            F.count("*").alias("n_rows"),
        )
    )


def engagement_immediate_drop(
    spark: SparkSession, data_dir: str, days_after: int = 10
) -> DataFrame:
    """Return the engagement decay curve for the game day and the next ``days_after`` days."""
    return engagement_decay(spark, data_dir).filter(
        col("days_since_last_game") <= days_after
    )


def long_inactive_top_players(
    spark: SparkSession,
    data_dir: str,
    min_idle_days: int = LONG_IDLE_DAYS,
    count: int = 10,
) -> DataFrame:
    """Return the top players by mean engagement while long inactive. Players sharing a name are grouped together."""
    player_totals = (
        _read_idle_days(spark, data_dir)
        .filter(col("days_since_last_game") >= min_idle_days)
        .groupBy("player_id")
        .agg(
            F.count("target_avg").alias("n_scores"),
            F.sum("target_avg").alias("score_sum"),
        )
        .join(read_table(spark, data_dir, "players"), "player_id")
    )
    scores_by_name = group_by_non_null_keys(player_totals, "player_name").agg(
        mean_score()
    )
    return top(scores_by_name, "target_avg", "player_name", count).select(
        "rank", "player_name", "target_avg"
    )


def long_inactive_by_team(
    spark: SparkSession, data_dir: str, min_idle_days: int = LONG_IDLE_DAYS
) -> DataFrame:
    """Return the number of long-inactive players and their mean engagement by roster team.

    Days without a named roster team are grouped under 'No Team'.
    """
    inactive_days = _read_idle_days(spark, data_dir).filter(
        col("days_since_last_game") >= min_idle_days
    )
    player_team_totals = (
        enrich(
            inactive_days,
            resolve_roster_teams(read_table(spark, data_dir, "rosters")),
            PLAYER_DAY_KEYS,
        )
        .groupBy("player_id", col("roster_team_id").alias("team_id"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count("target_avg").alias("n_scores"),
            F.sum("target_avg").alias("score_sum"),
        )
    )
    return (
        enrich(player_team_totals, read_table(spark, data_dir, "teams"), ["team_id"])
        .groupBy(coalesce("team_name", lit(NO_TEAM)).alias("team_name"))
        .agg(
            count_distinct("player_id").alias("n_players"),
            F.sum("n_rows").alias("n_rows"),
            mean_score(),
        )
    )
