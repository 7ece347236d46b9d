"""Player box score statistics, per game and per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull

from grandstand.functions.baseball import (
    innings_as_fraction,
    no_hitter,
    pitching_game_score,
)
from grandstand.functions.numeric import sum_or_zero
from grandstand.plans.scores import PLAYER_DAY_KEYS
from grandstand.sources.schemas import BATTING_STATS, PITCHING_STATS
from grandstand.sources.tables import read_table

PITCHING_MEASURES = {
    "innings_pitched_as_frac": innings_as_fraction,
    "pitching_game_score": pitching_game_score,
    "no_hitter": no_hitter,
}
DAY_STATS = (*BATTING_STATS, *PITCHING_STATS, *PITCHING_MEASURES)


def aggregate_daily_stats(
    box_scores: DataFrame, stats: Sequence[str] = DAY_STATS
) -> DataFrame:
    """Sum the given statistics per player-day. An all-null statistic sums to 0, so batters show 0 runs allowed."""
    exprs = {
        stat: PITCHING_MEASURES[stat]() if stat in PITCHING_MEASURES else stat
        for stat in stats
    }
    return box_scores.groupBy(*PLAYER_DAY_KEYS).agg(
        *(sum_or_zero(expr).alias(stat) for stat, expr in exprs.items())
    )


def count_appearances(box_scores: DataFrame) -> DataFrame:
    """Count distinct games and teams per player-day, using the lowest team ID as game_team_id."""
    return box_scores.groupBy(*PLAYER_DAY_KEYS).agg(
        count_distinct("game_pk").alias("num_games"),
        count_distinct("team_id").alias("num_teams"),
        F.min("team_id").alias("game_team_id"),
    )


def get_game_days(box_scores: DataFrame) -> DataFrame:
    """Return the days on which each player played for a known team, using the lowest team ID as game_team_id."""
    return (
        box_scores.filter(isnotnull("team_id"))
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(F.min("team_id").alias("game_team_id"))
    )


def player_game_pitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fractional innings, pitching game score and no-hitter flag per box score row, including batters."""
    measures = (measure().alias(name) for name, measure in PITCHING_MEASURES.items())
    box_scores = read_table(spark, data_dir, "player_box_scores")
    return box_scores.select(
        "data_date",
        "game_pk",
        "player_id",
        col("team_id").alias("game_team_id"),
        *measures,
    )


def player_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game counts, team counts and thirty summed statistics per player-day."""
    box_scores = read_table(spark, data_dir, "player_box_scores")
    # In a single aggregation, the two distinct counts would send every sum through two shuffles, three times each.
    return count_appearances(box_scores).join(
        aggregate_daily_stats(box_scores), PLAYER_DAY_KEYS
    )
