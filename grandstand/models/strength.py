"""Team ratings adjusted for strength of schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct, when, year

from grandstand.operators.joins import broadcast_if_small, enrich
from grandstand.plans.rosters import count_roster_listings
from grandstand.plans.scores import PLAYER_DAY_KEYS, compute_player_day_scores
from grandstand.plans.team_results import game_sides
from grandstand.sources.tables import read_table
from grandstand.sources.workspace import materialize

ITERATIONS = 15
ITERATIONS_PER_CHECKPOINT = 5
TEAM_SEASON_KEY = ["team_id", "year"]


def _aggregate_matchups(games_df: DataFrame) -> DataFrame:
    """Aggregate the game count and total run margin by team, year and opponent.

    Each team also gets a self-matchup row with zero games, so a single join can look up both its own
    rating and its opponents' ratings.
    """
    scores_df = games_df.select(
        "data_date",
        "game_pk",
        "game_type",
        "home_id",
        "home_score",
        "away_id",
        "away_score",
    )
    margin = col("team_score").cast("bigint") - col("opp_score")
    matchup = struct("opp_id", lit(1).alias("n_games"), margin.alias("margin"))
    self_matchup = struct(
        col("team_id").alias("opp_id"), lit(0).alias("n_games"), lit(0).alias("margin")
    )
    return (
        game_sides(scores_df.distinct())
        .select(
            "team_id",
            year("data_date").alias("year"),
            inline(array(matchup, self_matchup)),
        )
        .groupBy(*TEAM_SEASON_KEY, "opp_id")
        .agg(F.sum("n_games").alias("n_games"), F.sum("margin").alias("margin"))
    )


def rate_teams(games_df: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return one row (team_id, year, n_games, rating) per team season.

    Ratings start at 0. Each iteration moves every rating halfway toward the team's per-game average of
    run margin plus opponent rating.
    """
    matchups_df = materialize(_aggregate_matchups(games_df))
    is_self_matchup = col("team_id") == col("opp_id")
    n_team_seasons = matchups_df.filter(is_self_matchup).count()
    n_games = F.sum("n_games")
    current_rating = F.max(when(is_self_matchup, col("rating")))
    adjusted_margin = F.sum(col("margin") + col("n_games") * col("rating")) / n_games
    ratings_df = matchups_df.groupBy(*TEAM_SEASON_KEY).agg(
        n_games.alias("n_games"), lit(0.0).alias("rating")
    )
    for iteration in range(1, iterations + 1):
        opponents_df = ratings_df.select(
            col("team_id").alias("opp_id"), "year", "rating"
        )
        ratings_df = (
            matchups_df.join(
                broadcast_if_small(opponents_df, n_team_seasons), ["opp_id", "year"]
            )
            .groupBy(*TEAM_SEASON_KEY)
            .agg(
                n_games.alias("n_games"),
                ((current_rating + adjusted_margin) / 2).alias("rating"),
            )
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            ratings_df = materialize(ratings_df)
    return ratings_df


def team_strength_engagement(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each team season's rating (run margin per game against an average opponent) and mean engagement."""
    team_engagement_df = (
        compute_player_day_scores(read_table(spark, data_dir, "engagement"))
        .join(
            count_roster_listings(read_table(spark, data_dir, "rosters")),
            PLAYER_DAY_KEYS,
        )
        .groupBy("team_id", year("data_date").alias("year"))
        .agg(avg("target_avg").alias("target_avg"))
    )
    return enrich(
        rate_teams(read_table(spark, data_dir, "games"), iterations),
        team_engagement_df,
        TEAM_SEASON_KEY,
    )
