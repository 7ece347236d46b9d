"""Reports on engagement by roster team.

A player-day counts once per matching roster row, and teams with the same name are grouped together.
Rows are aggregated by team id before names are joined, so a team with a large share of all players
does not become a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    isnotnull,
    month,
    try_divide,
    when,
)

from grandstand.functions.calendar import month_start
from grandstand.functions.numeric import sum_or_zero
from grandstand.operators.joins import allow_skew_split, enrich
from grandstand.operators.ranking import dense_top_per_group, top_per_group
from grandstand.plans.box_scores import get_game_days
from grandstand.plans.rosters import count_roster_listings
from grandstand.plans.scores import (
    PLAYER_DAY_KEYS,
    mean_score,
    sum_score_totals,
    scale_score_totals,
    aggregate_score_totals,
)
from grandstand.plans.team_results import GAME_TEAM_DAY, as_game_team, team_day_results
from grandstand.sources.tables import read_table
from grandstand.sources.workspace import materialize

TOP_N_PLAYERS = 10


def _roster_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score totals per day, player and roster team."""
    daily_totals = aggregate_score_totals(
        read_table(spark, data_dir, "engagement"), *PLAYER_DAY_KEYS
    )
    return scale_score_totals(
        daily_totals.join(
            count_roster_listings(read_table(spark, data_dir, "rosters")),
            PLAYER_DAY_KEYS,
        ),
        "n_listings",
    )


def _read_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "teams").select("team_id", "team_name").dropna()


def _team_score_totals(
    spark: SparkSession, data_dir: str, key: Column | str
) -> DataFrame:
    """Return score totals per team and ``key``, excluding teams without a name."""
    totals = (
        _roster_day_totals(spark, data_dir)
        .groupBy("team_id", key)
        .agg(*sum_score_totals())
    )
    return totals.join(_read_team_names(spark, data_dir), "team_id")


def teams_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct team names per year that rostered a player with engagement data."""
    engagement = read_table(spark, data_dir, "engagement")
    year = F.year("data_date").alias("year")
    team_counts = (
        _team_score_totals(spark, data_dir, year)
        .groupBy("year")
        .agg(count_distinct("team_name").alias("n_teams"))
    )
    return enrich(engagement.select(year).distinct(), team_counts, ["year"]).fillna(
        {"n_teams": 0}
    )


def team_season_win_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's mean engagement and win ratio per year.

    Wins and games are summed over the rostered players who played, so a game counts once per player.
    """
    team_days = (
        as_game_team(team_day_results(spark, data_dir))
        .groupBy(*GAME_TEAM_DAY)
        .agg(F.sum("wins_team").alias("wins"), F.sum("num_games_team").alias("games"))
    )
    game_days = get_game_days(read_table(spark, data_dir, "player_box_scores"))
    team_years = (
        enrich(
            _roster_day_totals(spark, data_dir),
            game_days.join(allow_skew_split(team_days), GAME_TEAM_DAY),
            PLAYER_DAY_KEYS,
        )
        .groupBy("team_id", F.year("data_date").alias("year"))
        .agg(
            *sum_score_totals(),
            *(
                sum_or_zero(col(name) * col("n_rows")).alias(name)
                for name in ("wins", "games")
            ),
        )
    )
    return (
        team_years.join(_read_team_names(spark, data_dir), "team_id")
        .groupBy(
            "team_name", "year", concat_ws("_", "team_name", "year").alias("team_year")
        )
        .agg(mean_score(), F.sum("wins").alias("wins"), F.sum("games").alias("games"))
        .withColumn("pct_wins", try_divide("wins", "games"))
    )


def team_monthly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rostered player-day count and mean engagement per month."""
    grouped = _team_score_totals(spark, data_dir, month_start("data_date")).groupBy(
        "month_start", "team_name"
    )
    return grouped.agg(F.sum("n_rows").alias("n_rows"), mean_score())


def top_teams_per_month(
    spark: SparkSession, data_dir: str, count: int = TOP_N_PLAYERS
) -> DataFrame:
    """Return the top ``count`` teams by mean engagement in each month."""
    monthly_means = team_monthly_engagement(spark, data_dir)
    label = concat_ws("_", month("month_start"), F.year("month_start"))
    top_teams = top_per_group(
        monthly_means, ["month_start"], "target_avg", "team_name", count
    )
    return top_teams.select(
        "month_start", label.alias("month_yr"), "rank", "team_name", "target_avg"
    )


def _top_players_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's player names with the ten highest mean scores, plus the team's total and overall mean."""
    player_names = read_table(spark, data_dir, "players").select(
        "player_id", "player_name"
    )
    player_totals = enrich(
        _team_score_totals(spark, data_dir, "player_id"), player_names, ["player_id"]
    )
    player_scores = materialize(
        player_totals.groupBy("team_name", "player_name").agg(
            *sum_score_totals(), mean_score()
        )
    )
    has_name = isnotnull("player_name")
    # Aggregate separately: a window total alongside the rank would pull all of a team's players into one task.
    team_totals = player_scores.groupBy("team_name").agg(
        F.sum(when(has_name, col("target_avg"))).alias("team_total"),
        mean_score().alias("team_avg"),
    )
    top_players = dense_top_per_group(
        player_scores.filter(has_name),
        ["team_name"],
        "target_avg",
        "player_name",
        TOP_N_PLAYERS,
    )
    return top_players.join(team_totals, "team_name")


def team_top_ten_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top ten players by mean engagement, including ties, with running and team totals."""
    columns = (
        "team_name",
        "player_name",
        "target_avg",
        "rank",
        "running_total",
        "team_total",
    )
    return _top_players_per_team(spark, data_dir).select(*columns)


def team_top_ten_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each team's engagement contributed by its top ten players.

    There is a row for each player ranked exactly tenth: none for a smaller team, several on a tie.
    """
    tenth_ranked = _top_players_per_team(spark, data_dir).filter(
        col("rank") == TOP_N_PLAYERS
    )
    return tenth_ranked.select(
        "team_name",
        "player_name",
        col("running_total").alias("top_ten_score"),
        "team_total",
        try_divide("running_total", "team_total").alias("pct_contribution"),
        "team_avg",
    )
