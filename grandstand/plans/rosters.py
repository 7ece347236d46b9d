"""Roster membership, roster history and engagement around team changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lag,
    lit,
    sequence,
)

from grandstand.operators.aggregates import group_by_non_null_keys, nulls_last
from grandstand.operators.joins import enrich_salted, prevent_broadcast
from grandstand.operators.sequences import with_run_number
from grandstand.plans.scores import PLAYER_DAY_KEYS, mean_score, aggregate_score_totals
from grandstand.sources.tables import read_table

# Each team has thousands of roster rows, so replicating teams across this many salt buckets adds little join cost.
TEAM_SALT_BUCKETS = 256


def with_team_name(rosters: DataFrame, teams: DataFrame) -> DataFrame:
    """Add team_name to roster rows, using a salted join because a large reserve pool can skew team_id."""
    return enrich_salted(
        rosters, teams.select("team_id", "team_name"), "team_id", TEAM_SALT_BUCKETS
    )


def count_roster_listings(rosters: DataFrame) -> DataFrame:
    """Count roster rows per day, player and team as n_listings, excluding null keys."""
    return prevent_broadcast(
        group_by_non_null_keys(rosters, *PLAYER_DAY_KEYS, "team_id").agg(
            count("*").alias("n_listings")
        )
    )


def resolve_roster_teams(rosters: DataFrame) -> DataFrame:
    """Return the smallest non-null team_id per player and day as roster_team_id."""
    return (
        rosters.filter(isnotnull("team_id"))
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(F.min("team_id").alias("roster_team_id"))
    )


def roster_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's consecutive runs with the same team and roster status.

    A day with several roster rows uses the smallest (team_id, status_code). Missing days do not end a run.
    """
    state_columns = ["team_id", "status_code"]
    min_state = F.min(nulls_last(*state_columns))
    rosters = read_table(spark, data_dir, "rosters")
    daily_states = rosters.groupBy(*PLAYER_DAY_KEYS).agg(
        *(min_state[name].alias(name) for name in state_columns)
    )
    return (
        with_run_number(
            daily_states, "player_id", "data_date", state_columns, "run_number"
        )
        .groupBy("player_id", "run_number", *state_columns)
        .agg(
            F.min("data_date").alias("first_date"),
            F.max("data_date").alias("last_date"),
            count("*").alias("n_days"),
        )
    )


def roster_move_engagement(
    spark: SparkSession, data_dir: str, days_around: int = 7
) -> DataFrame:
    """Return mean engagement by calendar-day offset from a player's first day with a new team."""
    teams = resolve_roster_teams(read_table(spark, data_dir, "rosters"))
    previous_team = lag("roster_team_id").over(
        Window.partitionBy("player_id").orderBy("data_date")
    )
    moves = teams.withColumn("moved", col("roster_team_id") != previous_team).filter(
        "moved"
    )
    # Exploding the day offsets makes this an equi-join rather than a range join within each player.
    offsets = moves.withColumn(
        "day_offset", explode(sequence(lit(-days_around), lit(days_around)))
    )
    offset_dates = offsets.select(
        "player_id",
        "day_offset",
        date_add("data_date", "day_offset").alias("data_date"),
    )
    daily_totals = aggregate_score_totals(
        read_table(spark, data_dir, "engagement"), *PLAYER_DAY_KEYS
    )
    return (
        offset_dates.join(daily_totals, PLAYER_DAY_KEYS)
        .groupBy("day_offset")
        .agg(F.sum("n_rows").alias("n_rows"), mean_score())
    )
