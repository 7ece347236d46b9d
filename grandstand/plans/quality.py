"""Data quality checks on the daily tables, to run before using the wide table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from grandstand.functions.calendar import month_start
from grandstand.operators.aggregates import find_duplicate_keys
from grandstand.operators.joins import allow_skew_split, enrich
from grandstand.operators.reshape import union_by_name
from grandstand.plans.rosters import with_team_name
from grandstand.plans.scores import PLAYER_DAY_KEYS
from grandstand.plans.seasons import with_calendar
from grandstand.sources.schemas import DIMENSION_TABLES
from grandstand.sources.tables import read_table, read_tables
from grandstand.sources.task_sizes import tasks_sized_for
from grandstand.sources.workspace import materialize_columns

# The ids that, together with data_date, form the expected unique key of each daily table.
EXPECTED_IDS = {
    "engagement": ("player_id",),
    "rosters": ("player_id",),
    "standings": ("team_id",),
    "games": ("game_pk",),
    "team_box_scores": ("game_pk", "team_id"),
    "player_box_scores": ("game_pk", "player_id"),
}
COVERED_TABLES = (
    *DIMENSION_TABLES,
    "engagement",
    "rosters",
    "player_box_scores",
    "standings",
)


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys that would fan out or inflate wide table rows; n_versions = 1 means exact duplicates."""
    duplicates = union_by_name(
        find_duplicate_keys(
            read_table(spark, data_dir, name), ["data_date", *id_columns]
        ).select(
            lit(name).alias("table_name"),
            "data_date",
            concat_ws("/", *id_columns).alias("key_text"),
            "n_rows",
            "n_versions",
        )
        for name, id_columns in EXPECTED_IDS.items()
    )
    with tasks_sized_for(spark, data_dir, EXPECTED_IDS):
        return materialize_columns(duplicates)


def _join_player_day_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Enrich each distinct player-day with its matches in the calendar, rosters, box scores and standings."""
    team_day_keys = ["data_date", "team_id"]
    roster_days = (
        with_team_name(
            tables["rosters"].select(*PLAYER_DAY_KEYS, "team_id").distinct(),
            tables["teams"],
        )
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(bool_or(isnotnull("team_name")).alias("has_team_name"))
    )
    standings_counts = (
        tables["standings"].groupBy(*team_day_keys).agg(count("*").alias("n_standings"))
    )
    game_days = (
        tables["player_box_scores"]
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(count("*").alias("n_lines"), F.min("team_id").alias("team_id"))
    )
    player_days = tables["engagement"].select(*PLAYER_DAY_KEYS).distinct()
    for facts in (
        roster_days,
        enrich(game_days, allow_skew_split(standings_counts), team_day_keys),
    ):
        player_days = enrich(player_days, facts, PLAYER_DAY_KEYS)
    return with_calendar(player_days, tables["seasons"])


def wide_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unmatched player-days per month for each join of the wide table."""
    tables = read_tables(spark, data_dir, COVERED_TABLES)
    known_players = tables["players"].select("player_id", lit(True).alias("is_known"))
    unmatched_conditions = {
        "n_no_season": isnull("in_season"),
        "n_no_player": isnull("is_known"),
        "n_no_roster": isnull("has_team_name"),
        "n_no_team_name": ~col("has_team_name"),
        "n_no_box_score": isnull("n_lines"),
        "n_no_standing": isnotnull("team_id") & isnull("n_standings"),
    }
    return (
        enrich(_join_player_day_sources(tables), known_players, ["player_id"])
        .groupBy(month_start("data_date"))
        .agg(
            count("*").alias("n_days"),
            *(
                count_if(condition).alias(name)
                for name, condition in unmatched_conditions.items()
            ),
        )
    )
