"""Schemas of the input tables. Declaring them avoids a schema inference job on every read."""

from __future__ import annotations

from collections.abc import Mapping

TARGETS = ("target1", "target2", "target3", "target4")

# Counting statistics in a player's box score.
BATTING_STATS = (
    "runs_scored",
    "home_runs",
    "strike_outs",
    "base_on_balls",
    "hits",
    "hit_by_pitch",
    "at_bats",
    "caught_stealing",
    "stolen_bases",
    "ground_into_double_play",
    "ground_into_triple_play",
    "plate_appearances",
    "total_bases",
    "rbi",
    "left_on_base",
    "sac_bunts",
    "sac_flies",
)
PITCHING_STATS = (
    "games_started_pitching",
    "runs_pitching",
    "home_runs_pitching",
    "strike_outs_pitching",
    "base_on_balls_pitching",
    "hits_pitching",
    "earned_runs",
    "batters_faced",
    "saves",
    "blown_saves",
)

# Counting statistics in a team's box score.
TEAM_STATS = ("runs_scored", "hits", "home_runs", "strike_outs", "base_on_balls")

DIMENSION_TABLES = ("seasons", "teams", "players")
DAILY_TABLES = (
    "engagement",
    "games",
    "rosters",
    "player_box_scores",
    "team_box_scores",
    "standings",
)

_RESPONSE_COLUMNS = {
    "request_date": "date",
    "fetched_at": "timestamp_ntz",
    "status_code": "int",
    "body": "string",
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "seasons": {
        "season_year": "bigint",
        "pre_season_start_date": "date",
        "regular_season_start_date": "date",
        "last_date_1st_half": "date",
        "first_date_2nd_half": "date",
        "regular_season_end_date": "date",
        "post_season_start_date": "date",
        "post_season_end_date": "date",
    },
    "teams": {
        "team_id": "bigint",
        "team_name": "string",
        "league_id": "bigint",
        "division_id": "bigint",
    },
    "players": {
        "player_id": "bigint",
        "player_name": "string",
        "dob": "date",
        "debut_date": "date",
        "birth_city": "string",
        "birth_state_province": "string",
        "birth_country": "string",
        "primary_position_name": "string",
        "weight": "int",
    },
    "engagement": {
        "data_date": "date",
        "player_id": "bigint",
        **dict.fromkeys(TARGETS, "double"),
    },
    "games": {
        "data_date": "date",
        "game_pk": "bigint",
        "game_type": "string",
        "game_date": "date",
        "game_time_utc": "timestamp_ntz",
        "home_id": "bigint",
        "home_name": "string",
        "home_score": "int",
        "home_winner": "boolean",
        "away_id": "bigint",
        "away_name": "string",
        "away_score": "int",
        "away_winner": "boolean",
    },
    "rosters": {
        "data_date": "date",
        "player_id": "bigint",
        "team_id": "bigint",
        "status_code": "string",
        "status": "string",
    },
    "player_box_scores": {
        "data_date": "date",
        "game_pk": "bigint",
        "player_id": "bigint",
        "team_id": "bigint",
        "team_name": "string",
        **dict.fromkeys(BATTING_STATS + PITCHING_STATS, "int"),
        "outs": "int",
        "innings_pitched": "double",
    },
    "team_box_scores": {
        "data_date": "date",
        "game_pk": "bigint",
        "team_id": "bigint",
        "home": "int",
        "game_time_utc": "timestamp_ntz",
        **dict.fromkeys(TEAM_STATS, "int"),
    },
    "standings": {
        "data_date": "date",
        "team_id": "bigint",
        "streak_code": "string",
        "division_rank": "int",
        "league_rank": "int",
        "wild_card_rank": "int",
        "pct": "double",
    },
    "awards": {
        "data_date": "date",
        "award_id": "string",
        "award_name": "string",
        "award_season": "bigint",
        "player_id": "bigint",
    },
    "events": {
        "data_date": "date",
        "game_pk": "bigint",
        "inning": "bigint",
        "description": "string",
    },
    "schedule_responses": {
        "fetch_id": "bigint",
        "league_id": "bigint",
        **_RESPONSE_COLUMNS,
    },
    "game_responses": {"fetch_id": "bigint", "game_pk": "bigint", **_RESPONSE_COLUMNS},
}

# Each feed delivery has one JSON column for each of these tables.
FEED_ENTITIES = (*DAILY_TABLES, "awards", "events")

TABLE_SCHEMAS["daily_feed"] = {
    "delivery_id": "bigint",
    "league_id": "bigint",
    "feed_date": "string",
    "received_at": "timestamp_ntz",
    **{f"{entity}_json": "string" for entity in FEED_ENTITIES},
}


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark SQL, escaping any backticks in it."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark's readers."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )
