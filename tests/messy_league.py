"""Generate a small synthetic league dataset with frequent data quality issues.

The data includes orphaned foreign keys, duplicate keys, nulls, NaNs, and truncated or mistyped JSON. Only the invariants
the jobs rely on hold: IDs are non-null, and engagement, game and team box score rows sharing a key are exact duplicates.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from random import Random

from grandstand.sources.schemas import (
    BATTING_STATS,
    PITCHING_STATS,
    TABLE_SCHEMAS,
    TARGETS,
    TEAM_STATS,
)
from tests.support import parse_date, parse_datetime

PLAYERS = range(1, 31)
TEAMS = range(1, 7)
# The last team is missing from the teams table.
TEAM_NAMES = ["Owls", "Owls", "owls", "", None]
TEXTS = [
    "Owls",
    "owls",
    "Owls ",
    'The "Nine", Inc.',
    "Ze\u0301ro",
    "Z\u00e9ro",
    "two\nlines",
    "\\",
    "N/A",
    "",
    None,
]
SEASON_DATES = ("02-15", "04-01", "07-10", "07-15", "09-30", "10-05", "10-31")
# Each season boundary plus or minus one day, for years with complete, partial and missing season data.
DAYS = [
    parse_date(f"{year}-{boundary}") + dt.timedelta(offset)
    for year in (2019, 2020, 2021, 2022)
    for boundary in (*SEASON_DATES, "08-01")
    for offset in (-1, 0, 1)
]
REQUEST_DAYS = [
    "1901-01-01",
    "2001-12-31",
    "2002-01-01",
    "2021-01-31",
    "2021-02-01",
    "2023-12-31",
    "2024-01-01",
]
FETCH_TIMES = [
    "2021-06-30T22:15",
    "2021-06-30T23:59:59.999",
    "2021-07-01T00:00",
    "2021-09-01T08:00",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "{}",
    "{ }",
    "null",
    "[]",
    "7",
    "<html>busy</html>",
    '{"schedule": {"da',
    '{"a": 1} {}',
]
MALFORMED_CELLS = [
    None,
    "",
    "[]",
    '[{"playerId": 1',
    '{"error": "busy"}',
    "[1]",
    '[{"playerId": 1}, null]',
    "[[]]",
    "null",
]
WRONG_TYPE_VALUES = [None, "N/A", "7", 2.5, True, [1], {"id": 1}]


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    games = _make_games(rng)
    return {
        "seasons": _make_seasons(),
        "teams": [
            {"team_id": team_id, "team_name": name}
            for team_id, name in zip(TEAMS, TEAM_NAMES)
        ],
        "players": [
            _make_player(rng, player_id) for player_id in PLAYERS if player_id % 9
        ],
        "engagement": _with_duplicates(rng, _make_engagement(rng)),
        "rosters": _with_duplicates(rng, [_make_roster_row(rng) for _ in range(4000)]),
        "games": _with_duplicates(rng, games),
        "team_box_scores": _with_duplicates(rng, _make_team_box_scores(rng, games)),
        "player_box_scores": _with_duplicates(
            rng, [_make_player_box_score(rng, rng.choice(games)) for _ in range(1200)]
        ),
        "standings": _with_duplicates(rng, [_make_standing(rng) for _ in range(700)]),
        "daily_feed": [_make_delivery(rng, delivery_id) for delivery_id in range(80)],
        "schedule_responses": [
            _make_response(rng, fetch_id, "league_id", _make_schedule(rng))
            for fetch_id in range(70)
        ],
        "game_responses": [
            _make_response(rng, fetch_id, "game_pk", _make_game_document(rng))
            for fetch_id in range(70)
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    duplicated_rows = [
        row for row in rows for _ in range(rng.choice([1, 1, 1, 1, 2, 3]))
    ]
    rng.shuffle(duplicated_rows)
    return duplicated_rows


def _random_count(rng: Random) -> int | None:
    return rng.choice([None, 0, 0, 0, 1, 1, 1, 2, 3, 5])


def _make_seasons() -> list[dict]:
    columns = list(TABLE_SCHEMAS["seasons"])[1:]
    complete, partial = (
        {
            "season_year": year,
            **{
                name: parse_date(f"{year}-{date}")
                for name, date in zip(columns, SEASON_DATES)
            },
        }
        for year in (2021, 2020)
    )
    return [
        complete,
        partial | {"last_date_1st_half": None, "post_season_start_date": None},
        {"season_year": 2022},
    ]


def _make_player(rng: Random, player_id: int) -> dict:
    return {
        "player_id": player_id,
        "player_name": rng.choice(TEXTS) if player_id % 2 else f"Player {player_id}",
        "dob": rng.choice([None, parse_date("1990-04-08"), parse_date("2000-02-29")]),
        "debut_date": rng.choice(
            [None, parse_date("2015-04-01"), parse_date("2021-07-10")]
        ),
        "birth_city": rng.choice(TEXTS),
        "birth_country": rng.choice(TEXTS),
        "primary_position_name": rng.choice(
            ["Pitcher", "Pitcher", "Pitcher", "pitcher", "Catcher", "", None]
        ),
        "weight": rng.choice([None, 180, 215]),
    }


def _make_engagement(rng: Random) -> list[dict]:
    def make_target_value(player_id: int) -> float | None:
        if player_id == 1:
            return rng.choice([None, math.nan])
        if player_id in (2, 4):
            return 12.3
        return rng.choice(
            [None, math.nan, 0.0, *[round(rng.uniform(0, 3 * player_id), 2)] * 9]
        )

    # Player 1 has only null or NaN targets, 2 and 4 tie on a constant, 3 has a single day and 5 starts late.
    dates_by_player = dict.fromkeys(PLAYERS, DAYS) | {3: DAYS[:1], 5: DAYS[-20:]}
    return [
        {
            "data_date": date,
            "player_id": player_id,
            **{target: make_target_value(player_id) for target in TARGETS},
        }
        for player_id in PLAYERS
        for date in dates_by_player[player_id]
        if player_id == 3 or rng.random() < 0.85
    ]


def _make_roster_row(rng: Random) -> dict:
    return {
        "data_date": rng.choice(DAYS),
        "player_id": rng.choice([*PLAYERS, 99]),
        "team_id": rng.choice([None, *TEAMS]),
        "status_code": rng.choice(["A", "A", "a", "D10", "\U0001f3df", "\uff21", None]),
        "status": rng.choice(TEXTS),
    }


def _make_games(rng: Random) -> list[dict]:
    def make_team_fields(side: str, team_id: int) -> dict:
        return {
            f"{side}_id": team_id,
            f"{side}_name": rng.choice([f"Team {team_id}"] * 6 + ["", None]),
            f"{side}_score": _random_count(rng),
            f"{side}_winner": rng.choice([True, False, None]),
        }

    return [
        {
            "data_date": date,
            "game_pk": game_pk,
            "game_type": rng.choice([*"RRRRRFDLWCPSEr", None]),
        }
        | make_team_fields("home", rng.choice(TEAMS[:3]))
        | make_team_fields("away", rng.choice(TEAMS[3:]))
        for date in DAYS
        for game_pk in rng.sample(range(1, 200), 4)
    ]


def _make_team_box_scores(rng: Random, games: list[dict]) -> list[dict]:
    return [
        {
            "data_date": game["data_date"],
            "game_pk": game["game_pk"],
            "team_id": game[team_column],
        }
        | {stat: _random_count(rng) for stat in TEAM_STATS}
        for game in games
        for team_column in ("home_id", "away_id")
        if rng.random() < 0.85
    ]


def _make_player_box_score(rng: Random, game: dict) -> dict:
    stats = rng.choice([BATTING_STATS, (*PITCHING_STATS, "outs")])
    return {
        "data_date": game["data_date"],
        "game_pk": game["game_pk"],
        "player_id": rng.choice(PLAYERS),
        "team_id": rng.choice([None, *[game["home_id"], game["away_id"]] * 3]),
        "innings_pitched": rng.choice([None, math.nan, 0.1, 5.2, 9.0]),
        **{stat: _random_count(rng) for stat in stats},
    }


def _make_standing(rng: Random) -> dict:
    return {
        "data_date": rng.choice(DAYS),
        "team_id": rng.choice(TEAMS),
        "streak_code": rng.choice(
            ["W3", "L12", "W0", "w2", "W", "W1 ", "L1\n", "T1", "-", "", None]
        ),
        "division_rank": _random_count(rng),
        "league_rank": _random_count(rng),
        "wild_card_rank": _random_count(rng),
        "pct": rng.choice([None, math.nan, 0.5]),
    }


def _corrupt_record(rng: Random, record: dict) -> dict:
    """Randomly drop some fields and replace others with values of the wrong type."""
    retained = {name: value for name, value in record.items() if rng.random() < 0.93}
    return {
        name: value if rng.random() < 0.88 else rng.choice(WRONG_TYPE_VALUES)
        for name, value in retained.items()
    }


def _make_delivery(rng: Random, delivery_id: int) -> dict:
    def make_payload(**choices) -> str | None:
        if rng.random() < 0.25:
            return rng.choice(MALFORMED_CELLS)
        records = (
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(rng.randint(1, 6))
        )
        return json.dumps([_corrupt_record(rng, record) for record in records])

    ids, scores = range(1, 7), range(4)
    invalid_dates = ["20220230", "2022-08-01", "2022801", " 20220801", "", None]
    return {
        "delivery_id": delivery_id,
        "league_id": 1,
        "feed_date": rng.choice(
            [*invalid_dates, *[f"202210{day:02d}" for day in range(1, 10)] * 2]
        ),
        "received_at": parse_datetime(
            rng.choice(["2022-08-31T23:59:59"] * 7 + ["2022-09-01T00:00"])
        ),
        "engagement_json": make_payload(
            playerId=ids, PlayerId=ids, **dict.fromkeys(TARGETS, [12.3, 12.3, 4, 1e-7])
        ),
        "games_json": make_payload(
            gamePk=ids,
            gameType="RS",
            homeId=ids,
            awayId=ids,
            homeScore=scores,
            awayScore=scores,
        ),
        "rosters_json": make_payload(playerId=ids, teamId=ids, status=TEXTS),
        "player_box_scores_json": make_payload(
            playerId=ids, teamId=ids, gamePk=ids, rbi=scores
        ),
        "team_box_scores_json": make_payload(
            teamId=ids, gamePk=ids, gameTimeUTC=["2022-10-01T19:05:00"]
        ),
        "standings_json": make_payload(teamId=ids, streakCode=["W1"]),
        "awards_json": make_payload(playerId=ids, **{"award name": TEXTS}),
        "events_json": make_payload(gamePk=ids, description=TEXTS),
    }


def _make_response(rng: Random, fetch_id: int, key_column: str, document: dict) -> dict:
    return {
        "fetch_id": fetch_id,
        key_column: rng.randint(1, 4),
        "request_date": parse_date(rng.choice(REQUEST_DAYS)),
        "fetched_at": parse_datetime(rng.choice(FETCH_TIMES)),
        "status_code": rng.choice([200] * 8 + [503, None]),
        "body": (
            json.dumps(document, indent=rng.choice([None, 1]))
            if rng.random() < 0.7
            else rng.choice(MALFORMED_BODIES)
        ),
    }


def _make_schedule(rng: Random) -> dict:
    game_keys = [1, 2, 3, 4, 5, 0, None, "N/A", "2", "03"]

    def make_list(factory) -> list:
        return [factory() for _ in range(rng.randint(0, 3))]

    def make_team() -> dict:
        return {
            "team": {"id": rng.choice(TEAMS), "name": rng.choice(TEXTS)},
            **_corrupt_record(rng, {"score": _random_count(rng)}),
        }

    def make_game() -> dict:
        state = {
            "abstractGameState": rng.choice(["Final", "Final", "final", "Live", None])
        }
        details = {
            "teams": {"home": make_team(), "away": make_team()},
            "status": state,
            "gameNumber": 1,
        }
        return {
            "gamePk": rng.choice(game_keys),
            "season": "2021",
            **_corrupt_record(rng, details),
        }

    def make_at_bat() -> dict:
        return _corrupt_record(
            rng,
            {
                "atBatIndex": _random_count(rng),
                "homeTeamWinProbabilityAdded": rng.choice([-2.5, 2.5, 1]),
            },
        )

    dates = make_list(
        lambda: {
            "date": rng.choice(["2021-02-01", None]),
            **_corrupt_record(rng, {"games": make_list(make_game)}),
        }
    )
    wpa_records = make_list(
        lambda: _corrupt_record(
            rng, {"gamePk": rng.choice(game_keys), "wpaValues": make_list(make_at_bat)}
        )
    )
    error_fields = rng.choice([{}, {}, {}, {"ex": None}, {"ex": "timeout"}, {"ex": {}}])
    return (
        _corrupt_record(rng, {"schedule": {"dates": dates}, "wpa": wpa_records})
        | error_fields
    )


def _make_game_document(rng: Random) -> dict:
    lineups = (
        "away_lineup",
        "home_lineup",
        "away_pitcher_lineup",
        "home_pitcher_lineup",
    )
    sections = {
        "scoreboard": {"gamePk": rng.choice([1, None])},
        "boxscore": {
            "teams": {
                "away": {"team": {"id": rng.choice(TEAMS), "name": rng.choice(TEXTS)}}
            }
        },
        **{
            name: rng.choice([[], [3, 1, 3], [5], [2, None, "7", 2.5, [8], 9]])
            for name in lineups
        },
    }
    error = rng.choice([None, None, None, "Invalid Game PK.", "invalid game pk."])
    return {
        "game_status": rng.choice(TEXTS),
        "error": error,
        **_corrupt_record(rng, sections),
    }
