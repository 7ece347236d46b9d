"""Factory functions for test input rows. All documents and deliveries built with them are synthetic."""

from __future__ import annotations

import json

from grandstand.sources.schemas import TARGETS
from tests.support import parse_date, parse_datetime


def engagement_row(date: str, player: int, *targets: float | None) -> dict:
    """Build an engagement row."""
    return {
        "data_date": parse_date(date),
        "player_id": player,
        **dict(zip(TARGETS, targets)),
    }


def roster_row(
    date: str, player: int, team: int | None, status_code: str | None = "A"
) -> dict:
    """Build a roster row."""
    return {
        "data_date": parse_date(date),
        "player_id": player,
        "team_id": team,
        "status_code": status_code,
    }


def player_box_score_row(
    date: str, player: int, team: int | None = 1, game: int = 1, **stats
) -> dict:
    """Build a player box score row."""
    return {
        "data_date": parse_date(date),
        "game_pk": game,
        "player_id": player,
        "team_id": team,
        **stats,
    }


def game_row(
    date: str,
    game: int,
    home: int,
    away: int,
    home_score: int | None,
    away_score: int | None,
) -> dict:
    """Build a regular-season game row."""
    has_scores = None not in (home_score, away_score)
    return {
        **{"data_date": parse_date(date), "game_pk": game, "game_type": "R"},
        **{"home_id": home, "home_name": f"Team {home}", "home_score": home_score},
        **{"away_id": away, "away_name": f"Team {away}", "away_score": away_score},
        **(
            {
                "home_winner": home_score > away_score,
                "away_winner": away_score > home_score,
            }
            if has_scores
            else {}
        ),
    }


def team_box_score_row(date: str, game: int, team: int, **stats) -> dict:
    """Build a team box score row."""
    return {"data_date": parse_date(date), "game_pk": game, "team_id": team, **stats}


def _to_json_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def delivery_row(
    delivery_id: int, feed_date: str | None, received: str = "2022-05-01", **payloads
) -> dict:
    """Build a feed delivery row; each entity's payload is given as records or as raw text."""
    metadata = {
        "delivery_id": delivery_id,
        "league_id": 1,
        "feed_date": feed_date,
        "received_at": parse_datetime(received),
    }
    return metadata | {
        f"{entity}_json": _to_json_text(records) for entity, records in payloads.items()
    }


def response_row(
    fetch_id: int,
    date: str,
    body: object,
    status: int | None = 200,
    fetched: str = "2024-02-01",
    **ids: int,
) -> dict:
    """Build a crawl log row; ``ids`` supplies the league_id or game_pk."""
    request = {
        "fetch_id": fetch_id,
        "request_date": parse_date(date),
        "fetched_at": parse_datetime(fetched),
        **ids,
    }
    return request | {"status_code": status, "body": _to_json_text(body)}


def schedule_document(*game_keys: object, **sections) -> dict:
    """Build a schedule document listing games with the given keys."""
    return {
        "schedule": {"dates": [{"games": [{"gamePk": key} for key in game_keys]}]},
        **sections,
    }
