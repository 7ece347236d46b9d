"""Baseball metrics computed from box score, game and standings columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lit, pmod, substr, when

from grandstand.functions.numeric import nan_to_null, row_sum

# Game type codes for the regular season and the postseason.
COMPETITIVE_GAME_TYPES = ("R", "F", "D", "L", "W", "C", "P")

# Base value and per-event points for the pitching game score.
GAME_SCORE_BASE = 40
GAME_SCORE_POINTS = {
    "outs": 2,
    "strike_outs_pitching": 1,
    "base_on_balls_pitching": -2,
    "hits_pitching": -2,
    "runs_pitching": -3,
    "home_runs_pitching": -6,
}
INNINGS_PER_GAME = 9


def innings_as_fraction() -> Column:
    """Convert innings pitched from box score notation (5.2 is five innings and two outs) to fractional innings."""
    innings = nan_to_null("innings_pitched")
    outs_digit = pmod(innings, lit(1.0))
    return innings - outs_digit + outs_digit * 10 / 3


def pitching_game_score() -> Column:
    """Compute the game score that rates a pitcher's outing, or null if any input is null."""
    event_points = row_sum(
        col(event).cast("bigint") * points
        for event, points in GAME_SCORE_POINTS.items()
    )
    return event_points + GAME_SCORE_BASE


def no_hitter() -> Column:
    """Return 1 if the starter pitched a full game and allowed no hits, otherwise 0."""
    is_full_game = (col("games_started_pitching") == 1) & (
        nan_to_null("innings_pitched") >= INNINGS_PER_GAME
    )
    return when(is_full_game & (col("hits_pitching") == 0), 1).otherwise(0)


def is_scored_competitive_game() -> Column:
    """Check whether a game is in the regular season or postseason and both scores are non-null."""
    return (
        col("game_type").isin(*COMPETITIVE_GAME_TYPES)
        & isnotnull("home_score")
        & isnotnull("away_score")
    )


def streak_length(prefix: str) -> Column:
    """Extract the length from a streak code such as W3, or null if the code doesn't match ``prefix``."""
    code = col("streak_code")
    # Validate the code first, because a failed try_cast incurs the overhead of an exception.
    return when(code.rlike(rf"\A{prefix}[0-9]+\z"), substr(code, lit(2)).cast("double"))
