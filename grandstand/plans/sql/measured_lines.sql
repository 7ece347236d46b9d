-- Player box score lines with the three derived pitching measures.
SELECT
    *,
    floor(innings) + (innings - floor(innings)) * 10 / 3 AS innings_pitched_as_frac,
    40::BIGINT + 2 * outs + strike_outs_pitching - 2 * base_on_balls_pitching - 2 * hits_pitching
        - 3 * runs_pitching - 6 * home_runs_pitching AS pitching_game_score,
    ((games_started_pitching = 1 AND innings >= 9 AND hits_pitching = 0) IS TRUE)::INT AS no_hitter
FROM (SELECT *, CASE WHEN NOT isnan(innings_pitched) THEN innings_pitched END AS innings FROM player_box_scores)
