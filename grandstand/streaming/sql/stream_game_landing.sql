-- uses: flat_games
SELECT request_date, game_pk, fetch_id, game_status, team_id, team_name,
    len(away_lineup || home_lineup || away_pitcher_lineup || home_pitcher_lineup)::INT AS n_lineup_slots
FROM flat_games
