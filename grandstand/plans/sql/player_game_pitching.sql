-- uses: measured_lines
SELECT data_date, game_pk, player_id, team_id AS game_team_id, innings_pitched_as_frac, pitching_game_score, no_hitter
FROM measured_lines
