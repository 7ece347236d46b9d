-- Engagement rows of days with a game line, with the day's statistics.
-- uses: scored_rows, player_day_stats
SELECT *, game_team_id AS team_id FROM scored_rows JOIN player_day_stats USING (data_date, player_id)
