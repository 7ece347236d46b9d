-- uses: idle_counts
SELECT player_id, data_date, gameday, days_since_last_game FROM idle_counts
