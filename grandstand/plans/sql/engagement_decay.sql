-- uses: idle_counts
SELECT days_since_last_game, avg(target_avg) AS target_avg, count(DISTINCT player_id) AS n_players, count(*) AS n_rows
FROM idle_counts
GROUP BY days_since_last_game
