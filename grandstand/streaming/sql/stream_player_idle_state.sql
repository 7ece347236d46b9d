-- uses: idle_counts
SELECT
    player_id,
    max(data_date) AS last_date,
    max(data_date) FILTER (gameday) AS last_game_date,
    max_by(days_since_last_game, data_date) AS days_since_last_game
FROM idle_counts
GROUP BY player_id
