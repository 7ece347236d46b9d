-- uses: scored_rows
SELECT primary_position_name, avg(target_avg) AS target_avg, count(DISTINCT player_id) AS n_players
FROM scored_rows
JOIN players USING (player_id)
WHERE primary_position_name IS NOT NULL
GROUP BY primary_position_name
