-- uses: idle_counts
SELECT
    coalesce(team_name, 'No Team') AS team_name,
    count(DISTINCT player_id) AS n_players,
    count(*) AS n_rows,
    avg(target_avg) AS target_avg
FROM idle_counts
LEFT JOIN (SELECT data_date, player_id, min(team_id) AS team_id FROM rosters GROUP BY ALL) USING (data_date, player_id)
LEFT JOIN teams USING (team_id)
WHERE days_since_last_game >= 1000
GROUP BY 1
