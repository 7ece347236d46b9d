-- uses: listed_rows, team_top_ten_players
SELECT team_name, player_name, running_total AS top_ten_score, team_total,
    running_total / team_total AS pct_contribution, team_avg
FROM team_top_ten_players
JOIN (SELECT team_name, avg(target_avg) AS team_avg FROM listed_rows GROUP BY team_name) USING (team_name)
WHERE rank = 10
