SELECT year(data_date)::INT AS year, count(DISTINCT team_name) AS n_teams
FROM engagement
LEFT JOIN rosters USING (data_date, player_id)
LEFT JOIN teams USING (team_id)
GROUP BY 1
