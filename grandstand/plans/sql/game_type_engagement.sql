-- uses: played_rows, team_day_results
SELECT game_type, avg(target_avg) AS target_avg
FROM played_rows
JOIN team_day_results USING (data_date, team_id)
GROUP BY game_type
