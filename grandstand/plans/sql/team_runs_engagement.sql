-- uses: played_rows, team_day_results
SELECT runs_scored_team, avg(target_avg) AS target_avg, count(target1) AS n_days
FROM played_rows
JOIN team_day_results USING (data_date, team_id)
GROUP BY runs_scored_team
