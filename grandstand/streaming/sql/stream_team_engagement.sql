-- uses: scored_days
SELECT team_id, date_trunc('month', data_date)::DATE AS month_start, count(*) AS n_rows, avg(target_avg) AS target_avg
FROM scored_days
JOIN (SELECT DISTINCT data_date, player_id, team_id FROM rosters WHERE team_id IS NOT NULL) USING (data_date, player_id)
GROUP BY ALL
