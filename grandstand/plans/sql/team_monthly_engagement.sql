-- uses: listed_rows
SELECT date_trunc('month', data_date)::DATE AS month_start, team_name, count(*) AS n_rows, avg(target_avg) AS target_avg
FROM listed_rows
GROUP BY ALL
