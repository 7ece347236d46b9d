-- uses: scored_rows, days_since_last_game
SELECT gameday, gameday::INT - 1 AS flag, count(*) AS n_rows, avg(target_avg) AS target_avg
FROM scored_rows
JOIN days_since_last_game USING (data_date, player_id)
GROUP BY gameday
