-- uses: scored_rows, ranked_players
SELECT
    player_id,
    year(data_date)::INT AS year,
    month(data_date)::INT AS month,
    year(data_date) || '_' || month(data_date) AS month_year,
    player_name,
    primary_position_name,
    avg(target_avg) AS target_avg
FROM scored_rows
JOIN players USING (player_id)
WHERE player_id IN (SELECT player_id FROM ranked_players WHERE rank <= 3)
GROUP BY ALL
